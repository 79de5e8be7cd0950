"""DuckDB SQL equivalents of ``exports``."""

INVOICES_READ_BACK = """
    SELECT invoice_id, nullif(legal_entity, '') AS legal_entity,
        nullif(counter_party, '') AS counter_party, rating, nullif(status, '') AS status, value
    FROM invoices
"""

INVOICES_WITH_INFERRED_TYPES = f"""
    SELECT * REPLACE (value::VARCHAR::DOUBLE AS value) FROM ({INVOICES_READ_BACK})
"""

TIERS_READ_BACK = """
    SELECT nullif(counter_party, '') AS counter_party, nullif(tier, '') AS tier FROM tiers
"""


def _lines(table: str, *column_names: str) -> str:
    line_expr = " || ',' || ".join(
        f"coalesce({name}::VARCHAR, 'None')" for name in column_names
    )
    return f"SELECT {line_expr} AS line FROM {table}"


INVOICE_LINES = _lines(
    "invoices",
    "invoice_id",
    "legal_entity",
    "counter_party",
    "rating",
    "status",
    "value",
)

TIER_LINES = _lines("tiers", "counter_party", "tier")
