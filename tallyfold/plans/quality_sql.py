"""DuckDB SQL equivalents of the ``quality`` plans."""

from string import ascii_lowercase, ascii_uppercase

from tallyfold.plans.report_sql import build_report_query, report_input_query


def _normalize_text(name: str) -> str:
    return f"nullif(translate(trim({name}, ' '), '{ascii_lowercase}', '{ascii_uppercase}'), '')"


CONTROL_TOTALS = """
    SELECT outcome, count(*) AS invoice_rows,
        coalesce(sum(value), 0)::VARCHAR::DOUBLE AS input_value,
        coalesce(sum(value::DECIMAL(38, 2) * matches) FILTER (outcome = 'reported'), 0)
            ::VARCHAR::DOUBLE AS reported_value
    FROM (
        SELECT value,
            (SELECT count(tier) FROM tiers t WHERE t.counter_party = i.counter_party) AS matches,
            CASE
                WHEN counter_party IS NULL THEN 'no_counter_party'
                WHEN NOT EXISTS (
                    FROM tiers t WHERE t.counter_party = i.counter_party AND tier IS NOT NULL
                ) THEN 'no_tier'
                WHEN legal_entity IS NULL THEN 'no_legal_entity'
                WHEN status IN ('ARAP', 'ACCR') THEN 'reported'
                ELSE 'other_status'
            END AS outcome
        FROM invoices i
    )
    GROUP BY outcome
"""

TIER_COVERAGE = """
    SELECT counter_party, count(invoice_id) AS invoice_rows, count(tier) AS tier_rows,
        count(DISTINCT tier) AS distinct_tiers,
        CASE
            WHEN tier_rows = 0 THEN 'no_tier'
            WHEN distinct_tiers > 1 THEN 'conflicting'
            WHEN tier_rows > 1 THEN 'repeated'
            WHEN invoice_rows = 0 THEN 'no_invoices'
            ELSE 'ok'
        END AS finding
    FROM (FROM invoices UNION ALL BY NAME FROM tiers)
    WHERE counter_party IS NOT NULL
    GROUP BY counter_party
"""

STATUS_CODE_USE = """
    WITH codes(status, meaning) AS (
        VALUES ('ARAP', 'open'), ('ACCR', 'accrued'), ('PAID', 'settled'), ('PEND', 'pending'),
            ('DISP', 'disputed')
    )
    SELECT status, max(meaning) AS meaning, count(invoice_id) AS invoice_rows
    FROM (FROM codes UNION ALL BY NAME FROM invoices) GROUP BY status
"""

MISSPELT_COUNTERPARTIES = f"""
    WITH tiered AS (SELECT counter_party AS name FROM tiers WHERE tier IS NOT NULL)
    SELECT counter_party, tiered_name, count(*) AS invoice_rows,
        coalesce(sum(value) FILTER (status IN ('ARAP', 'ACCR')), 0)::VARCHAR::DOUBLE AS open_value
    FROM invoices
    JOIN (SELECT {_normalize_text("name")} AS tidied, min(name) AS tiered_name FROM tiered GROUP BY ALL)
    ON tidied = {_normalize_text("counter_party")}
    WHERE NOT EXISTS (FROM tiered WHERE name = counter_party)
    GROUP BY ALL
"""

DUPLICATE_INVOICE_IDS = """
    SELECT invoice_id, invoice_rows, versions, (total - once)::VARCHAR::DOUBLE AS surplus_value
    FROM (
        SELECT invoice_id, count(*) AS invoice_rows, coalesce(sum(value), 0) AS total
        FROM invoices GROUP BY ALL
    )
    JOIN (
        SELECT invoice_id, count(*) AS versions, coalesce(sum(value), 0) AS once
        FROM (SELECT DISTINCT * FROM invoices) GROUP BY ALL
    ) USING (invoice_id)
    WHERE invoice_rows > 1
"""

DUPLICATE_INVOICE_ROWS = """
    SELECT record, count(*) AS copies FROM (SELECT invoices AS record FROM invoices)
    GROUP BY record HAVING copies > 1
"""


def _profile_column(name: str) -> str:
    return f"""
        SELECT '{name}' AS column_name, count(*) AS total_rows,
            count(*) - count({name}) AS null_rows, count(DISTINCT {name}) AS distinct_values,
            count(*) FILTER ({name}::VARCHAR = '') AS empty_rows,
            count(*) FILTER ({name}::VARCHAR <> trim({name}::VARCHAR, ' ')) AS padded_rows,
            count(*) FILTER ({name}::VARCHAR = 'Total') AS label_rows,
            min({name})::VARCHAR AS lowest, max({name})::VARCHAR AS highest
        FROM invoices
    """


INVOICE_PROFILE = " UNION ALL ".join(
    map(
        _profile_column,
        ("invoice_id", "legal_entity", "counter_party", "rating", "status", "value"),
    )
)

CLEANED_REPORT = f"""
    WITH clean_invoices AS (
        SELECT DISTINCT invoice_id, {_normalize_text("legal_entity")} AS legal_entity,
            {_normalize_text("counter_party")} AS counter_party, rating,
            {_normalize_text("status")} AS status, value
        FROM invoices
    ), clean_tiers AS (
        SELECT {_normalize_text("counter_party")} AS counter_party, min({_normalize_text("tier")}) AS tier
        FROM tiers GROUP BY 1
    )
    {build_report_query(report_input_query("clean_invoices", "clean_tiers"))}
"""
