"""DuckDB SQL equivalents of ``combining``."""

TIERED_LEDGER = """
    SELECT l.*, tier FROM ledger_entries l JOIN tiers ON account IS NOT DISTINCT FROM counter_party
"""

INVOICE_AND_LEDGER_RATINGS = """
    SELECT i.*, rating_ledger
    FROM (
        SELECT legal_entity, counter_party, max(rating) AS rating_invoices
        FROM invoices GROUP BY ALL
    ) i
    JOIN (SELECT entity, account, max(rating) AS rating_ledger FROM ledger_entries GROUP BY ALL)
    ON legal_entity IS NOT DISTINCT FROM entity AND counter_party IS NOT DISTINCT FROM account
"""

INVOICES_JOINED_TO_LEDGER = """
    SELECT invoice_id, counter_party, legal_entity, value, doc_no, account, entity, amount
    FROM invoices FULL JOIN ledger_entries
    ON invoice_id IS NOT DISTINCT FROM doc_no AND counter_party IS NOT DISTINCT FROM account
"""

INVOICES_WITH_LEDGER_OVERRIDES = """
    SELECT invoice_id, legal_entity, counter_party,
        if(posted, l.rating, i.rating) AS rating, if(posted, l.status, i.status) AS status,
        value, doc_no, entity, account, amount
    FROM invoices i
    FULL JOIN (SELECT *, true AS posted FROM ledger_entries) l ON invoice_id = doc_no
"""

ARAP_AND_ACCR_TOTALS = """
    SELECT legal_entity, counter_party,
        (sum(value) FILTER (status = 'ARAP'))::VARCHAR::DOUBLE AS value_x,
        max(rating) FILTER (status = 'ARAP') AS rating_x,
        (sum(value) FILTER (status = 'ACCR'))::VARCHAR::DOUBLE AS value_y,
        max(rating) FILTER (status = 'ACCR') AS rating_y
    FROM invoices WHERE status IN ('ARAP', 'ACCR') GROUP BY ALL
"""


def _order_by_asc(*fields: str) -> str:
    return "ORDER BY " + ", ".join(f"{field} NULLS FIRST" for field in fields)


def _sorted_list(*fields: str) -> str:
    return f"list(struct_pack({', '.join(fields)}) {_order_by_asc(*fields)})"


_INVOICE_FIELDS = ("legal_entity", "counter_party", "rating", "status", "value")

ROWS_BY_INVOICE_NUMBER = f"""
    SELECT coalesce(invoice_id, doc_no) AS invoice_id,
        coalesce(i.listed, []) AS invoice_rows, coalesce(l.listed, []) AS ledger_rows
    FROM (
        SELECT invoice_id, {_sorted_list(*_INVOICE_FIELDS)} AS listed
        FROM invoices GROUP BY invoice_id
    ) i
    FULL JOIN (
        SELECT doc_no, {_sorted_list("entity", "account", "rating", "status", "amount")} AS listed
        FROM ledger_entries GROUP BY doc_no
    ) l ON invoice_id IS NOT DISTINCT FROM doc_no
"""

_STATEMENT_FIELDS = ("invoice_id", "legal_entity", "rating", "status", "value")

COUNTERPARTY_STATEMENTS = f"""
    SELECT counter_party, (place + 499) // 500 AS page,
        {_sorted_list(*_STATEMENT_FIELDS)} AS invoice_rows
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY counter_party {_order_by_asc(*_STATEMENT_FIELDS)}) AS place
        FROM invoices
    )
    GROUP BY counter_party, page
"""

MATCHED_ROWS = """
    SELECT 'invoices' AS side, * FROM invoices i
    WHERE EXISTS (FROM tiers t WHERE t.counter_party IS NOT DISTINCT FROM i.counter_party)
    UNION ALL BY NAME
    SELECT 'tiers' AS side, * FROM tiers t
    WHERE EXISTS (FROM invoices i WHERE t.counter_party IS NOT DISTINCT FROM i.counter_party)
"""

CHANGE_HISTORIES = f"""
    SELECT invoice_id, count(*) AS change_rows,
        {_sorted_list("changed_at", "change_id", "change_type", *_INVOICE_FIELDS)} AS changes
    FROM invoice_changes GROUP BY invoice_id
"""
