"""DuckDB SQL equivalents of the ``reshaping`` queries."""

from tallyfold.plans.ingest_sql import POSITIONAL_LINES

REPORT_INPUT_COLUMNS = (
    "SELECT legal_entity, counter_party, status, rating, value FROM invoices"
)

CONFORMED_LEDGER = """
    SELECT entity AS legal_entity, account AS counter_party, NULL::VARCHAR AS tier,
        doc_no AS invoice_id, amount AS value
    FROM ledger_entries
"""

CHANGES_BY_ARRIVAL = """
    SELECT * EXCLUDE (changed_at, received_at), received_at AS changed_at FROM invoice_changes
"""

RENAMED_LEDGER = """
    SELECT doc_no AS invoice_id, entity AS legal_entity, account AS counter_party, rating, status,
        amount AS value
    FROM ledger_entries
"""

INVOICES_AS_INSERTS = "SELECT *, 'insert' AS change_type FROM invoices"

PLAIN_NUMBERS = f"""
    SELECT file_id, line_no,
        try_cast(if(plain_rating, f[4], NULL) AS BIGINT) AS rating,
        try_cast(if(plain_value, f[6], NULL) AS DOUBLE) AS value,
        coalesce(plain_rating AND plain_value, false) AS convertible
    FROM (
        SELECT *, regexp_full_match(f[4], '[+-]?[0-9]+') AS plain_rating,
            regexp_full_match(f[6], '[+-]?[0-9]+([.][0-9]+)?') AS plain_value
        FROM {POSITIONAL_LINES} WHERE source = 'invoice_files'
    )
"""

AUDIT_TABLE = """
    SELECT 'invoices' AS source, * FROM invoices
    UNION ALL BY NAME SELECT 'invoice_changes' AS source, * FROM invoice_changes
    UNION ALL BY NAME SELECT 'ledger_entries' AS source, * FROM ledger_entries
"""

NULLS_FILLED = """
    SELECT doc_no, entity, account, coalesce(rating, 1) AS rating,
        coalesce(status, 'UNKNOWN') AS status, if(NOT isnan(amount), amount, 0) AS amount
    FROM ledger_entries
"""

FALSY_VALUES_FILLED = """
    SELECT doc_no, entity, account, coalesce(nullif(rating, 0), 1) AS rating,
        coalesce(nullif(status, ''), 'UNKNOWN') AS status, coalesce(amount, 0) AS amount,
        'unrated' AS tier
    FROM ledger_entries
"""

KEYED_INVOICES = """
    SELECT struct_pack(legal_entity, counter_party) AS row_key, value, invoices AS record
    FROM invoices
"""

INVOICE_REGISTER = """
    SELECT row_number() OVER (
        ORDER BY legal_entity NULLS LAST, counter_party NULLS LAST, invoice_id NULLS LAST,
            rating NULLS LAST, status NULLS LAST, value NULLS LAST
    ) AS position, *
    FROM invoices
"""

ACCRUED_INVOICES = "SELECT * FROM invoices WHERE status = 'ACCR'"

WEIGHTED_INVOICES = """
    SELECT *, (value::DECIMAL(28, 2) * rating)::DECIMAL(29, 2) AS weighted_value FROM invoices
"""

INVOICES_TO_WATCH = """
    SELECT * FROM invoices WHERE status IN ('ARAP', 'ACCR') AND rating >= 6 AND abs(value) >= 1000
"""

INVOICE_POSTINGS = """
    SELECT invoice_id, legal_entity, counter_party, leg, if(leg = 'credit', -value, value) AS amount
    FROM invoices
    JOIN (VALUES ('ARAP', 'debit'), ('ARAP', 'credit'), ('ACCR', 'accrual')) legs(status, leg)
    USING (status)
    WHERE value IS NOT NULL
"""
