"""DuckDB SQL for the expected results of the streaming jobs once all input has been processed."""

from tallyfold.plans.changes_sql import LIVE_CHANGED_INVOICES
from tallyfold.plans.ingest_sql import POSITIONAL_LINES
from tallyfold.plans.reconciliation_sql import INVOICE_LEDGER_UNION, GAP, SIDE_COUNTS
from tallyfold.plans.report_sql import MEASURES, build_report_query, report_input_query

STREAMED_REPORT = build_report_query(report_input_query())

LOAD_LOG = f"""
    SELECT file_id, count(line) - count(reason) AS accepted_lines, count(reason) AS rejected_lines,
        coalesce(sum(try_cast(f[6] AS DECIMAL(18, 2))) FILTER (reason IS NULL), 0)
            ::VARCHAR::DOUBLE AS total_value
    FROM invoice_files
    LEFT JOIN (FROM {POSITIONAL_LINES} WHERE source = 'invoice_files') USING (file_id)
    GROUP BY file_id
"""

OPEN_BALANCES = f"""
    SELECT legal_entity, counter_party, count(*) AS live_invoices, {MEASURES}
    FROM {LIVE_CHANGED_INVOICES} GROUP BY ALL
"""

DAILY_TOTALS = f"""
    SELECT * EXCLUDE (max_rating) FROM (
        SELECT (changed_at AT TIME ZONE 'UTC')::DATE AS day, legal_entity, count(*) AS invoice_rows,
            count(*) FILTER (received_at > changed_at + INTERVAL 48 HOURS) AS late_rows, {MEASURES}
        FROM (SELECT DISTINCT * FROM invoice_changes WHERE change_type = 'insert')
        GROUP BY ALL
    )
"""

OPEN_ITEMS = f"""
    SELECT invoice_id, {SIDE_COUNTS}, {GAP}
    FROM {INVOICE_LEDGER_UNION} WHERE invoice_id IS NOT NULL
    GROUP BY invoice_id HAVING invoice_rows <> ledger_rows OR gap <> 0
"""
