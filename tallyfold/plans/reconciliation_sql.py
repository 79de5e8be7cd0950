"""DuckDB SQL equivalents of the ``reconciliation`` queries."""

from tallyfold.plans.report_sql import group_by_all_subsets, grain_and_labels

_COLUMNS = ("invoice_id", "legal_entity", "counter_party", "rating", "status", "value")

_ALIGNED = f"""
    WITH ours AS (SELECT * REPLACE (value::VARCHAR::DOUBLE AS value) FROM invoices),
    theirs({", ".join(_COLUMNS)}) AS (
        SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM ledger_entries
    )
"""


def _null_safe_equal(*columns: str) -> str:
    return " AND ".join(f"a.{name} IS NOT DISTINCT FROM b.{name}" for name in columns)


INVOICES_NOT_IN_LEDGER = (
    f"{_ALIGNED} FROM ours a ANTI JOIN theirs b ON {_null_safe_equal(*_COLUMNS)}"
)

UNMATCHED_ROWS = f"""
    {_ALIGNED}
    SELECT 'invoices' AS side, *, (SELECT count(*) FROM ours) AS side_rows
    FROM ours a ANTI JOIN theirs b ON {_null_safe_equal(*_COLUMNS)}
    UNION ALL
    SELECT 'ledger', *, (SELECT count(*) FROM theirs)
    FROM theirs a ANTI JOIN ours b ON {_null_safe_equal(*_COLUMNS)}
"""

ROW_COUNT_MISMATCHES = f"""
    {_ALIGNED}
    SELECT {", ".join(_COLUMNS)},
        count(*) FILTER (is_ours) AS invoice_rows, count(*) FILTER (NOT is_ours) AS ledger_rows
    FROM (SELECT *, true AS is_ours FROM ours UNION ALL SELECT *, false FROM theirs)
    GROUP BY ALL HAVING invoice_rows <> ledger_rows
"""

FIELD_DIFFERENCES = f"""
    {_ALIGNED},
    our_numbers AS (
        SELECT invoice_id, count(DISTINCT ours) AS m, any_value(ours) AS a FROM ours GROUP BY 1
    ), their_numbers AS (
        SELECT invoice_id, count(DISTINCT theirs) AS n, any_value(theirs) AS b
        FROM theirs WHERE invoice_id IS NOT NULL GROUP BY 1
    ), compared AS (
        SELECT *, [name FOR name IN [
            if({_null_safe_equal("legal_entity")}, NULL, 'legal_entity'),
            if({_null_safe_equal("counter_party")}, NULL, 'counter_party'),
            if({_null_safe_equal("rating")}, NULL, 'rating'),
            if({_null_safe_equal("status")}, NULL, 'status'),
            if({_null_safe_equal("value")} OR abs(a.value - b.value) <= 0.005::DOUBLE, NULL, 'value')
        ] IF name IS NOT NULL] AS unequal
        FROM our_numbers FULL JOIN their_numbers USING (invoice_id)
    )
    SELECT invoice_id,
        CASE
            WHEN n IS NULL THEN 'only_invoices'
            WHEN m IS NULL THEN 'only_ledger'
            WHEN m > 1 OR n > 1 THEN 'ambiguous'
            WHEN len(unequal) > 0 THEN 'differs'
        END AS outcome,
        if(outcome = 'differs', unequal, []) AS fields
    FROM compared WHERE outcome IS NOT NULL
"""

# Union of both systems, rounded to cents. Casting via VARCHAR rounds each amount's printed value.
INVOICE_LEDGER_UNION = """(
    SELECT *, false AS in_ledger FROM invoices
    UNION ALL
    SELECT * REPLACE (
        if(abs(amount) < 0.001, 0, try_cast(amount::VARCHAR AS DECIMAL(18, 2))) AS amount
    ), true
    FROM ledger_entries
)"""

SIDE_COUNTS = """
    count(*) FILTER (NOT in_ledger) AS invoice_rows, count(*) FILTER (in_ledger) AS ledger_rows
"""

GAP = "coalesce(sum(if(in_ledger, value, -value)), 0)::VARCHAR::DOUBLE AS gap"

UNBALANCED_CELLS = f"""
    FROM (
        SELECT {grain_and_labels("legal_entity", "counter_party", "status")}, {SIDE_COUNTS},
            coalesce(sum(value) FILTER (NOT in_ledger), 0)::VARCHAR::DOUBLE AS invoice_total,
            coalesce(sum(value) FILTER (in_ledger), 0)::VARCHAR::DOUBLE AS ledger_total,
            {GAP}
        FROM {INVOICE_LEDGER_UNION} {group_by_all_subsets("legal_entity", "counter_party", "status")}
    )
    WHERE invoice_rows <> ledger_rows OR gap <> 0
"""

RENUMBERED_ENTRIES = f"""
    {_ALIGNED},
    open_invoices AS (
        SELECT *, row_number() OVER (
            PARTITION BY legal_entity, counter_party, status, amount ORDER BY invoice_id, value
        ) AS turn
        FROM (SELECT *, value::VARCHAR::DOUBLE AS amount FROM invoices)
        ANTI JOIN theirs USING (invoice_id)
    ), open_entries AS (
        SELECT *, row_number() OVER (
            PARTITION BY legal_entity, counter_party, status, value ORDER BY invoice_id NULLS LAST
        ) AS turn
        FROM theirs ANTI JOIN ours USING (invoice_id)
    )
    SELECT a.invoice_id, b.invoice_id AS doc_no, a.legal_entity, a.counter_party, a.status, a.value
    FROM open_invoices a JOIN open_entries b
    ON {_null_safe_equal("legal_entity", "counter_party", "status", "turn")} AND a.amount = b.value
"""
