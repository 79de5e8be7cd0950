"""DuckDB SQL equivalents of the ``history`` plans, computed from the full change log."""

# ``turn`` is the per-invoice sequence number: 0 for invoice table rows, incremented by each change.
_ORDERED_CHANGES_CTE = """
    WITH changes AS (
        SELECT *, row_number()
            OVER (PARTITION BY invoice_id ORDER BY changed_at NULLS FIRST, change_id) AS turn
        FROM (SELECT DISTINCT * FROM invoice_changes)
    ), live AS (
        SELECT *, 0 AS turn FROM invoices
        UNION ALL BY NAME
        FROM changes WHERE change_type <> 'delete'
    )
"""

INVOICE_VERSIONS = f"""
    {_ORDERED_CHANGES_CTE}
    SELECT v.invoice_id, v.legal_entity, v.counter_party, v.rating, v.status, v.value, v.change_id,
        v.changed_at AS valid_from, later.change_id AS ended_by, later.changed_at AS valid_to
    FROM live v LEFT JOIN changes later
        ON later.invoice_id = v.invoice_id AND later.turn = v.turn + 1
"""


def _total(condition: str) -> str:
    return f"coalesce(sum(amount) FILTER ({condition}), 0)::VARCHAR::DOUBLE"


MONTHLY_BALANCES = f"""
    {_ORDERED_CHANGES_CTE}, kinds AS (
        SELECT invoice_id, turn, date_trunc('month', changed_at AT TIME ZONE 'UTC')::DATE AS posted,
            CASE
                WHEN change_type = 'delete' THEN 'deleted'
                WHEN EXISTS (FROM live WHERE invoice_id = c.invoice_id AND turn = c.turn - 1)
                    THEN 'amended'
                ELSE 'added'
            END AS kind
        FROM changes c
    ), effects AS (
        SELECT legal_entity, status, value AS amount FROM invoices
        UNION ALL BY NAME
        SELECT legal_entity, status, if(v.turn = k.turn, value, -value) AS amount, posted, kind
        FROM live v JOIN kinds k ON k.invoice_id = v.invoice_id AND k.turn - v.turn IN (0, 1)
    )
    SELECT month, legal_entity, status,
        {_total("posted IS NULL OR posted < month")} AS opening,
        {_total("posted = month AND kind = 'added'")} AS added,
        {_total("posted = month AND kind = 'amended'")} AS amended,
        {_total("posted = month AND kind = 'deleted'")} AS deleted,
        {_total("posted IS NULL OR posted <= month")} AS closing
    FROM effects, (SELECT DISTINCT posted AS month FROM kinds WHERE posted IS NOT NULL)
    WHERE status IN ('ARAP', 'ACCR')
    GROUP BY ALL
"""
