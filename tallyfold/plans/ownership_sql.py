"""DuckDB SQL equivalents of the ``ownership`` plans, using recursive CTEs."""

from tallyfold.plans.report_sql import MEASURES, build_report_query, report_input_query

_NAMES = """
    SELECT counter_party FROM counterparty_owners UNION SELECT owned_by FROM counterparty_owners
"""

ULTIMATE_PARENTS = f"""
    WITH RECURSIVE followed AS (
        SELECT counter_party, min(owned_by) FILTER (owned_by <> counter_party) AS owner
        FROM ({_NAMES}) LEFT JOIN counterparty_owners USING (counter_party)
        WHERE counter_party IS NOT NULL GROUP BY counter_party
    ), below(counter_party, ultimate_parent, depth) AS (
        SELECT counter_party, counter_party, 0 FROM followed WHERE owner IS NULL
        UNION ALL
        SELECT f.counter_party, ultimate_parent, depth + 1
        FROM below b JOIN followed f ON f.owner = b.counter_party
    )
    SELECT counter_party, ultimate_parent, depth FROM followed LEFT JOIN below USING (counter_party)
"""

OWNERSHIP_SUBTOTALS = f"""
    WITH RECURSIVE families(head, member) AS (
        SELECT counter_party, counter_party
        FROM ({_NAMES} UNION SELECT counter_party FROM invoices) WHERE counter_party IS NOT NULL
        UNION
        SELECT head, counter_party FROM families JOIN counterparty_owners ON owned_by = member
        WHERE counter_party IS NOT NULL
    )
    SELECT head AS counter_party, count(DISTINCT member) AS members, {MEASURES}
    FROM families LEFT JOIN invoices i ON i.counter_party = member GROUP BY head
"""

_REGROUPED_ROWS = f"""
    SELECT * REPLACE (coalesce(ultimate_parent, counter_party) AS counter_party)
    FROM (FROM ({report_input_query()}) LEFT JOIN ({ULTIMATE_PARENTS}) USING (counter_party))
"""

COMPANY_GROUP_REPORT = f"""
    SELECT * RENAME (counter_party AS company_group) FROM ({build_report_query(_REGROUPED_ROWS)})
"""
