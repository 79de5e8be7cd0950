"""DuckDB SQL equivalents of the queries in ``summaries``."""

from tallyfold.plans.report_sql import (
    group_by_all_subsets,
    grain_and_labels,
    build_report_query,
)

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS source, count(*) AS row_count FROM {table}"
    for table in (
        "invoices",
        "tiers",
        "ledger_entries",
        "invoice_changes",
        "tier_changes",
    )
)

TOTALS_BY_ENTITY_AND_STATUS = """
    SELECT legal_entity, status, sum(value)::VARCHAR::DOUBLE AS value FROM invoices GROUP BY ALL
"""

MAXIMA_BY_COUNTERPARTY = """
    SELECT counter_party, max(rating) AS rating, max(value) AS value FROM invoices GROUP BY ALL
"""

TOTALS_BY_PAIR = """
    SELECT legal_entity, counter_party, sum(value)::VARCHAR::DOUBLE AS value, max(rating) AS rating
    FROM invoices GROUP BY ALL
"""


def _total(condition: str) -> str:
    return f"coalesce(sum(value) FILTER ({condition}), 0)::VARCHAR::DOUBLE"


TOTALS_BY_STATUS = f"""
    SELECT legal_entity, counter_party,
        {_total("status = 'ARAP'")} AS sum_arap,
        {_total("status = 'ACCR'")} AS sum_accr,
        {_total("status = 'PAID'")} AS sum_paid,
        {_total("status = 'PEND'")} AS sum_pend,
        {_total("status = 'VOID'")} AS sum_void,
        {_total("(status IN ('ARAP', 'ACCR', 'PAID', 'PEND', 'VOID')) IS NOT TRUE")} AS sum_other
    FROM invoices GROUP BY ALL
"""

PAIR_EXPOSURES = f"""
    SELECT legal_entity, counter_party, {_total("status IN ('ARAP', 'ACCR')")} AS exposure,
        greatest({_total("status = 'ARAP'")}, {_total("status = 'ACCR'")}) AS larger_part
    FROM invoices GROUP BY ALL
"""

EXTREMES_AND_CHECKSUMS = """
    SELECT counter_party, if(abs(min(value)) > max(value), min(value), max(value)) AS value,
        bit_xor(rating) AS rating
    FROM invoices GROUP BY counter_party
"""

CHANGE_COUNTS = f"""
    SELECT grouping(legal_entity, change_type)::INT AS grain, legal_entity, change_type,
        count(*) AS change_rows
    FROM invoice_changes {group_by_all_subsets("legal_entity", "change_type")}
"""

RATING_BREAKDOWN = f"""
    SELECT {grain_and_labels("rating", "status").replace("'Total'", "'All'")}, count(*) AS invoice_rows
    FROM invoices {group_by_all_subsets("rating", "status")}
"""

FOUR_WAY_SUBTOTALS = f"""
    SELECT {grain_and_labels("legal_entity", "counter_party", "status", "rating")},
        count(*) AS invoice_rows, {_total("true")} AS total_value, max(value) AS max_value
    FROM invoices {group_by_all_subsets("legal_entity", "counter_party", "status", "rating")}
"""

MANAGEMENT_SUMMARY = f"""
    SELECT {grain_and_labels("tier", "legal_entity", "status")},
        count(*) AS invoice_rows, {_total("true")} AS total_value, max(rating) AS max_rating
    FROM invoices JOIN tiers USING (counter_party)
    GROUP BY GROUPING SETS ((tier, legal_entity, status), (tier, legal_entity), tier, status, ())
    HAVING count(*) > 0
"""

NON_ADDITIVE_SUBTOTALS = f"""
    SELECT {grain_and_labels("legal_entity", "counter_party", "tier")},
        count(DISTINCT invoice_id) AS distinct_invoices, avg(rating) AS mean_rating,
        list_sort(list(value), 'ASC', 'NULLS LAST')[(count(value) + 1) // 2] AS median_value
    FROM invoices JOIN tiers USING (counter_party)
    WHERE legal_entity IS NOT NULL AND tier IS NOT NULL
    {group_by_all_subsets("legal_entity", "counter_party", "tier")}
"""

_CHECKED_MEASURES = """
    sum(value)::VARCHAR::DOUBLE AS value, max(rating) AS rating,
    if(count(*) = 1, sum(invoice_id), (sum(invoice_id) % 1000000007 + 1000000007) % 1000000007)
        ::BIGINT AS invoice_id
"""

CHECKED_SUBTOTALS = build_report_query(
    """FROM invoices JOIN tiers USING (counter_party)
    WHERE legal_entity IS NOT NULL AND tier IS NOT NULL""",
    _CHECKED_MEASURES,
)
