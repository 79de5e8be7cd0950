"""DuckDB SQL equivalents of ``file_reports``."""

from tallyfold.plans.ingest_sql import (
    INVOICES_BY_HEADER,
    INVOICES_BY_POSITION,
    TIERS_BY_HEADER,
    TIERS_BY_POSITION,
)
from tallyfold.plans.report_sql import (
    EXACT_MEASURES,
    build_report_query,
    report_input_query,
)

_INNER_ROWS = report_input_query(f"({INVOICES_BY_HEADER})", f"({TIERS_BY_HEADER})")
_OUTER_ROWS = f"FROM ({INVOICES_BY_POSITION}) FULL JOIN ({TIERS_BY_POSITION}) USING (counter_party)"

REPORT_FROM_FILES = build_report_query(_INNER_ROWS)

OUTER_REPORT_FROM_FILES = build_report_query(_OUTER_ROWS)

REPORT_DIFFERENCES = f"""
    WITH written AS (
        SELECT side, nullif(legal_entity, '') AS legal_entity,
            nullif(counter_party, '') AS counter_party, nullif(tier, '') AS tier,
            max_rating, sum_arap, sum_accr
        FROM (
            SELECT 'inner' AS side, * FROM ({build_report_query(_INNER_ROWS, EXACT_MEASURES)})
            UNION ALL
            SELECT 'outer', * FROM ({build_report_query(_OUTER_ROWS, EXACT_MEASURES)})
        )
    )
    SELECT * REPLACE (sum_arap::VARCHAR::DOUBLE AS sum_arap, sum_accr::VARCHAR::DOUBLE AS sum_accr)
    FROM (
        SELECT *, count(*) OVER (PARTITION BY side) AS side_rows
        FROM written
        QUALIFY 1 = count(DISTINCT side)
            OVER (PARTITION BY legal_entity, counter_party, tier, max_rating, sum_arap, sum_accr)
    )
"""
