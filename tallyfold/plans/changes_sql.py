"""DuckDB SQL equivalents of ``changes``, fully recomputed from the change logs."""

from tallyfold.plans.report_sql import MEASURES, build_report_query, report_input_query

LIVE_CHANGED_INVOICES = """(
    SELECT invoice_id, legal_entity, counter_party, rating, status, value,
        change_id AS last_change_id
    FROM invoice_changes
    QUALIFY change_type <> 'delete' AND 1 = row_number()
        OVER (PARTITION BY invoice_id ORDER BY changed_at DESC NULLS LAST, change_id DESC)
)"""

CURRENT_INVOICES = f"""
    FROM {LIVE_CHANGED_INVOICES}
    UNION ALL
    SELECT *, NULL FROM invoices ANTI JOIN invoice_changes USING (invoice_id)
"""

CURRENT_REPORT = build_report_query(report_input_query(f"({CURRENT_INVOICES})"))

_BASE_TIERS = "(SELECT counter_party, min(tier) AS old_tier FROM tiers GROUP BY ALL)"

_TIER_TRANSITIONS = f"""(
    SELECT counter_party, old_tier, if(change_id IS NULL, old_tier, tier) AS new_tier, change_id
    FROM {_BASE_TIERS}
    FULL JOIN (
        FROM tier_changes QUALIFY 1 = row_number()
            OVER (PARTITION BY counter_party ORDER BY effective_at DESC NULLS LAST, change_id DESC)
    ) USING (counter_party)
)"""

CURRENT_TIERS = f"""
    SELECT counter_party, new_tier AS tier, change_id AS last_change_id
    FROM {_TIER_TRANSITIONS} WHERE counter_party IS NOT NULL AND new_tier IS NOT NULL
"""

RETIER_IMPACT = f"""
    SELECT * EXCLUDE (max_rating) FROM (
        SELECT old_tier, new_tier, count(DISTINCT counter_party) AS counterparties, {MEASURES}
        FROM invoices LEFT JOIN {_TIER_TRANSITIONS} USING (counter_party)
        WHERE counter_party IS NOT NULL GROUP BY ALL
    )
"""

MONTHLY_TOTALS_BY_TIER = f"""
    SELECT date_trunc('month', changed_at AT TIME ZONE 'UTC')::DATE AS month, legal_entity, tier,
        count(*) AS invoice_rows, {MEASURES}
    FROM (
        SELECT i.*, if(r.change_id IS NULL, old_tier, r.tier) AS tier
        FROM invoice_changes i
        LEFT JOIN {_BASE_TIERS} s ON s.counter_party = i.counter_party
        LEFT JOIN tier_changes r ON r.counter_party = i.counter_party
            AND coalesce(effective_at, '-infinity') <= changed_at
        WHERE change_type = 'insert' AND changed_at IS NOT NULL
        QUALIFY 1 = row_number()
            OVER (PARTITION BY i.change_id ORDER BY effective_at DESC NULLS LAST, r.change_id DESC)
    )
    GROUP BY ALL
"""
