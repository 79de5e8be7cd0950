"""DuckDB SQL equivalents of the ``report`` queries, which simply join first and then aggregate."""

EXACT_MEASURES = """
    max(rating) AS max_rating,
    coalesce(sum(value) FILTER (status = 'ARAP'), 0) AS sum_arap,
    coalesce(sum(value) FILTER (status = 'ACCR'), 0) AS sum_accr
"""

# Cast totals via VARCHAR because DuckDB's direct cast does not always give the nearest double.
MEASURES = EXACT_MEASURES.replace(" AS sum_", "::VARCHAR::DOUBLE AS sum_")


def grain_and_labels(*dimensions: str) -> str:
    """Build the SELECT list for the grain and labeled dimensions of a grouping sets query."""
    labels = [
        f"if(grouping({d}) = 1, 'Total', {d}::VARCHAR) AS {d}" for d in dimensions
    ]
    return ", ".join([f"grouping({', '.join(dimensions)})::INT AS grain", *labels])


def group_by_all_subsets(*dimensions: str) -> str:
    """Build a GROUP BY clause covering every non-empty subset of the dimensions."""
    column_list = ", ".join(dimensions)
    return f"GROUP BY CUBE ({column_list}) HAVING grouping({column_list}) < {2 ** len(dimensions) - 1}"


def report_input_query(
    invoices_table: str = "invoices", tiers_table: str = "tiers"
) -> str:
    """Build the query that joins and filters the input rows for the main report."""
    return f"""
        SELECT * FROM {invoices_table} JOIN {tiers_table} USING (counter_party)
        WHERE legal_entity IS NOT NULL AND tier IS NOT NULL
        QUALIFY bool_or(status IN ('ARAP', 'ACCR'))
            OVER (PARTITION BY legal_entity, counter_party, tier)
    """


def build_report_query(input_query: str, measures: str = MEASURES) -> str:
    """Build the query for the report's seven grains from invoices already joined to their tiers."""
    dimensions = ("legal_entity", "counter_party", "tier")
    return f"""
        SELECT {grain_and_labels(*dimensions)}, {measures}
        FROM ({input_query}) {group_by_all_subsets(*dimensions)}
    """


REPORT = build_report_query(report_input_query())

OUTER_REPORT = build_report_query(
    "SELECT * FROM invoices FULL JOIN tiers USING (counter_party)"
)

ENRICHED_INVOICES = """
    SELECT legal_entity, i.counter_party, tier, invoice_id, rating, value, status
    FROM invoices i JOIN tiers t ON i.counter_party IS NOT DISTINCT FROM t.counter_party
"""

COUNTERPARTY_WIDE_RATING = f"""
    SELECT *
    FROM (
        SELECT legal_entity, counter_party, tier, {MEASURES} FROM ({report_input_query()}) GROUP BY ALL
    )
    JOIN (SELECT counter_party, max(rating) AS counterparty_rating FROM invoices GROUP BY ALL)
    USING (counter_party)
"""

TOP_COUNTERPARTIES = f"""
    WITH exposures AS (
        SELECT legal_entity, tier, counter_party,
            coalesce(sum(value) FILTER (status IN ('ARAP', 'ACCR')), 0) AS amount
        FROM ({report_input_query()}) GROUP BY ALL
    )
    SELECT legal_entity, tier,
        (row_number() OVER (peers ORDER BY amount DESC, counter_party))::INT AS place,
        counter_party,
        amount::VARCHAR::DOUBLE AS exposure,
        amount / nullif(sum(amount) OVER peers, 0) AS share
    FROM exposures
    WINDOW peers AS (PARTITION BY legal_entity, tier)
    QUALIFY place <= 10
"""
