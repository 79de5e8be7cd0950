"""Test that every query with an exact result matches its reference SQL in columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyfold import settings
from tallyfold.plans import (
    changes,
    changes_sql,
    combining,
    combining_sql,
    exports,
    exports_sql,
    file_reports,
    file_reports_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    ownership,
    ownership_sql,
    quality,
    quality_sql,
    reconciliation,
    reconciliation_sql,
    report,
    report_sql,
    reshaping,
    reshaping_sql,
    summaries,
    summaries_sql,
)
from tallyfold.streaming import (
    balances,
    daily,
    inbox,
    live_report,
    open_items,
    results_sql,
)
from tests.support import LARGE_DATA_CONF, assert_matches_sql, with_settings

REFERENCE_SQL = {
    file_reports.invoice_report: file_reports_sql.REPORT_FROM_FILES,
    file_reports.invoice_report_outer: file_reports_sql.OUTER_REPORT_FROM_FILES,
    file_reports.compare_report_outputs: file_reports_sql.REPORT_DIFFERENCES,
    report.invoice_report_from_tables: report_sql.REPORT,
    report.invoice_report_outer_from_tables: report_sql.OUTER_REPORT,
    report.enrich_invoices: report_sql.ENRICHED_INVOICES,
    report.counterparty_wide_rating: report_sql.COUNTERPARTY_WIDE_RATING,
    report.top_counterparties: report_sql.TOP_COUNTERPARTIES,
    ingest.normalize_newlines: ingest_sql.UNIX_NEWLINES,
    ingest.load_invoice_files: ingest_sql.INVOICES_BY_POSITION,
    ingest.load_invoice_files_by_header: ingest_sql.INVOICES_BY_HEADER,
    ingest.validate_input_files: ingest_sql.REJECTED_LINES,
    ingest.infer_file_schemas: ingest_sql.FILE_SCHEMAS,
    ingest.infer_folder_schema: ingest_sql.FOLDER_SCHEMAS,
    ingest.convert_text_fields: ingest_sql.CONVERTED_FIELDS,
    ingest.mailed_repeats: ingest_sql.MAILED_DUPLICATES,
    ingest.load_tier_files: ingest_sql.TIERS_BY_POSITION,
    ingest.delivered_lines: ingest_sql.DELIVERED_LINES,
    ingest.field_counts: ingest_sql.FIELD_COUNTS,
    ingest.repeated_deliveries: ingest_sql.DUPLICATE_DELIVERIES,
    exports.export_invoices_csv: exports_sql.INVOICES_READ_BACK,
    exports.format_delimited: exports_sql.INVOICE_LINES,
    exports.export_tiers_csv: exports_sql.TIERS_READ_BACK,
    exports.export_tiers_text: exports_sql.TIER_LINES,
    exports.reread_with_inferred_types: exports_sql.INVOICES_WITH_INFERRED_TYPES,
    reshaping.conform_columns: reshaping_sql.CONFORMED_LEDGER,
    reshaping.rename_column: reshaping_sql.CHANGES_BY_ARRIVAL,
    reshaping.union_all_by_name: reshaping_sql.AUDIT_TABLE,
    reshaping.fill_null: reshaping_sql.NULLS_FILLED,
    reshaping.fill_falsy: reshaping_sql.FALSY_VALUES_FILLED,
    reshaping.key_by: reshaping_sql.KEYED_INVOICES,
    reshaping.sort_multi_key: reshaping_sql.INVOICE_REGISTER,
    reshaping.weighted_invoices: reshaping_sql.WEIGHTED_INVOICES,
    reshaping.invoices_to_watch: reshaping_sql.INVOICES_TO_WATCH,
    reshaping.invoice_postings: reshaping_sql.INVOICE_POSTINGS,
    reshaping.project_columns: reshaping_sql.REPORT_INPUT_COLUMNS,
    reshaping.accrued_invoices: reshaping_sql.ACCRUED_INVOICES,
    reshaping.rename_columns: reshaping_sql.RENAMED_LEDGER,
    reshaping.add_constant_column: reshaping_sql.INVOICES_AS_INSERTS,
    reshaping.cast_columns: reshaping_sql.PLAIN_NUMBERS,
    combining.join_full_outer: combining_sql.INVOICES_JOINED_TO_LEDGER,
    combining.join_right_wins: combining_sql.INVOICES_WITH_LEDGER_OVERRIDES,
    combining.join_outer_suffixed: combining_sql.ARAP_AND_ACCR_TOTALS,
    combining.cogroup: combining_sql.ROWS_BY_INVOICE_NUMBER,
    combining.cogroup_matched: combining_sql.MATCHED_ROWS,
    combining.group_collect: combining_sql.CHANGE_HISTORIES,
    combining.join_inner: combining_sql.TIERED_LEDGER,
    combining.join_inner_composite: combining_sql.INVOICE_AND_LEDGER_RATINGS,
    combining.counterparty_statements: combining_sql.COUNTERPARTY_STATEMENTS,
    summaries.aggregate_by_key: summaries_sql.TOTALS_BY_PAIR,
    summaries.conditional_sums: summaries_sql.TOTALS_BY_STATUS,
    summaries.custom_reducer: summaries_sql.EXTREMES_AND_CHECKSUMS,
    summaries.mixed_reducers: summaries_sql.CHECKED_SUBTOTALS,
    summaries.subtotals_any_dimensions: summaries_sql.FOUR_WAY_SUBTOTALS,
    summaries.subtotals_chosen_sets: summaries_sql.MANAGEMENT_SUMMARY,
    summaries.subtotals_non_additive: summaries_sql.NON_ADDITIVE_SUBTOTALS,
    summaries.row_counts: summaries_sql.ROW_COUNTS,
    summaries.group_sum: summaries_sql.TOTALS_BY_ENTITY_AND_STATUS,
    summaries.group_max: summaries_sql.MAXIMA_BY_COUNTERPARTY,
    summaries.pair_exposures: summaries_sql.PAIR_EXPOSURES,
    summaries.change_counts: summaries_sql.CHANGE_COUNTS,
    summaries.rating_breakdown: summaries_sql.RATING_BREAKDOWN,
    quality.report_control_totals: quality_sql.CONTROL_TOTALS,
    quality.tier_coverage: quality_sql.TIER_COVERAGE,
    quality.status_code_use: quality_sql.STATUS_CODE_USE,
    quality.repeated_invoices: quality_sql.DUPLICATE_INVOICE_IDS,
    quality.profile_invoices: quality_sql.INVOICE_PROFILE,
    quality.cleaned_invoice_report: quality_sql.CLEANED_REPORT,
    quality.copied_invoices: quality_sql.DUPLICATE_INVOICE_ROWS,
    quality.misspelt_counterparties: quality_sql.MISSPELT_COUNTERPARTIES,
    reconciliation.reconcile_tables: reconciliation_sql.UNMATCHED_ROWS,
    reconciliation.reconcile_multiplicity: reconciliation_sql.ROW_COUNT_MISMATCHES,
    reconciliation.reconcile_fields: reconciliation_sql.FIELD_DIFFERENCES,
    reconciliation.reconcile_subtotals: reconciliation_sql.UNBALANCED_CELLS,
    reconciliation.match_renumbered_entries: reconciliation_sql.RENUMBERED_ENTRIES,
    reconciliation.invoices_not_in_ledger: reconciliation_sql.INVOICES_NOT_IN_LEDGER,
    changes.upsert_invoices: changes_sql.CURRENT_INVOICES,
    changes.upsert_tiers: changes_sql.CURRENT_TIERS,
    changes.refresh_invoice_report: changes_sql.CURRENT_REPORT,
    changes.retier_impact: changes_sql.RETIER_IMPACT,
    changes.monthly_totals_by_tier: changes_sql.MONTHLY_TOTALS_BY_TIER,
    history.invoice_versions: history_sql.INVOICE_VERSIONS,
    history.balance_roll_forward: history_sql.MONTHLY_BALANCES,
    live_report.stream_invoice_report: results_sql.STREAMED_REPORT,
    inbox.stream_load_invoice_files: results_sql.LOAD_LOG,
    balances.stream_open_balances: results_sql.OPEN_BALANCES,
    daily.stream_daily_totals: results_sql.DAILY_TOTALS,
    open_items.stream_reconcile: results_sql.OPEN_ITEMS,
    ownership.ultimate_parents: ownership_sql.ULTIMATE_PARENTS,
    ownership.ownership_subtotals: ownership_sql.OWNERSHIP_SUBTOTALS,
    ownership.company_group_report: ownership_sql.COMPANY_GROUP_REPORT,
}

# Queries that partition their work differently for hot keys or large files.
SIZE_DEPENDENT_QUERIES = [
    report.enrich_invoices,
    ingest.load_invoice_files_by_header,
    reshaping.sort_multi_key,
    combining.join_full_outer,
    combining.join_right_wins,
    combining.cogroup_matched,
    combining.counterparty_statements,
    summaries.subtotals_non_additive,
    reconciliation.match_renumbered_entries,
    changes.upsert_invoices,
    changes.monthly_totals_by_tier,
    history.balance_roll_forward,
    inbox.stream_load_invoice_files,
]

# Queries that write files, iterate or stream, for which empty input is an edge case.
MULTI_STEP_QUERIES = [
    file_reports.compare_report_outputs,
    ingest.load_invoice_files,
    exports.export_invoices_csv,
    reshaping.sort_multi_key,
    summaries.custom_reducer,
    summaries.subtotals_chosen_sets,
    quality.profile_invoices,
    changes.refresh_invoice_report,
    history.balance_roll_forward,
    ingest.infer_folder_schema,
    inbox.stream_load_invoice_files,
    balances.stream_open_balances,
    open_items.stream_reconcile,
    ownership.ownership_subtotals,
]

MULTI_BATCH_CONF = {settings.BYTES_PER_BATCH.key: 1, settings.FILES_PER_BATCH.key: 10}

# Scenario name -> (input tables fixture, session config, queries).
SCENARIOS = {
    "sample": ("small_tables", {}, REFERENCE_SQL),
    "awkward": ("awkward_tables", MULTI_BATCH_CONF, REFERENCE_SQL),
    "as_if_large": ("awkward_tables", LARGE_DATA_CONF, SIZE_DEPENDENT_QUERIES),
    "empty": ("empty_tables", {}, MULTI_STEP_QUERIES),
}
CASES = [
    (name, query) for name, (*_, queries) in SCENARIOS.items() for query in queries
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a future per selected case. Cases run concurrently since planning dominates their runtime."""

    def run_comparison(query, data_dir, conf):
        session = spark.newSession()
        with with_settings(session, conf):
            assert_matches_sql(query(session, data_dir), REFERENCE_SQL[query], data_dir)

    pool, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        if item.path == request.path:
            scenario, query = (
                item.callspec.params["scenario"],
                item.callspec.params["query"],
            )
            fixture_name, conf, _ = SCENARIOS[scenario]
            data_dir = request.getfixturevalue(fixture_name)
            futures[scenario, query] = pool.submit(
                run_comparison, query, data_dir, conf
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("scenario", "query"), CASES)
def test_query_matches_reference_sql(comparisons, scenario, query):
    comparisons[scenario, query].result()
