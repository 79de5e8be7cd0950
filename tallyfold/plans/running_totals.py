"""Persisted report aggregates that support incremental inserts and retractions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType

from tallyfold.functions.money import MONEY_TOTAL, total
from tallyfold.operators.columns import union_by_name
from tallyfold.operators.subtotals import TOTAL_LABEL, dimension_combinations
from tallyfold.plans import report
from tallyfold.schemas import make_schema
from tallyfold.sources.locations import Location
from tallyfold.sources.scratch import materialize, scratch_scope
from tallyfold.sources.sorted_files import SLOT_RANGE_COLUMN, SortedFiles
from tallyfold.sources.stored import KeyedTable, StoredTable

MEASURE_TYPES = {"max_rating": IntegerType(), **dict.fromkeys(report.SUMS, MONEY_TOTAL)}

_ADDITIVE_MEASURES = ["row_count", *report.SUMS]
_TIER_COUNTS_SCHEMA = make_schema(
    counter_party=StringType(), tier=StringType(), copies=LongType()
)


def contributions(invoices: DataFrame) -> DataFrame:
    """Map each invoice to its contribution to the report's measures."""
    return invoices.select(
        *report.PAIR_KEYS,
        col("rating").alias("max_rating"),
        report.value_with_status("ARAP").alias("sum_arap"),
        report.value_with_status("ACCR").alias("sum_accr"),
        report.is_open().alias("has_open"),
    )


class RunningTotals(StoredTable):
    """Per-key totals, updated by appending each batch's signed deltas.

    A sum can be retracted by subtraction, but a maximum cannot. Rows are therefore counted per
    rating, and the maximum is the highest rating that still has rows. Removing an invoice does not
    require rereading any others. The table is sorted by its last key column.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        schema = make_schema(
            **dict.fromkeys(keys, StringType()),
            **MEASURE_TYPES,
            has_open=BooleanType(),
            row_count=LongType(),
        )
        super().__init__(spark, path, schema, keys[-1:])
        self._keys = list(keys)

    def create(self, rows: DataFrame) -> None:
        super().create(self.in_ranges(self._merge(_apply_sign(rows, 1))))

    def add(
        self, version: int, added: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Append a batch of added and removed rows, both in the ``contributions`` schema."""
        deltas = _apply_sign(added, 1)
        if removed is not None:
            deltas = union_by_name([deltas, _apply_sign(removed, -1)])
        self._append(version, self.in_ranges(self._merge(deltas)))

    def range_count(self, version: int) -> int:
        """Return a suitable number of ranges for partitioning a version's ``totals``."""
        return self._files.range_count(self._stored(version))

    def totals(
        self,
        version: int | None = None,
        keys: DataFrame | None = None,
        num_ranges: int | None = None,
    ) -> DataFrame:
        """Return the ``row_count`` and measures for each key that still has rows.

        If ``num_ranges`` is set, the result is partitioned as in ``SortedFiles.in_ranges``.
        """
        # Each batch is pre-aggregated, so both aggregations can share one shuffle by key.
        rows = self._stored(version, keys)
        within = [SLOT_RANGE_COLUMN] if num_ranges else []
        rows = (
            self._files.in_ranges(rows, num_ranges)
            if num_ranges
            else rows.repartition(*self._keys)
        )
        if sum(map(len, self._folders(version))) > 1:
            rows = self._merge(rows, within)
        return rows.groupBy(*self._keys, *within).agg(
            F.max("max_rating").alias("max_rating"),
            bool_or("has_open").alias("has_open"),
            *[F.sum(name).alias(name) for name in _ADDITIVE_MEASURES],
        )

    def _stored(self, version: int | None, keys: DataFrame | None = None) -> DataFrame:
        base, runs = self._folders(version)
        return self._files.read(base + runs, keys)

    def _as_base(self, version: int) -> DataFrame:
        return self._merge(self._stored(version))

    def _merge(self, deltas: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Sum deltas by key, rating and ``has_open``, dropping groups that net to zero."""
        return (
            deltas.groupBy(*self._keys, *within, "max_rating", "has_open")
            .agg(*[total(name).alias(name) for name in _ADDITIVE_MEASURES])
            .filter(greatest(*[col(name) != 0 for name in _ADDITIVE_MEASURES]))
        )


class StoredReport:
    """The main report, maintained incrementally using the tier snapshot taken at creation.

    Each batch rewrites only the rows of the affected counterparties. The few cross-counterparty
    subtotals are running totals of those rows, so no step aggregates the whole report.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = make_schema(
            grain=IntegerType(),
            **dict.fromkeys(report.DIMENSIONS, StringType()),
            **MEASURE_TYPES,
        )
        self._spark = spark
        self._tiers = SortedFiles(spark, _TIER_COUNTS_SCHEMA, ["counter_party"])
        self._tier_folder = Location(spark, path) / "tiers"
        self._pairs = RunningTotals(spark, f"{path}/pairs", report.PAIR_KEYS)
        self._by_counterparty = KeyedTable(
            spark, f"{path}/rows", schema, ["counter_party"]
        )
        self._across = RunningTotals(
            spark, f"{path}/subtotals", ["legal_entity", "tier"]
        )

    def version(self) -> int:
        """Return the version of the last fully applied batch."""
        return self._across.version()

    def has_opening_rows(self) -> bool:
        """Return whether ``create`` completed an initial load of invoices."""
        return self._across.was_created()

    def create(self, tiers: DataFrame, invoices: DataFrame | None = None) -> None:
        """Initialize the report from ``invoices``, or as empty. No-op if it already exists."""
        self._tiers.write_once(
            self._tiers.in_ranges(report.count_tiers(tiers)), self._tier_folder
        )
        if invoices is not None:
            self._pairs.create(contributions(invoices))
            self._by_counterparty.create(self._rows_of(0))
            self._across.create(_get_leaf_rows(self._by_counterparty.read(0)))

    def apply(
        self, version: int, added: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Apply added and removed invoices to the report, skipping steps already committed."""
        self._pairs.add(
            version, *[contributions(df) for df in (added, removed) if df is not None]
        )

        affected_keys = self._pairs.batch(version).select("counter_party").dropna()
        with scratch_scope(self._spark):
            affected_keys = materialize(affected_keys.distinct(), "counterparties")
            self._by_counterparty.rewrite(
                version, affected_keys, self._rows_of(version, affected_keys)
            )

            self._across.add(
                version,
                _get_leaf_rows(self._by_counterparty.batch(version)),
                _get_leaf_rows(self._by_counterparty.read(version - 1, affected_keys)),
            )

    def read(self) -> DataFrame:
        """Read the report as of the last fully applied batch, matching ``build_report`` output."""
        version = self.version()
        entity_tier_totals = self._across.totals(version).withColumn(
            "counter_party", lit(TOTAL_LABEL)
        )
        return self._by_counterparty.read(version).unionByName(
            report.add_subtotals(
                entity_tier_totals, dimension_combinations(["legal_entity", "tier"])
            )
        )

    def _rows_of(
        self, version: int, counterparties: DataFrame | None = None
    ) -> DataFrame:
        """Build the per-counterparty report rows for the given counterparties (all by default)."""
        # The totals, join, subtotals and write ordering all share a single shuffle of each side.
        num_ranges = self._pairs.range_count(version)
        tiers = self._tiers.in_ranges(
            self._tiers.read([self._tier_folder], counterparties), num_ranges
        )
        totals = self._pairs.totals(version, counterparties, num_ranges)
        leaf_rows = report.build_leaf_rows(totals, tiers, within=[SLOT_RANGE_COLUMN])
        grouping_sets = [
            dims
            for dims in dimension_combinations(report.DIMENSIONS)
            if "counter_party" in dims
        ]
        return report.add_subtotals(
            leaf_rows, grouping_sets, within=[SLOT_RANGE_COLUMN]
        )


def _apply_sign(df: DataFrame, sign: int) -> DataFrame:
    # Negate rather than multiply, which would widen the decimal precision beyond what fits a long.
    signed_sums = {name: col(name) if sign > 0 else -col(name) for name in report.SUMS}
    return df.withColumns({"row_count": lit(sign), **signed_sums})


def _get_leaf_rows(report_rows: DataFrame) -> DataFrame:
    return report_rows.filter(col("grain") == 0).withColumn("has_open", lit(True))
