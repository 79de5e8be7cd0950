"""Results remain correct when tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, least, lit

from tallyfold.operators.joins import join
from tallyfold.operators.ordering import number_rows, number_within
from tallyfold.operators.skew import row_salt
from tallyfold.sources.files import publish_archive
from tests.support import assert_rows_equal, with_settings


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after its first batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost for the test")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.fixture
def keys(spark, as_if_large):
    """Yield a skewed DataFrame with one row each for keys 0 to 99 and 200 rows for key 100."""
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        yield spark.range(300, numPartitions=2).select(least("id", lit(100)).alias("k"))


def test_row_salt_is_independent_of_row_order(keys):
    reordered_df = keys.sortWithinPartitions(desc("k"))
    assert_rows_equal(
        reordered_df.select("k", row_salt(reordered_df)),
        keys.select("k", row_salt(keys)),
    )


def test_skew_join_is_correct_after_task_retry(spark, keys):
    assert_rows_equal(
        join(
            fail_first_task_attempt(keys), spark.range(101).toDF("k"), ["k"], how="full"
        ),
        keys,
    )


def test_row_numbers_are_correct_after_task_retry(keys):
    assert_rows_equal(
        number_rows(fail_first_task_attempt(keys), ["k"]),
        [(n + 1, min(n, 100)) for n in range(300)],
    )
    assert_rows_equal(
        number_within(fail_first_task_attempt(keys), ["k"], ["k"], "turn"),
        [(min(n, 100), max(n - 99, 1)) for n in range(300)],
    )


def test_publish_archive_writes_all_files_after_task_retry(keys, tmp_path):
    archive_df = keys.filter("k < 100").selectExpr(
        "'s' AS source", "k AS file_id", "string(k) content"
    )
    publish_archive(fail_first_task_attempt(archive_df), str(tmp_path / "out"))
    written_files = {
        path.name: path.read_text() for path in (tmp_path / "out" / "s").glob("[!.]*")
    }
    assert written_files == {f"{file_id}.csv": str(file_id) for file_id in range(100)}
