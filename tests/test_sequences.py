"""Splitting a hot key redistributes its rows across partitions without changing the results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lead, lit, spark_partition_id, when

from tests.support import assert_rows_equal, create_df, get_physical_plan
from tillflow.operators.sequences import Sequences
from tillflow.operators.skew import Spread, find_hot_key_boundaries, join_aggregates
from tillflow.session import overridden

NUM_ROWS = 20_000
ORDER = ["ts", "seq"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows: a third share one key and timestamp, and a tenth have a null key."""
    seq = col("id")
    return spark.range(NUM_ROWS).select(
        seq.alias("seq"),
        when(seq % 3 == 0, -1).when(seq % 7 != 0, seq % 500).alias("key"),
        when(seq % 3 == 0, 5).otherwise(F.hash(seq) % 50).alias("ts"),
        when(seq % 4999 == 3, seq).alias("rare"),
        F.hash(seq, lit(1)).alias("dense"),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sequence_operations_match_native_window_functions(rows, keys):
    sequences = Sequences(rows, keys, ORDER)
    window = Window.partitionBy(*keys).orderBy(*ORDER)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    sparse, dense = col("rare"), col("dense")
    cases = [
        (sequences.with_next(rows, found=dense), lead(dense).over(window)),
        (
            sequences.with_previous(rows, found=sparse),
            last(sparse, True).over(preceding_window),
        ),
        (
            sequences.with_running_max(rows, found=dense),
            F.max(dense).over(preceding_window),
        ),
        (
            sequences.with_running_sum(rows, found=sparse),
            F.sum(sparse).over(preceding_window),
        ),
    ]
    for actual_df, expected_col in cases:
        assert_rows_equal(actual_df, rows.withColumn("found", expected_col).collect())


def test_hot_key_is_distributed_across_partitions(spark, rows):
    lead_df = Sequences(rows, ["key"], ORDER).with_next(rows, found=col("dense"))
    tagged_df = lead_df.withColumn("task", spark_partition_id())
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = [row.task for row in tagged_df.collect() if row.key == -1]
    assert max(map(partition_ids.count, set(partition_ids))) < 0.6 * len(partition_ids)


def test_only_hot_keys_are_split_or_salted(rows):
    assert list(find_hot_key_boundaries(rows, "key", ORDER)) == [-1]
    assert Spread.measured(rows, "key").keys == (-1,)
    assert Spread.measured(rows, "seq").salts == 1


def test_join_aggregates_matches_null_keys(spark):
    df = create_df(spark, [(None,), (None,), (1,)], "key bigint")
    joined_df = join_aggregates(df, df.groupBy("key").count(), ["key"], "inner")
    assert_rows_equal(joined_df, [(None, 2), (None, 2), (1, 1)])


def test_join_aggregates_supports_aqe_skew_join(spark, rows):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overridden(spark, skew_join_conf):
        joined_df = join_aggregates(rows, rows.groupBy("key").count(), ["key"], "left")
        assert len(joined_df.collect()) == NUM_ROWS
        assert "skew=true" in get_physical_plan(joined_df)
