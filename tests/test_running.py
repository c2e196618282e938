"""Blockwise running aggregates and row numbers match a single window over the whole group."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chesslake.operators.ranking import desc_integer_terms, deduplicate_by_key
from chesslake.operators.running import with_row_numbers, with_running_aggregates
from tests.helpers import assert_same_rows, values


@pytest.fixture
def rows(spark):
    """Unordered, skewed rows with gaps and nulls; one key and one label each cover a third."""
    return spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id % 40) AS key",
        "id * 7919 % 10007 - 50 AS place",
        "nullif(id % 11 - 3, 5) AS amount",
        "if(id < 1000, 'same', nullif(string(id % 500), '7')) AS label",
    )


@pytest.mark.parametrize("block_size", [1, 64, 10**6])
def test_running_sum_and_max_over_preceding_rows(rows, block_size):
    block = F.floor(F.col("place") / block_size)
    actual = with_running_aggregates(
        rows,
        ["key"],
        block,
        ["place"],
        sums={"total": "amount"},
        maxima={"peak": "amount"},
    )
    window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sum = F.zeroifnull(F.sum("amount").over(window))
    running_max = F.max("amount").over(window)
    assert_same_rows(
        actual, rows.withColumns({"total": running_sum, "peak": running_max})
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_row_numbers_are_contiguous_across_range_partitions(
    configure, rows, broadcast_bytes
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
        }
    )
    labels_df = rows.select("key", "label")
    order = [F.asc_nulls_last("label")]
    expected = labels_df.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy(order))
    )
    assert_same_rows(with_row_numbers(labels_df, ["key"], order, "n"), expected)


def test_incremental_deduplication_matches_single_pass(rows):
    def deduplicate(df):
        return deduplicate_by_key(
            df, ["key"], desc_integer_terms("amount"), summed=["copies"]
        )

    rows = rows.withColumn("copies", F.lit(1))
    merged_df = deduplicate(
        deduplicate(rows.filter("place < 4000")).union(
            deduplicate(rows.filter("place >= 4000"))
        )
    )
    assert_same_rows(merged_df, deduplicate(rows))
    assert (
        set(values(merged_df, "amount")) == {7}
        and sum(values(merged_df, "copies")) == 3000
    )
