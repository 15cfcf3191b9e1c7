"""Tests that block-wise window aggregates match standard window functions over the whole partition."""

import pytest
from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F

from pulseward.operators.ordered import (
    BLOCK,
    group_min,
    group_sum,
    last_before,
    max_before,
    position_block,
    sum_before,
    add_block_overlap,
    with_running_aggregates,
    drop_block_overlap,
)
from tests.comparing import assert_same_rows


def ordered_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("i")


@pytest.fixture(scope="module")
def rows(spark):
    """Return three groups of rows with negative and positive positions and mostly null values."""
    row_id = F.col("id")
    value = F.when(F.xxhash64(row_id) % 9 == 0, F.xxhash64(row_id, F.lit(1)) % 100)
    return spark.range(3000).select(
        (row_id % 3).alias("key"),
        ((row_id - 1500) * 101).alias("i"),
        value.alias("value"),
    )


@pytest.mark.parametrize("bits", [0, 11, 40])
def test_running_aggregates_are_independent_of_block_size(rows, bits):
    actual = with_running_aggregates(
        rows,
        ["key"],
        ["i"],
        position_block("i", bits),
        total=sum_before("value"),
        highest=max_before("value"),
        latest=last_before("value", "i"),
        whole=group_sum("value"),
        lowest=group_min("value"),
    )

    preceding_window = ordered_window("key").rowsBetween(Window.unboundedPreceding, -1)
    group_window = Window.partitionBy("key")
    expected = rows.withColumns(
        {
            "total": F.zeroifnull(F.sum("value").over(preceding_window)),
            "highest": F.max("value").over(preceding_window),
            "latest": F.last("value", ignorenulls=True).over(preceding_window),
            "whole": F.sum("value").over(group_window),
            "lowest": F.min("value").over(group_window),
        }
    )
    assert_same_rows(actual, expected)


def test_overlap_lets_windows_span_block_boundaries(rows):
    block_window = ordered_window("key", BLOCK).rangeBetween(-4000, 900)
    blocks_df = add_block_overlap(rows, "i", 4000, 900).withColumn(
        "near", F.sum("i").over(block_window)
    )

    expected = rows.withColumn(
        "near", F.sum("i").over(ordered_window("key").rangeBetween(-4000, 900))
    )
    assert_same_rows(drop_block_overlap(blocks_df, "i"), expected)


def test_rejects_overlap_larger_than_block_size(rows):
    with pytest.raises(ValueError, match="margins"):
        add_block_overlap(rows, "i", 2**16, 1)
