"""Test that window functions over groups split across partitions match a single sorted pass."""

import datetime
import math
import random
from fractions import Fraction
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from anaquel.functions.ordering import (
    Lead,
    GroupSum,
    Lag,
    RowNumber,
    RunningSum,
    with_window_measures,
    with_quantile_buckets,
)
from anaquel.functions.relational import create_literal_df
from tests.support import assert_same_rows, collect_sorted


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_path(request):
    if request.param == "sliced groups":
        request.getfixturevalue("tiny_tasks")


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_single_pass_reference(spark, either_path, keys):
    rng = random.Random(5)
    rows = [
        (
            rng.choice([1, 1, None, rng.randrange(300)]),
            rng.choice([None, 0, 0, 0, 1]),
            rng.randrange(-(2**63), 2**63),
            rng.choice([None, -3, 4]),
        )
        for _ in range(1_500)
    ]
    result = with_window_measures(
        create_literal_df(spark, rows, "key long, tied long, id long, value long"),
        keys,
        ["tied", "id"],
        place=RowNumber(),
        so_far=RunningSum("value"),
        overall=GroupSum("value"),
        before=Lag("value"),
        after=Lead("value"),
    )

    def sort_key(row):
        return [(field is not None, field) for field in row[0 if keys else 1 : 3]]

    expected = []
    for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[: len(keys)]):
        group = list(group)
        values = [row[-1] for row in group]
        running_sums = list(accumulate(value or 0 for value in values))
        group_sum, padded = running_sums[-1] if any(values) else None, [
            None,
            *values,
            None,
        ]
        expected += [
            (*row, i + 1, running_sums[i], group_sum, padded[i], padded[i + 2])
            for i, row in enumerate(group)
        ]
    assert_same_rows(result.collect(), expected)


def test_quintiles_are_correct_across_group_sizes(spark, either_path):
    rng, rows, expected = random.Random(9), [], []
    for size in [*range(1, 14), 1_002]:
        period = datetime.date(2024, 1, 1) + datetime.timedelta(size)
        ranked = sorted((rng.choice([0, 0, 0, 1, 7]), member) for member in range(size))
        for rank, (value, member) in enumerate(ranked):
            rows.append((period, member, value))
            bucket = max(1, math.ceil(Fraction(5 * rank, max(size - 1, 1))))
            expected.append((period, member, value, bucket))
    rng.shuffle(rows)
    df = create_literal_df(spark, rows, "period date, member long, value long")
    bucketed_df = with_quantile_buckets(df, "period", "member", {"q": "value"}, 5)
    assert collect_sorted(bucketed_df) == sorted(expected)


def test_skewed_group_is_split_across_partitions(spark, tiny_tasks):
    skewed_df = spark.range(20_000).withColumn(
        "key", lit(1) * (col("id") >= 0).cast("int")
    )
    ranked_df = with_window_measures(skewed_df, ["key"], ["id"], place=RowNumber())
    partition_counts = (
        ranked_df.groupBy(spark_partition_id())
        .agg(count_if(col("place") > 0))
        .collect()
    )
    assert max(count for _, count in partition_counts) < 20_000 / 3
    assert ranked_df.filter(col("place") != col("id") + 1).isEmpty()
