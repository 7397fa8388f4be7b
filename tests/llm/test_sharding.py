"""Test weighted shard assignment, minimal data movement on resharding, and contiguous slots."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from anaquel.llm.sharding import assign_shards, rendezvous_shard, write_shards
from anaquel.session import session_settings
from tests.llm.support import make_documents, edge_case_rows, with_conflicting_columns
from tests.support import collect_sorted


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_shard_sizes_match_weights_and_resharding_minimizes_movement(spark):
    weight_configs = [[1, 2, 5], [1, 2, 5, 2], [1, 0, 5]]
    rows = (
        spark.range(20_000)
        .select(*[rendezvous_shard(col("id"), w) for w in weight_configs])
        .collect()
    )
    shard_sizes = Counter(row[0] for row in rows)
    assert shard_sizes == pytest.approx({0: 2_500, 1: 5_000, 2: 12_500}, rel=0.05)
    reassigned_counts = Counter(after for before, after, _ in rows if before != after)
    assert reassigned_counts == pytest.approx({3: 4_000}, rel=0.05)
    assert Counter(before for before, _, after in rows if before != after) == {
        1: shard_sizes[1]
    }


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        assign_shards(make_documents(spark, []), weights)


def test_slots_are_independent_of_partition_count_with_skewed_key(spark):
    records = spark.range(3_000).selectExpr(
        "id AS doc_id", "greatest(id, 2000) AS host"
    )

    def collect_assignments(num_partitions: int) -> list[tuple]:
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return collect_sorted(assign_shards(records, [1] * 4, key="host"))

    rows = collect_assignments(1)
    assert rows == collect_assignments(7) and len({row[1:3] for row in rows}) == 1_000
    assert_contiguous_slots([row[2:] for row in rows])


def test_writes_all_edge_case_rows_to_their_shards(spark, root):
    docs = with_conflicting_columns(make_documents(spark, edge_case_rows(1)))
    assigned = assign_shards(docs.withColumn("slot", lit("old")), [1, 1, 1])
    assert assigned.columns == [*docs.columns, "shard", "slot"]
    write_shards(assigned, root)
    stored = spark.read.parquet(root)
    assert collect_sorted(stored, "doc_id", "text") == collect_sorted(
        docs, "doc_id", "text"
    )
    assert len(set(collect_sorted(stored, "doc_id", "shard"))) == 6
    assert_contiguous_slots(collect_sorted(stored, "shard", "slot"))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), [1, 1]).collect() == []
