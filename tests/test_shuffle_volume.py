"""Test that operations on a few keys do not shuffle the remaining rows of a large table."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from anaquel.functions import relational
from anaquel.functions.relational import create_literal_df
from anaquel.operators.audits import validate_sales
from anaquel.operators.restatement import compare_versions, restated_rows
from anaquel.plans.medallion.erasure import _filter_member_rows, _remove_member_data
from anaquel.schemas import SALE_CHANGES, SALES
from anaquel.session import session_settings, write_out
from tests.support import make_df, count_shuffled_rows, collect_sorted

SALE = {"art_id": 1, "id_tienda": 1, "fec_trans": "2024-05-01", "qty_vendida": 1}
SALE |= {"precio_unitario_venta": 10, "descuento_aplicado": 0}


@pytest.fixture
def sales(spark) -> Iterator[DataFrame]:
    """Yield 500 sales, one per member, with automatic broadcast joins disabled."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield make_df(spark, SALES, *[SALE | {"id_miembro": n} for n in range(1, 501)])


@pytest.mark.parametrize("sieve_bits", [1, 20])
def test_candidate_split_preserves_all_rows_regardless_of_bitmap_saturation(
    spark, monkeypatch, sieve_bits
):
    monkeypatch.setattr(relational, "_SIEVE_BITS", sieve_bits)
    values = [(None,), (-(2**63),), (7,), *[(n,) for n in range(-200, 200)]]
    target_keys = {(None,), *[(n,) for n in range(-98, 99, 7)]}
    df = create_literal_df(spark, values, "key long")
    candidate_df, unmatched_df = relational.split_by_candidate_keys(
        df, create_literal_df(spark, target_keys, "key int"), "key"
    )
    assert collect_sorted(candidate_df.union(unmatched_df)) == collect_sorted(df)
    assert (
        target_keys.isdisjoint(collect_sorted(unmatched_df))
        and unmatched_df.count() > 200
    )


def test_restated_rows_shuffles_only_changed_rows(sales):
    updated_df = sales.withColumn(
        "qty_vendida", col("qty_vendida") + expr("int(id_trans = 9)")
    )
    diff_df = write_out(compare_versions(sales, updated_df, ["id_trans"]))
    restated_df = restated_rows(sales, updated_df, ["id_trans"], diff_df)
    assert count_shuffled_rows(restated_df, "qty_vendida") == 2
    assert collect_sorted(restated_df, "id_trans", "qty_vendida", "version") == [
        (9, 1, "old"),
        (9, 2, "new"),
    ]


def test_erasure_shuffles_only_the_sales_of_erased_members(spark, sales):
    erased_members = create_literal_df(spark, [(3,), (4,)], "id_miembro long")
    anonymised_df = _remove_member_data(SALES, sales, erased_members)
    for df in (anonymised_df, _filter_member_rows(sales, erased_members)):
        assert count_shuffled_rows(df, "qty_vendida") == 2
    expected = [(n, None if n in (3, 4) else n) for n in range(1, 501)]
    assert collect_sorted(anonymised_df, "id_trans", "id_miembro") == expected


def test_validation_shuffles_only_sales_with_key_conflicts(spark, sales):
    dimension_dfs = [
        broadcast(spark.range(1, 2).toDF(key)) for key in ("art_id", "id_tienda")
    ]
    validated_df = validate_sales(
        sales.union(make_df(spark, SALES, SALE)), *dimension_dfs
    )
    assert count_shuffled_rows(validated_df, "qty_vendida") == 2
    expected = [(1, "key_conflict")] * 2 + [(n, "") for n in range(2, 501)]
    assert collect_sorted(validated_df, "id_trans", "reasons") == expected
