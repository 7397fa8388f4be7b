"""Test that approximate results stay within their stated error bounds."""

import bisect
import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from anaquel.definitions import inline_dependencies
from anaquel.functions.relational import create_literal_df
from anaquel.operators import estimates
from anaquel.plans.catalogue import JOBS
from anaquel.schemas import DATE, MEMBERS, PRODUCTS, SCHEMAS, STRING
from tests.support import make_df, query, collect_sorted


@pytest.fixture(params=["sf0.01", "odd_dir", "empty_dir"])
def data_dir(request, samples) -> str:
    is_sample = request.param.startswith("sf")
    return (
        str(samples / request.param)
        if is_sample
        else request.getfixturevalue(request.param)
    )


def query_exact_results(data_dir: str, sql: str) -> list[tuple]:
    return query(data_dir, inline_dependencies(sql))


def test_unique_visitors(spark, data_dir):
    exact_rows = query_exact_results(
        data_dir,
        """
        SELECT grain, date_trunc(grain, fec_visita)::DATE, canal, categoria,
            count(DISTINCT id_miembro)
        FROM categorised_visits, (SELECT unnest(['day', 'week', 'month', 'year']) AS grain)
        WHERE id_miembro IS NOT NULL AND fec_visita IS NOT NULL
        GROUP BY ALL
        """,
    )
    rows = JOBS["approx_unique_visitors"](spark, data_dir).collect()
    expected = {row[:4]: row[4] for row in exact_rows}
    assert {row[:4]: row[4] for row in rows} == pytest.approx(expected, rel=0.03)


def test_channel_conversion_is_exact_for_small_groups(spark, data_dir):
    rows = JOBS["approx_channel_conversion"](spark, data_dir).collect()
    assert sorted(map(tuple, rows)) == sorted(
        query_exact_results(data_dir, "FROM live_channel_conversion")
    )


@pytest.mark.parametrize("visitors", [100_000, 40])
def test_channel_conversion_is_accurate_for_large_and_imbalanced_groups(
    spark, visitors
):
    def make_events(first_member_id: int, count: int, channel_col: str):
        member_ids = spark.range(first_member_id, first_member_id + count).toDF(
            "id_miembro"
        )
        return member_ids.withColumns({"art_id": lit(1), channel_col: lit("Web")})

    estimate = estimates.channel_conversion(
        make_events(0, visitors, "canal_visita"),
        make_events(visitors // 2, 400_000, "canal_venta"),
        make_df(spark, PRODUCTS, {"id_categ_n1": "Hogar"}),
    ).first()
    assert estimate.visitors == pytest.approx(visitors, rel=0.02)
    assert estimate.converted == pytest.approx(visitors / 2, abs=0.02 * visitors)


def test_ticket_quantiles(spark, data_dir):
    groups = query_exact_results(
        data_dir,
        """
        SELECT (id_tienda, canal_venta), list(vr_venta_neto ORDER BY vr_venta_neto) FROM sales_fact
        WHERE id_tienda IS NOT NULL AND vr_venta_neto IS NOT NULL GROUP BY ALL
        """,
    )
    rows = {
        row[:2]: row
        for row in JOBS["approx_ticket_quantiles"](spark, data_dir).collect()
    }
    assert len(rows) == len(groups)
    for key, values in groups:
        assert rows[key].sale_count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), rows[key][3:]):
            assert estimate in values
            assert bisect.bisect_left(values, estimate) <= (quantile + 0.005) * len(
                values
            )
            assert bisect.bisect_right(values, estimate) >= (quantile - 0.005) * len(
                values
            )


def test_ticket_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    net_amounts = [Decimal("899999996299999.93"), Decimal("9999999999999999.99")]
    schema = "id_tienda long, canal_venta string, vr_venta_neto decimal(18,2)"
    sales = create_literal_df(
        spark,
        [(store, "Web", amount) for store, amount in enumerate(net_amounts)],
        schema,
    )
    assert collect_sorted(estimates.ticket_quantiles(sales), "p50", "p99") == [
        (amount, amount) for amount in net_amounts
    ]


def test_rfm_scores_match_quintiles_and_score_ties_equally(spark, data_dir):
    rows = JOBS["approx_rfm_scores"](spark, data_dir).collect()
    measures = query_exact_results(
        data_dir, "SELECT id_miembro, recency, frecuencia, monto FROM rfm_scores"
    )
    assert sorted(row[:4] for row in rows) == sorted(measures)
    for value_bucket_pairs in (
        [(row.recency, 6 - row.score_r) for row in rows],
        [(row.frecuencia, row.score_f) for row in rows],
        [(row.monto, row.score_m) for row in rows],
    ):
        values = sorted(value for value, _ in value_bucket_pairs)
        assert len(set(value_bucket_pairs)) == len(set(values))
        for value, bucket in value_bucket_pairs:
            fraction_below = bisect.bisect_left(values, value) / len(values)
            assert (bucket - 1) / 5 - 0.01 <= fraction_below <= bucket / 5 + 0.01


def test_heavy_hitters(spark, data_dir):
    rows = JOBS["approx_heavy_hitters"](spark, data_dir).collect()
    for key in estimates.TRAFFIC_KEYS:
        counts = dict(
            query(
                data_dir,
                f"SELECT {key}, count({key}) FROM mkt_visitas_canal GROUP BY 1",
            )
        )
        total_rows = sum(counts.values())
        reported = {row.key_value: row for row in rows if row.key_column == key}
        assert {
            value for value, count in counts.items() if count >= 0.01 * total_rows
        } <= set(reported)
        for value, row in reported.items():
            assert counts[value] >= 0.008 * total_rows and row.total_rows == total_rows
            assert abs(row.estimated_rows - counts[value]) <= 0.002 * total_rows


def test_heavy_hitter_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    value = when(col("id") % 100 == 0, -1).otherwise(col("id"))
    visits = spark.range(300_000).select(
        *[value.alias(key) for key in estimates.TRAFFIC_KEYS]
    )
    for row in estimates.heavy_hitters(visits).collect() or [None]:
        assert row.key_value == -1 and row.estimated_rows == pytest.approx(
            3_000, abs=300
        )


def test_column_profile(spark, odd_dir):
    rows = JOBS["source_column_profile"](spark, odd_dir).collect()
    assert len(rows) == 71
    for row in rows:
        source_rows = query(odd_dir, f"SELECT {row.column_name} FROM {row.table_name}")
        values = [value for (value,) in source_rows]
        non_null_values = [value for value in values if value is not None]
        data_type = SCHEMAS[row.table_name][row.column_name].dataType
        is_numeric = data_type.typeName() in ("long", "double", "decimal")
        numbers = [
            float(value)
            for value in non_null_values
            if is_numeric and not math.isnan(value)
        ]
        dates = non_null_values if data_type == DATE else []
        assert row[2:-1] == (
            values.count(None),
            values.count("") + values.count("SIN_DATO"),
            *[
                agg_fn(subset, default=None)
                for subset in (numbers, dates)
                for agg_fn in (min, max)
            ],
            max(map(len, non_null_values)) if data_type == STRING else None,
            row.table_name == MEMBERS,
        )
        assert row.distinct_estimate == pytest.approx(
            len(set(map(repr, non_null_values))), rel=0.03
        )
