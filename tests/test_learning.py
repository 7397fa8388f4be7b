"""Tests for model quality on holdout periods and for data leakage from those periods."""

import json
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from anaquel.definitions import inline_dependencies
from anaquel.learning import jobs
from anaquel.learning.clusters import MemberClusters
from anaquel.learning.recommendations import Recommender
from anaquel.schemas import DATE_COLUMNS, RETURNS, SALES, VISITS
from anaquel.session import run_in_parallel
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    query,
    collect_sorted,
    write_tables,
)


def read_model_metrics(root: str, model_name: str) -> dict:
    return json.loads(Path(root, "models", model_name, "quality.json").read_text())


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def test_clusters_are_compact_ordered_by_spend_and_reloadable(spark, samples, root):
    members = jobs.member_clusters(spark, str(samples / "sf0.01"), root)
    members_pdf = members.toPandas().astype(float)
    features = pd.concat(
        [members_pdf.recency, np.log1p(members_pdf[["frecuencia", "monto"]])], axis=1
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(members_pdf.cluster_no).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    cluster_indices = members_pdf.cluster_no.astype(int) - 1
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (
        squared_distances[members_pdf.index, cluster_indices].sum()
        < 0.35 * (features.values**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == cluster_indices).mean() > 0.95
    assert members_pdf.groupby("cluster_no").monto.mean().is_monotonic_increasing
    model = MemberClusters.load(spark, f"{root}/models/member_clusters")
    assert collect_sorted(model.assign(members.drop("cluster_no"))) == collect_sorted(
        members
    )


def test_two_distinct_member_profiles_produce_two_clusters(spark, tmp_path):
    base_sale = {
        "fec_trans": "2024-01-01",
        "precio_unitario_venta": 10,
        "descuento_aplicado": 0,
    }
    sales = [
        base_sale | {"id_miembro": n, "qty_vendida": units}
        for n, units in enumerate([9, 1, 9, 1])
    ]
    members = jobs.member_clusters(spark, write_tables(tmp_path, {SALES: sales}))
    assert collect_sorted(members, "id_miembro", "cluster_no") == [
        (0, 2),
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_churn_model_meets_auc_threshold(spark, samples, root):
    data_dir = str(samples / "sf0.01")
    predictions = jobs.churn_prediction(spark, data_dir, root).toPandas()
    labels_sql = """
        SELECT id_miembro, max(fec_trans) <= cutoff
        FROM trans_ventas, (SELECT max(fec_trans) - 90 AS cutoff FROM trans_ventas)
        WHERE id_miembro IS NOT NULL
        GROUP BY id_miembro, cutoff
        HAVING bool_or(fec_trans BETWEEN cutoff - 180 AND cutoff)
    """
    assert_same_rows(
        zip(predictions.id_miembro, predictions.churned), query(data_dir, labels_sql)
    )
    auc = area_under_roc(predictions.churned, predictions.churn_probability)
    assert auc > 0.7
    assert read_model_metrics(root, "churn")["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )


def test_return_model_meets_auc_threshold(spark, samples):
    data_dir = str(samples / "sf0.01")
    predictions = jobs.return_prediction(spark, data_dir).toPandas()
    labels_sql = """
        SELECT id_trans, EXISTS (
            SELECT 1 FROM post_devoluciones
            WHERE id_trans_origen = id_trans AND fec_devolucion - fec_trans BETWEEN 0 AND 30
        )
        FROM silver_sales
        QUALIFY count(*) OVER (PARTITION BY id_trans) = 1
            AND max(fec_trans) OVER () - fec_trans BETWEEN 30 AND 89
    """
    expected = query(data_dir, inline_dependencies(labels_sql))
    assert_same_rows(zip(predictions.id_trans, predictions.returned), expected)
    assert area_under_roc(predictions.returned, predictions.return_probability) > 0.7


def test_forecast_outperforms_moving_average_and_zero_baselines(spark, samples, root):
    data_dir = str(samples / "sf0.01")
    forecast = jobs.demand_forecast(spark, data_dir, root)
    expected_sql = """
        SELECT art_id, id_tienda,
            coalesce(sum(qty_vendida) FILTER (fec_trans > cutoff), 0),
            coalesce(sum(qty_vendida) FILTER (cutoff - fec_trans BETWEEN 0 AND 14), 0) / 2
        FROM silver_sales, (SELECT max(fec_trans) - 7 AS cutoff FROM trans_ventas)
        WHERE art_id IS NOT NULL AND id_tienda IS NOT NULL AND qty_vendida > 0
        GROUP BY art_id, id_tienda
        HAVING bool_or(cutoff - fec_trans BETWEEN 0 AND 90)
    """
    expected = query(data_dir, inline_dependencies(expected_sql))
    assert_same_rows(forecast.drop("forecast_units").collect(), expected)
    log_units = np.log1p(forecast.toPandas().filter(like="_units"))
    msle = ((log_units.forecast_units - log_units.actual_units) ** 2).mean()
    metrics = read_model_metrics(root, "demand")
    assert metrics["forecast_error"] == pytest.approx(msle)
    assert msle < min(metrics["baseline_error"], (log_units.actual_units**2).mean())


def test_forecast_training_includes_earliest_weeks(spark, tmp_path):
    def forecast(january_units: int) -> float:
        daily_sales = [
            (1, "01-01", 1),
            (1, "01-08", january_units),
            (2, "12-20", 1),
            (2, "12-31", 1),
        ]
        sales = [
            {
                "art_id": series_id,
                "id_tienda": series_id,
                "fec_trans": f"2024-{date}",
                "qty_vendida": units,
            }
            for series_id, date, units in daily_sales
        ]
        data_dir = write_tables(tmp_path / str(january_units), {SALES: sales})
        return jobs.demand_forecast(spark, data_dir).first().forecast_units

    forecasts = run_in_parallel(spark, forecast, [1, 500])
    assert forecasts[1] != pytest.approx(forecasts[500])


def query_purchases(data_dir: str, comparison: str) -> set[tuple]:
    return set(
        query(
            data_dir,
            f"""
            SELECT id_miembro, art_id FROM trans_ventas SEMI JOIN mstr_articulos USING (art_id)
            WHERE id_miembro IS NOT NULL
                AND fec_trans {comparison} (SELECT max(fec_trans) - 30 FROM trans_ventas)
            """,
        )
    )


def test_recommendations_outperform_best_seller_baseline(spark, samples, root):
    data_dir = str(samples / "sf0.1")
    recommendations = jobs.product_recommendations(spark, data_dir, root)
    history = query_purchases(data_dir, "<=")
    holdout = query_purchases(data_dir, ">")
    buyer_counts = Counter(product for _, product in history)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = set()
    for member in {member for member, _ in history}:
        unpurchased = ((member, p) for p in best_sellers if (member, p) not in history)
        baseline.update(pair for _, pair in zip(range(10), unpurchased))

    recommended_pairs = set(collect_sorted(recommendations, "id_miembro", "art_id"))
    hits = len(recommended_pairs & holdout)
    baseline_hits = len(baseline & holdout)
    assert len(recommended_pairs) == len(baseline) and hits > 1.5 * baseline_hits
    metrics = read_model_metrics(root, "recommendations")
    assert metrics == {"hits": hits, "best_seller_hits": baseline_hits}


def test_association_rules_use_every_item_in_large_baskets(spark):
    base_sale = {"fec_trans": "2024-01-01", "hra_trans": "SIN_DATO"}
    sales = [
        base_sale | {"id_miembro": m, "art_id": p} for m in range(5) for p in range(12)
    ]
    sales += [base_sale | {"id_miembro": m, "art_id": 0} for m in range(5, 10)]
    rules = Recommender(make_df(spark, SALES, *sales)).rules(0.05)
    assert collect_sorted(rules) == [
        (a, b, 1 if a else 0.5) for a, b in permutations(range(12), 2)
    ]


def test_short_recommendation_lists_include_all_unpurchased_products(
    spark, odd_dir, tiny_tasks
):
    history = query_purchases(odd_dir, "<=")
    recommendations = defaultdict(list)
    for member, *entry in collect_sorted(jobs.product_recommendations(spark, odd_dir)):
        recommendations[member].append(entry)
    for member in {member for member, _ in history}:
        unpurchased = {
            product for _, product in history if (member, product) not in history
        }
        ranks, products, scores = (
            zip(*recommendations[member]) if unpurchased else ((), (), ())
        )
        assert set(products) == unpurchased and len(recommendations[member]) == len(
            unpurchased
        )
        assert list(ranks) == list(range(1, len(unpurchased) + 1))
        assert list(scores) == sorted(scores, reverse=True)


@pytest.mark.parametrize(
    ("job", "key_width", "cutoff", "hidden"),
    [
        (jobs.churn_prediction, 1, "2024-10-02", [SALES, VISITS]),
        (jobs.return_prediction, 1, "2024-10-02", [RETURNS]),
        (jobs.demand_forecast, 2, "2024-12-24", [SALES]),
        (jobs.product_recommendations, 3, "2024-12-01", [SALES]),
    ],
)
def test_rows_after_cutoff_do_not_leak_into_predictions(
    spark, odd_rows, odd_dir, empty_dir, tmp_path, job, key_width, cutoff, hidden
):
    def filter_to_cutoff(table: str) -> list[dict]:
        date_col = DATE_COLUMNS[table]
        return [
            row
            for row in odd_rows[table]
            if row[date_col] and row[date_col] <= day(cutoff)
        ]

    filtered_tables = odd_rows | {table: filter_to_cutoff(table) for table in hidden}
    filtered_tables[SALES] = [
        *filtered_tables[SALES],
        {"id_trans": -1, "fec_trans": "2024-12-31"},
    ]

    def predict(data_dir: str) -> dict:
        return {row[:key_width]: row[-1] for row in job(spark, data_dir).collect()}

    data_dirs = [odd_dir, write_tables(tmp_path, filtered_tables), empty_dir]
    full_result, filtered_result, empty_result = run_in_parallel(
        spark, predict, data_dirs
    ).values()
    assert full_result and full_result == pytest.approx(filtered_result, abs=1e-6)
    assert not empty_result


def test_sale_id_reused_after_cutoff_does_not_affect_return_model(spark, tmp_path):
    training_sales = [
        {"id_trans": n, "fec_trans": "2024-03-01", "qty_vendida": n}
        for n in range(1, 5)
    ]
    recent_sales = [{"fec_trans": "2024-11-01"}, {"fec_trans": "2024-12-31"}]
    returns = [{"id_trans_origen": n, "fec_devolucion": "2024-03-02"} for n in (1, 3)]

    def predict(name: str, *extra_sales: dict) -> list[tuple]:
        tables = {
            SALES: [*training_sales, *recent_sales, *extra_sales],
            RETURNS: returns,
        }
        return collect_sorted(
            jobs.return_prediction(spark, write_tables(tmp_path / name, tables))
        )

    reused_id_sale = {"id_trans": 1, "fec_trans": "2024-11-02"}
    assert_same_rows(predict("reused", reused_id_sale), predict("plain"))
