"""Test basket mining and graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from anaquel.functions import matrices
from anaquel.functions.graphs import connected_components, page_rank
from anaquel.functions.relational import create_literal_df
from anaquel.operators import attribution, baskets
from anaquel.plans.marketing.jobs import markov_channel_attribution, product_browse_rank
from anaquel.schemas import SALES
from tests.support import assert_same_rows, make_df, query, collect_sorted


def make_basket_sales(spark, transactions):
    base_row = {"id_tienda": 1, "fec_trans": "2024-01-01", "hra_trans": "10:00:00"}
    rows = [
        base_row | {"id_miembro": member_id, "art_id": product}
        for member_id, products in enumerate(transactions)
        for product in products
    ]
    return make_df(spark, SALES, *rows, base_row | {"id_miembro": 0}, {"art_id": 1})


def brute_force_scores(nodes, edge_weights: Counter, iterations: int) -> dict:
    out_weights = Counter(source for source, _ in edge_weights.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in edge_weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


@pytest.mark.parametrize("ordinary_size", [64, 3])
def test_pairs_and_itemsets_are_exact_for_any_basket_size(spark, ordinary_size):
    rng = random.Random(4)
    transactions = [rng.choices(range(-2, 12), k=rng.randint(1, 7)) for _ in range(70)]
    transactions += [
        range(-2, 14),
        [3] * 9,
        *[[20, 21, 22, 23]] * 4,
        *[[30, 31, 32, 33]] * 3,
    ]
    counts = Counter(
        itemset
        for products in transactions
        for size in range(1, 8)
        for itemset in combinations(sorted(set(products)), size)
    )
    frequent = {itemset: count for itemset, count in counts.items() if count >= 4}
    basket_data = baskets.find_baskets(
        make_basket_sales(spark, transactions), ordinary_size
    )

    pairs = [row[:5] for row in baskets.basket_pairs(basket_data, 4).collect()]
    assert_same_rows(
        pairs,
        [
            (*s, n, counts[s[:1]], counts[s[1:]])
            for s, n in frequent.items()
            if len(s) == 2
        ],
    )
    larger_itemsets = {
        itemset: count for itemset, count in frequent.items() if len(itemset) > 2
    }
    assert max(map(len, larger_itemsets)) >= 4
    assert_same_rows(
        baskets.frequent_product_sets(basket_data, 4).collect(),
        [
            (",".join(map(str, s)), len(s), n, n / len(transactions))
            for s, n in larger_itemsets.items()
        ],
    )


def test_oversized_baskets_are_counted_without_pair_explosion(spark):
    basket_data = baskets.find_baskets(
        make_basket_sales(spark, [range(30_000), range(30_000), [5, 7]])
    )
    assert collect_sorted(
        baskets.basket_pairs(basket_data), "art_a", "art_b", "baskets_both"
    ) == [(5, 7, 3)]


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(8).sample(range(300), 300)
    star = [(1_000, leaf) for leaf in range(990, 1_000)]
    edges = create_literal_df(
        spark, [*pairwise(chain), *star, (-1, -2)], "a long, b long"
    )
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys(range(990, 1_001), 990)
        | {-1: -2, -2: -2}
    )
    assert dict(connected_components(edges, "a", "b").collect()) == expected


def test_page_rank_with_sharded_hub_and_dangling_nodes(spark):
    nodes = range(30)
    edge_weights = Counter({(0, leaf): leaf for leaf in range(1, 25)}) + Counter(
        [(3, 0), (4, 5), (5, 4)]
    )
    scores = page_rank(
        create_literal_df(spark, zip(nodes), "node long"),
        create_literal_df(
            spark,
            [(*e, n) for e, n in edge_weights.items()],
            "source long, target long, weight long",
        ),
        iterations=4,
        damping=0.85,
        edges_per_shard=5,
    )
    assert_same_rows(
        scores.collect(), brute_force_scores(nodes, edge_weights, 4).items()
    )


def test_browse_rank(spark, odd_dir, tiny_tasks):
    visits = query(
        odd_dir,
        "SELECT id_miembro, fec_visita, id_visita, art_id FROM mkt_visitas_canal",
    )
    visits = sorted({visit for visit in visits if None not in visit})
    edge_weights = Counter(
        (a[3], b[3]) for a, b in pairwise(visits) if a[:2] == b[:2] and a[3] != b[3]
    )
    out_weights, in_weights = map(Counter, zip(*edge_weights.elements()))
    scores = brute_force_scores({visit[3] for visit in visits}, edge_weights, 20)
    assert_same_rows(
        product_browse_rank(spark, odd_dir).collect(),
        [
            (product, in_weights[product], out_weights[product], score)
            for product, score in scores.items()
        ],
    )


def test_removal_effects_match_iterative_markov_reference(spark, odd_dir, tiny_tasks):
    visits = query(
        odd_dir,
        """
        SELECT id_miembro, (
            SELECT min(fec_trans) FROM trans_ventas s
            WHERE s.id_miembro = v.id_miembro AND fec_trans >= fec_visita
        ), coalesce(canal_visita, 'SIN_DATO')
        FROM (SELECT DISTINCT * FROM mkt_visitas_canal) v
        WHERE id_miembro IS NOT NULL AND fec_visita IS NOT NULL
        ORDER BY id_miembro, fec_visita, id_visita
        """,
    )
    start = 0
    sale = 1
    no_sale = 2
    transitions = defaultdict(Counter)
    for (_, next_sale), path in groupby(visits, lambda visit: visit[:2]):
        for source, target in pairwise(
            [start, *[v[2] for v in path], sale if next_sale else no_sale]
        ):
            transitions[source][target] += 1

    def conversion_probability(removed_channel=None) -> float:
        probs = {sale: 1.0}
        for _ in range(2_000):
            for state in transitions.keys() - {removed_channel}:
                weighted_sum = sum(
                    n * probs.get(target, 0) for target, n in transitions[state].items()
                )
                probs[state] = weighted_sum / transitions[state].total()
        return probs[start]

    effects = {
        c: 1 - conversion_probability(c) / conversion_probability()
        for c in transitions.keys() - {start}
    }
    assert_same_rows(
        markov_channel_attribution(spark, odd_dir).collect(),
        [
            (c, transitions[c].total(), e, e / sum(effects.values()))
            for c, e in effects.items()
        ],
    )


def test_attribution_scales_to_three_thousand_channels(spark):
    # Each member visits a unique channel and then "shop"; members with even IDs convert.
    members = spark.range(3_000).selectExpr(
        "id AS id_miembro", "date'2024-01-01' AS day"
    )
    visits = members.selectExpr(
        "id_miembro",
        "day AS fec_visita",
        "posexplode(array(string(id_miembro), 'shop')) AS (id_visita, canal_visita)",
    )
    sales = members.filter("id_miembro % 2 = 0").withColumnRenamed("day", "fec_trans")
    expected = [(str(n), 1, 1 / 3_000, 1 / 6_000) for n in range(3_000)] + [
        ("shop", 3_000, 1.0, 0.5)
    ]
    assert_same_rows(
        attribution.markov_channel_attribution(visits, sales).collect(), expected
    )


def test_inverts_matrix_with_uneven_tiles(spark, monkeypatch):
    monkeypatch.setattr(matrices, "TILE_SIZE", 3)
    matrix = np.eye(8) - np.random.default_rng(1).random((8, 8)) / 8
    cells = [(*index, float(value)) for index, value in np.ndenumerate(matrix)]
    entries = create_literal_df(spark, cells, "row long, column long, value double")
    inverse = collect_sorted(
        matrices.compute_inverse_entries(entries, 8, entries.drop("value"))
    )
    assert [value for *_, value in inverse] == pytest.approx(
        np.linalg.inv(matrix).ravel()
    )


def test_attribution_assigns_no_credit_without_sales(spark, odd_dir, empty_dir):
    assert markov_channel_attribution(spark, empty_dir).isEmpty()
    visits = (
        spark.read.parquet(f"{odd_dir}/mkt_visitas_canal.parquet")
        .distinct()
        .fillna("?")
    )
    attribution_df = attribution.markov_channel_attribution(
        visits, make_df(spark, SALES)
    )
    assert set(collect_sorted(attribution_df, "removal_effect", "credit_share")) == {
        (0, 0)
    }
