"""Per-member product recommendations based on association rules.

Rules are mined from products bought together, using every line of every basket. Members are
never cross-joined with the catalogue, so the cost scales linearly with the purchase history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    sequence,
    when,
)

from anaquel.functions.ordering import RowNumber, with_window_measures
from anaquel.functions.relational import explode_records, lookup_join, union_by_name
from anaquel.operators.baskets import basket_pairs, find_baskets
from anaquel.session import run_in_parallel, write_out

# Minimum support count and candidate confidence thresholds for a rule A -> B. The number of rules
# per product is at most its mean basket size divided by the confidence threshold.
MIN_BASKETS = 2
CONFIDENCE_CHOICES = (0.2, 0.1, 0.05)
# Popularity is the fallback ranking for products that no rule recommends to the member.
POPULARITY_WEIGHT = 1e-3

_MEMBER_PRODUCT_KEYS = ["id_miembro", "art_id"]
# Sentinel store id, so that sales with a null store still form baskets.
_NULL_STORE_ID = -(2**63)


class Recommender:
    """Mines rules from ``purchases``: sales lines with a member, product, date and filled time."""

    def __init__(self, purchases: DataFrame, list_size: int = 10):
        self.list_size = list_size
        purchased = write_out(purchases.select(*_MEMBER_PRODUCT_KEYS).distinct())
        self._owned = write_out(
            with_window_measures(
                purchased, ["id_miembro"], ["art_id"], turn=RowNumber()
            )
        )
        popularity = purchased.groupBy("art_id").agg((-count("*")).alias("most_first"))
        ranked = with_window_measures(
            popularity, [], ["most_first", "art_id"], place=RowNumber()
        )
        self._best_sellers = write_out(ranked.select("art_id", "place"))

        store_id = coalesce("id_tienda", lit(_NULL_STORE_ID))
        pairs = basket_pairs(
            find_baskets(purchases.withColumn("id_tienda", store_id)), MIN_BASKETS
        )
        directed_rules = [
            {
                "art_id": col(f"art_{antecedent}"),
                "suggestion": col(f"art_{consequent}"),
                "score": col(f"confidence_{antecedent}_to_{consequent}"),
            }
            for antecedent, consequent in ("ab", "ba")
        ]
        self._rules = write_out(pairs.select(explode_records(directed_rules)))

    def rules(self, min_confidence: float) -> DataFrame:
        """Return ``art_id`` -> ``suggestion`` rules whose ``score`` meets ``min_confidence``."""
        return self._rules.filter(col("score") >= min_confidence)

    def personal_lists(self, min_confidence: float) -> DataFrame:
        """Return each member's top-scoring unpurchased products."""
        matched_rules = lookup_join(
            self._owned, self.rules(min_confidence), "art_id", "inner"
        )
        candidates = matched_rules.select(
            "id_miembro", col("suggestion").alias("art_id"), "score"
        )
        return self._best_unowned([candidates, self._popular_candidates()])

    def best_seller_lists(self) -> DataFrame:
        """Return the popularity baseline: each member's top unpurchased products by buyer count."""
        return self._best_unowned([self._popular_candidates()])

    def _popular_candidates(self) -> DataFrame:
        """Return ``list_size`` best sellers per member, plus one for each product they purchased.

        Excluding purchased products then leaves either a full list or all unpurchased products.
        """
        max_rank = col("turn") + self.list_size
        ranks = sequence(when(col("turn") == 1, 1).otherwise(max_rank), max_rank)
        member_ranks = self._owned.select("id_miembro", explode(ranks).alias("place"))
        return lookup_join(member_ranks, self._best_sellers, "place", "inner").select(
            *_MEMBER_PRODUCT_KEYS, (POPULARITY_WEIGHT / col("place")).alias("score")
        )

    def _best_unowned(self, candidates: list[DataFrame]) -> DataFrame:
        # Sum in fixed point (units of 1e-9), so that ties do not depend on summation order.
        score = F.sum(ceil(col("score") * 1e9)) / 1e9
        rank_window = Window.partitionBy("id_miembro").orderBy(desc("score"), "art_id")
        return (
            union_by_name(
                [*candidates, self._owned.select(*_MEMBER_PRODUCT_KEYS, "turn")]
            )
            .groupBy(*_MEMBER_PRODUCT_KEYS)
            .agg(score.alias("score"), F.max("turn").alias("turn"))
            .filter(isnull("turn"))
            .withColumn("list_rank", row_number().over(rank_window))
            .filter(col("list_rank") <= self.list_size)
            .select("id_miembro", "list_rank", "art_id", "score")
        )


def tune_min_confidence(history: DataFrame, split_date: Column) -> float:
    """Train up to ``split_date`` and return the threshold with the most hits after it."""
    is_training = col("fec_trans") <= split_date
    recommender = Recommender(history.filter(is_training))

    def evaluate_threshold(min_confidence: float) -> int:
        return count_hits(
            recommender.personal_lists(min_confidence), history.filter(~is_training)
        )

    hits = run_in_parallel(history.sparkSession, evaluate_threshold, CONFIDENCE_CHOICES)
    return max(hits, key=hits.get)


def count_hits(recommendations: DataFrame, holdout: DataFrame) -> int:
    """Count the recommended member-product pairs that were purchased in ``holdout``."""
    purchased = holdout.select(*_MEMBER_PRODUCT_KEYS).distinct()
    return recommendations.join(purchased, _MEMBER_PRODUCT_KEYS, "left_semi").count()
