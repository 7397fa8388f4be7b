"""Market basket analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from anaquel.operators import baskets
from anaquel.plans.inputs import open_inputs
from anaquel.schemas import SALES


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are bought together, with confidence and lift."""
    return baskets.basket_pairs(_load_baskets(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of three or more products as bundle candidates."""
    return baskets.frequent_product_sets(_load_baskets(spark, data_dir))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    return baskets.product_affinity_groups(_load_baskets(spark, data_dir))


def _load_baskets(spark: SparkSession, data_dir: str) -> baskets.Baskets:
    return baskets.find_baskets(open_inputs(spark, data_dir).raw(SALES))
