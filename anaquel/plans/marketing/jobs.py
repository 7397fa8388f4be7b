"""Visit and conversion analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from anaquel.operators import attribution, browsing, conversion, estimates
from anaquel.plans.inputs import open_inputs
from anaquel.schemas import PRODUCTS, SALES, VISITS
from anaquel.sources.lakehouse import GOLD, Lakehouse


def channel_conversion(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish ``kpi_conversion_canal_categoria``: visitor conversion rate and ticket size."""
    inputs = open_inputs(spark, data_dir)
    conversion_df = conversion.channel_conversion(
        inputs.clean(VISITS, "id_miembro", "art_id", "canal_visita"),
        inputs.sales(),
        inputs.clean(PRODUCTS, "id_categ_n1"),
    )
    return Lakehouse(spark, root).write(
        GOLD, "kpi_conversion_canal_categoria", conversion_df
    )


def conversion_within_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly conversion, counting only purchases within seven days after a visit."""
    inputs = open_inputs(spark, data_dir)
    return conversion.conversion_within_days(
        inputs.clean(VISITS, "id_miembro", "art_id", "fec_visita", "canal_visita"),
        inputs.filled(SALES),
        inputs.clean(PRODUCTS, "id_categ_n1"),
    )


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel from product view to cart to purchase, per category."""
    inputs = open_inputs(spark, data_dir)
    products = inputs.clean(PRODUCTS, "id_categ_n1")
    return conversion.visit_funnel(inputs.raw(VISITS), inputs.raw(SALES), products)


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute sales to the channel of the buyer's last visit to the product."""
    inputs = open_inputs(spark, data_dir)
    return attribution.last_touch_attribution(inputs.sales(), inputs.filled(VISITS))


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to channels in proportion to their Markov removal effects."""
    inputs = open_inputs(spark, data_dir)
    visits = inputs.clean(VISITS, "id_miembro", "fec_visita", "canal_visita")
    return attribution.markov_channel_attribution(visits, inputs.raw(SALES))


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by inbound browsing traffic from other products."""
    visits = open_inputs(spark, data_dir).clean(
        VISITS, "id_miembro", "fec_visita", "art_id"
    )
    return browsing.product_browse_rank(visits)


def approx_unique_visitors(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct visitors per day, week, month and year, by channel and category.

    Writes compact daily sketches to Gold's ``visitor_sketches`` and estimates from those alone.
    """
    inputs = open_inputs(spark, data_dir)
    products = inputs.clean(PRODUCTS, "id_categ_n1")
    sketches = estimates.daily_visitor_sketches(inputs.filled(VISITS), products)
    return estimates.unique_visitors(
        Lakehouse(spark, root).write(GOLD, "visitor_sketches", sketches)
    )


def approx_channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate conversion per channel and category without a member-level join."""
    inputs = open_inputs(spark, data_dir)
    products = inputs.clean(PRODUCTS, "id_categ_n1")
    return estimates.channel_conversion(
        inputs.filled(VISITS), inputs.filled(SALES), products
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members, products and stores with at least 1% of visits, e.g. shared loyalty cards."""
    return estimates.heavy_hitters(open_inputs(spark, data_dir).raw(VISITS))
