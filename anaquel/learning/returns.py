"""Return probability prediction for sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    exists,
    greatest,
    lit,
    log,
    log1p,
    max_by,
    nullifzero,
    rint,
    when,
)

from anaquel.functions.dates import latest_date
from anaquel.functions.relational import lookup_join, alias_columns
from anaquel.functions.scalars import null_as_false
from anaquel.learning.training import (
    area_under_roc,
    positive_probability,
    report_metrics,
    train_classifier,
)
from anaquel.operators.returns import RETURN_PERIOD_DAYS
from anaquel.session import write_out

# The train/test cutoff is this many days before the latest sale.
HELD_OUT_DAYS = 90
_DEFAULT_PRICE = 30_000.0
_DEFAULT_RATING = 4.0


def predict_returns(
    sales: DataFrame,
    returns: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    model_dir: str,
) -> DataFrame:
    """Predict the 30-day return probability of sales after the cutoff, with the actual outcome.

    The model is trained on sales whose return period had ended by the cutoff. The last 30 days
    of sales are not scored, because their labels are not final yet.
    """
    features = _feature_columns()
    sale_date = col("fec_trans")
    max_date = latest_date(sales, "fec_trans")
    ratings = suppliers.select("id_proveedor", "calificacion_calidad")
    rated_products = lookup_join(products, ratings, "id_proveedor")
    labelled_sales = _with_return_label(
        _get_unambiguous_sales(sales, cutoff=max_date - HELD_OUT_DAYS), returns
    )
    categorical_cols = ["id_categ_n1", "canal_venta"]
    examples = write_out(
        lookup_join(labelled_sales, rated_products, "art_id").select(
            "id_trans",
            sale_date,
            "label",
            datediff(max_date, sale_date).alias("age"),
            *categorical_cols,
            *alias_columns(**features),
        )
    )
    training = examples.filter(col("age") >= HELD_OUT_DAYS + RETURN_PERIOD_DAYS)
    # Collapse identical examples into one weighted row to keep training iterations cheap.
    weighted = training.groupBy(*features, *categorical_cols, "label").agg(
        count("*").alias("weight")
    )
    model = train_classifier(
        write_out(weighted), model_dir, list(features), categorical_cols
    )
    scored = model.transform(
        examples.filter(
            (col("age") < HELD_OUT_DAYS) & (col("age") >= RETURN_PERIOD_DAYS)
        )
    )
    report_metrics(sales.sparkSession, model_dir, area_under_roc=area_under_roc(scored))
    return scored.select(
        "id_trans",
        sale_date,
        *alias_columns(
            returned=col("label") == 1, return_probability=positive_probability()
        ),
    )


def _feature_columns() -> dict[str, Column]:
    """Build the numeric features, imputing missing or invalid values and flagging missing prices.

    Log prices and ratings are rounded to the nearest 0.25 to keep feature cardinality low.
    """

    def round_to_quarter(value: Column) -> Column:
        return rint(value * 4) / 4

    price = col("precio_unitario_venta")
    rating = col("calificacion_calidad")
    relative_price = when(price > 0, price.cast("double") / _DEFAULT_PRICE).otherwise(
        1.0
    )
    log_price = round_to_quarter(log(relative_price))
    return {
        "log_price": log_price,
        "log_price_squared": log_price * log_price,
        "has_price": null_as_false(price > 0).cast("double"),
        "log_units": log1p(greatest("qty_vendida", lit(0))),
        "is_discounted": col("ind_descuento").cast("double"),
        "supplier_rating": when(
            rating.between(0, 5), round_to_quarter(rating)
        ).otherwise(_DEFAULT_RATING),
    }


def _get_unambiguous_sales(sales: DataFrame, cutoff: Column) -> DataFrame:
    """Keep sales with a unique id, so that returns can be joined to them unambiguously.

    For an id that existed by the cutoff, only rows up to the cutoff are considered, so that
    later sales cannot leak into the training set.
    """
    value_cols = (
        "art_id",
        "fec_trans",
        "canal_venta",
        "precio_unitario_venta",
        "qty_vendida",
    )
    known_at_cutoff = null_as_false(col("fec_trans") <= cutoff)
    version_count = coalesce(nullifzero(count_if(known_at_cutoff)), count("*"))
    values = [
        max_by(name, known_at_cutoff).alias(name)
        for name in (*value_cols, "ind_descuento")
    ]
    return (
        sales.groupBy("id_trans")
        .agg(version_count.alias("versions"), *values)
        .filter("versions = 1")
    )


def _with_return_label(sales: DataFrame, returns: DataFrame) -> DataFrame:
    # Each collected set is bounded by the number of distinct calendar dates.
    return_dates = returns.groupBy(col("id_trans_origen").alias("id_trans")).agg(
        collect_set("fec_devolucion").alias("return_dates")
    )
    returned_in_period = exists(
        "return_dates",
        lambda date: datediff(date, "fec_trans").between(0, RETURN_PERIOD_DAYS),
    )
    return sales.join(return_dates, "id_trans", "left").withColumn(
        "label", null_as_false(returned_in_period).cast("double")
    )
