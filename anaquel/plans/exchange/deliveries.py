"""CSV ingestion jobs. Invalid lines are quarantined with source metadata and never fail a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from anaquel.functions.relational import lookup_join, union_by_name
from anaquel.operators import deliveries
from anaquel.operators.deliveries import DELIVERY_ORDER
from anaquel.plans.inputs import open_inputs
from anaquel.schemas import CSV_LINES, PRODUCTS, SALES, SCHEMAS
from anaquel.sources.lakehouse import SILVER, Lakehouse
from anaquel.sources.upsert_table import UpsertTable


def csv_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each source file and flag mismatches between files of the same table."""
    return deliveries.discover_schemas(open_inputs(spark, data_dir).raw(CSV_LINES))


def csv_sales_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse sales CSV lines into typed columns and return each line's status and values.

    Lines with an id are written to Silver's ``trans_ventas_csv``, with unparseable values set to
    null. The rest are quarantined with their file, line number and original text. Empty lines
    are skipped.
    """
    lines = open_inputs(spark, data_dir).raw(CSV_LINES).filter(col("linea") != "")
    parsed = deliveries.parse_lines(lines, SALES)
    is_accepted = col("status").isin(deliveries.OK, deliveries.COERCED)
    records = parsed.withColumn("linea", when(~is_accepted, col("linea")))
    accepted, quarantined = Lakehouse(spark, root).write_screened(
        f"{SALES}_csv", records, is_accepted
    )
    return accepted.union(quarantined).select(
        "id_linea", "status", "bad_columns", *SCHEMAS[SALES].names
    )


def csv_product_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert CSV price lists into Silver's ``product_master`` and return the updated table.

    Empty or partly unparseable lines are quarantined in ``mstr_articulos_csv``. For each product,
    the last line of the last file takes precedence, so reloading files is idempotent. ``action``
    records whether a product was ``kept`` from the initial master, ``updated`` or ``inserted``.
    """
    inputs = open_inputs(spark, data_dir)
    lake = Lakehouse(spark, root)
    columns = SCHEMAS[PRODUCTS].names
    parsed = deliveries.parse_lines(inputs.raw(CSV_LINES), PRODUCTS)
    accepted, _ = lake.write_screened(
        f"{PRODUCTS}_csv", parsed, col("status") == deliveries.OK
    )
    updates = accepted.select(*columns, *DELIVERY_ORDER)

    master = UpsertTable(
        spark, lake.path(SILVER, "product_master"), ["art_id"], DELIVERY_ORDER
    )
    if not master.exists():
        initial_products = union_by_name([inputs.distinct(PRODUCTS), updates.limit(0)])
        master.replace(initial_products.withColumn("action", lit("kept")))
    action = when(col("action").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    joined = lookup_join(updates, master.read().select("art_id", "action"), "art_id")
    master.merge(joined.withColumn("action", action))
    return master.read().select(*columns, "action")
