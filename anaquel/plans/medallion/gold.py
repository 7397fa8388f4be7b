"""Gold layer: the star schema, built from stored Silver tables and upstream Gold tables."""

import datetime
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from anaquel.functions.relational import union_by_name
from anaquel.functions.scalars import total
from anaquel.operators import conversion, dimensions, inventory, returns, rfm, sales
from anaquel.plans.dimensions.jobs import YEAR_CLOSE
from anaquel.plans.inputs import Inputs, StoredInputs, open_inputs
from anaquel.plans.medallion.curation import NO_CURATION, Curation, silver_tables
from anaquel.schemas import (
    MEMBERS,
    PRODUCTS,
    RETURNS,
    SALES,
    SOURCE_TABLES,
    STOCK,
    STORES,
    SUPPLIERS,
    VISITS,
)
from anaquel.session import run_in_parallel, scratch_tables
from anaquel.sources.lakehouse import GOLD, SILVER, Lakehouse


@dataclass(frozen=True)
class GoldTable:
    """A Gold table definition: its name, the operator that builds it, and its input tables.

    The sum of ``control_column`` is reported with the row count to reconcile builds.
    """

    name: str
    operator: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    control_column: str | None = None


def gold_build_stages(as_of: datetime.date | None = None) -> list[list[GoldTable]]:
    """Return the 13 Gold tables grouped into three build stages.

    Each stage depends only on earlier stages, so its tables can be built in parallel.
    """
    sales_table = "fact_ventas"
    return [
        [
            GoldTable(
                "dim_productos",
                dimensions.product_dimension,
                (PRODUCTS, SUPPLIERS),
                "precio_lista",
            ),
            GoldTable("dim_tiendas", dimensions.store_dimension, (STORES,)),
            GoldTable(
                "dim_clientes",
                partial(dimensions.customer_dimension, as_of=as_of),
                (MEMBERS,),
            ),
            GoldTable("fact_ventas", sales.sales_fact, (SALES,), "vr_venta_neto"),
        ],
        [
            GoldTable(
                "fact_inventario",
                inventory.inventory_fact,
                (STOCK, sales_table, PRODUCTS, SUPPLIERS),
                "stock_disponible",
            ),
            GoldTable(
                "fact_devoluciones",
                returns.returns_fact,
                (RETURNS, sales_table, PRODUCTS, SUPPLIERS),
                "vr_devolucion_estimado",
            ),
            GoldTable("fact_rfm_clientes", rfm.rfm_scores, (sales_table,), "monto"),
            GoldTable(
                "kpi_conversion_canal_categoria",
                conversion.channel_conversion,
                (VISITS, sales_table, PRODUCTS),
                "ventas_netas",
            ),
            GoldTable(
                "kpi_ventas_diarias",
                sales.daily_sales,
                (sales_table, PRODUCTS, STORES),
                "ventas_netas",
            ),
            GoldTable(
                "vista_dashboard_ejecutivo",
                sales.executive_dashboard,
                (sales_table, PRODUCTS, STORES),
                "ventas_totales",
            ),
        ],
        [
            GoldTable(
                "referencias_riesgo_quiebre_7d",
                inventory.stockout_risk,
                ("fact_inventario",),
                "stock_disponible",
            ),
            GoldTable(
                "kpi_devoluciones_patrones",
                returns.return_patterns,
                ("fact_devoluciones", sales_table, PRODUCTS),
                "valor_devolucion",
            ),
            GoldTable(
                "kpi_segmentos_rfm",
                rfm.rfm_segment_summary,
                ("fact_rfm_clientes",),
                "monto_total",
            ),
        ],
    ]


def publish_table(
    lake: Lakehouse, table: GoldTable, silver: Lakehouse | None = None
) -> DataFrame:
    """Build and write one Gold table. Silver is read from ``lake`` unless ``silver`` is given."""
    input_dfs = [
        (
            (silver or lake).read(SILVER, name)
            if name in SOURCE_TABLES
            else lake.read(GOLD, name)
        )
        for name in table.inputs
    ]
    return lake.write(GOLD, table.name, table.operator(*input_dfs))


def gold_tables() -> list[GoldTable]:
    """Return the 13 Gold tables in dependency order."""
    return [table for stage in gold_build_stages() for table in stage]


def control_total(layer: str, table: str) -> Column:
    """Return the aggregate used to reconcile builds, or null if the table has no control column."""
    column = {(GOLD, spec.name): spec.control_column for spec in gold_tables()}.get(
        (layer, table)
    )
    return (
        (total(column) if column else lit(None))
        .cast("decimal(38,2)")
        .alias("control_total")
    )


def gold_report(lake: Lakehouse) -> DataFrame:
    """Report the row count and control total of each Gold table's current published version."""
    return union_by_name(
        lake.read(GOLD, table.name).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            control_total(GOLD, table.name),
        )
        for table in gold_tables()
    )


def gold_build(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Publish all 13 Gold tables, and report their row counts and control totals."""
    lake = Lakehouse(spark, root)
    publish_gold(open_inputs(spark, data_dir), lake, as_of)
    return gold_report(lake)


def gold_build_at_year_close(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run ``gold_build`` as of year-end close, so the output does not depend on the run date."""
    return gold_build(spark, data_dir, root, YEAR_CLOSE)


def publish_gold(
    inputs: Inputs,
    lake: Lakehouse,
    as_of: datetime.date | None,
    curation: Curation = NO_CURATION,
) -> None:
    """Overwrite all 13 Gold tables, writing Silver first if needed so they read one snapshot."""
    silver = (
        inputs.lake
        if isinstance(inputs, StoredInputs) and curation == NO_CURATION
        else lake
    )
    if silver is lake:
        with scratch_tables(lake.spark) as materialise:
            silver_dfs = silver_tables(lake, inputs.raw, curation, materialise)
            run_in_parallel(
                lake.spark,
                lambda name: lake.store(SILVER, name, silver_dfs[name]),
                silver_dfs,
            )
    for stage in gold_build_stages(as_of):
        run_in_parallel(
            lake.spark, lambda table: publish_table(lake, table, silver), stage
        )
