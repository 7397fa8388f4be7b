"""Restatement reporting: records added, removed or changed between two Gold builds."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from anaquel.functions.relational import create_literal_df
from anaquel.functions.scalars import total
from anaquel.operators.conversion import MARKET_KEYS
from anaquel.operators.restatement import (
    ADDED,
    CHANGED,
    REMOVED,
    SAME,
    compare_versions,
    restated_rows,
)
from anaquel.operators.sales import DAILY_SALES_KEY
from anaquel.plans.dimensions.jobs import YEAR_CLOSE
from anaquel.plans.inputs import open_inputs
from anaquel.plans.medallion.curation import NO_CURATION, Curation
from anaquel.plans.medallion.gold import control_total, publish_gold
from anaquel.session import run_in_parallel, scratch_tables
from anaquel.sources.lakehouse import GOLD, Lakehouse

# Business key of each Gold table. Not always unique: a sale or a return may have several rows.
GOLD_KEYS = {
    "dim_productos": ("art_id",),
    "dim_tiendas": ("id_tienda",),
    "dim_clientes": ("id_miembro",),
    "fact_ventas": ("id_trans",),
    "fact_inventario": ("id_snapshot",),
    "fact_devoluciones": ("id_devolucion",),
    "fact_rfm_clientes": ("id_miembro",),
    "referencias_riesgo_quiebre_7d": ("id_snapshot",),
    "kpi_devoluciones_patrones": (
        "motivo_desc",
        "id_categ_n1",
        "id_proveedor",
        "canal_devolucion",
    ),
    "kpi_segmentos_rfm": ("semana_actualizacion", "segmento_cliente"),
    "kpi_conversion_canal_categoria": MARKET_KEYS,
    "kpi_ventas_diarias": DAILY_SALES_KEY,
    "vista_dashboard_ejecutivo": ("fec_trans", "id_tienda", "canal_venta", "categoria"),
}


def gold_restatement_report(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime.date = YEAR_CLOSE,
) -> DataFrame:
    """Count the Gold records added, removed and changed by the sale and member change feeds.

    Gold is built without the feeds under ``root/old`` and with them under ``root/new``.
    """
    inputs = open_inputs(spark, data_dir)
    lake = Lakehouse(spark, root)
    old_lake = Lakehouse(spark, f"{lake.root}/old")
    new_lake = Lakehouse(spark, f"{lake.root}/new")
    curations = {
        old_lake: NO_CURATION,
        new_lake: Curation(sale_changes=True, member_changes=True),
    }
    run_in_parallel(
        spark,
        lambda target: publish_gold(inputs, target, as_of, curations[target]),
        curations,
    )
    return compare_gold(old_lake, new_lake, lake)


def compare_gold(
    old_lake: Lakehouse, new_lake: Lakehouse, target: Lakehouse
) -> DataFrame:
    """Compare two stored Gold layers, and write each table's diff to ``<table>_restated``."""
    key_counts = [
        count_if(col("outcome") == outcome)
        for outcome in (ADDED, REMOVED, CHANGED, SAME)
    ]

    def compare_table(table: str) -> tuple:
        versions = (old_lake.read(GOLD, table), new_lake.read(GOLD, table))
        key = GOLD_KEYS[table]
        with scratch_tables(target.spark) as materialise:
            outcomes = materialise(compare_versions(*versions, key))
            target.store(
                GOLD, f"{table}_restated", restated_rows(*versions, key, outcomes)
            )
            old_total, new_total = (
                df.agg(control_total(GOLD, table)).scalar() for df in versions
            )
            counts = outcomes.agg(total("rows_old"), total("rows_new"), *key_counts)
            return table, *counts.select("*", new_total - old_total).first()

    return create_literal_df(
        target.spark,
        run_in_parallel(target.spark, compare_table, GOLD_KEYS).values(),
        "table_name string, rows_old bigint, rows_new bigint, keys_added bigint,"
        " keys_removed bigint, keys_changed bigint, keys_same bigint, control_change decimal(38,2)",
    )
