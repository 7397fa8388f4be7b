"""Jobs that audit the source tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from anaquel.functions.scalars import money_total
from anaquel.operators import audits, profiling, sales
from anaquel.plans.inputs import open_inputs
from anaquel.schemas import (
    DATE_COLUMNS,
    FOREIGN_KEYS,
    MEMBERS,
    PRODUCTS,
    RETURNS,
    SALES,
    SOURCE_TABLES,
    STORES,
    id_column,
)
from anaquel.session import run_in_parallel, materialise
from anaquel.sources.lakehouse import GOLD, Lakehouse

log = logging.getLogger(__name__)

# Gold table -> (its net sales column, the reconciliation column whose total must match).
_RECONCILIATION_COLUMNS = {
    "fact_ventas": ("vr_venta_neto", "fact_net"),
    "kpi_ventas_diarias": ("ventas_netas", "daily_kpi_net"),
    "vista_dashboard_ejecutivo": ("ventas_totales", "dashboard_net"),
}


def sales_validation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write valid sales to Silver's ``trans_ventas_validated`` and return the quarantined rows."""
    inputs = open_inputs(spark, data_dir)
    lake = Lakehouse(spark, root)
    validated = audits.validate_sales(
        inputs.distinct(SALES),
        inputs.clean(PRODUCTS, "art_id"),
        inputs.clean(STORES, "id_tienda"),
    )
    _, quarantined = lake.write_screened(
        f"{SALES}_validated", validated, col("reasons") == ""
    )
    return quarantined


def sales_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sale ids and the columns in which their rows conflict."""
    return audits.sales_key_conflicts(open_inputs(spark, data_dir).raw(SALES))


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and orphaned values for every foreign key in the source tables."""
    inputs = open_inputs(spark, data_dir)
    return audits.foreign_key_audit(
        {
            table: inputs.clean(table, id_column(table), *FOREIGN_KEYS.get(table, ()))
            for table in SOURCE_TABLES
        }
    )


def returns_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns with no matching sale, a product mismatch, too early a date or excess units."""
    inputs = open_inputs(spark, data_dir)
    returns = inputs.clean(
        RETURNS, "id_trans_origen", "art_id", "fec_devolucion", "qty_devuelta"
    )
    return audits.returns_audit(returns, inputs.sales())


def excess_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose refunds exceed the amount paid."""
    inputs = open_inputs(spark, data_dir)
    returns = inputs.clean(
        RETURNS, "id_trans_origen", "estado_devolucion", "vr_reembolso"
    )
    return audits.excess_refunds(inputs.sales(), returns)


def member_last_purchase_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members whose last purchase date in the loyalty system does not match the sales data."""
    inputs = open_inputs(spark, data_dir)
    members = inputs.clean(MEMBERS, "fec_ultima_compra")
    return audits.member_last_purchase_audit(members, inputs.raw(SALES))


def member_reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members per city who could be re-identified by gender and age band, even if hashed."""
    return audits.member_reidentification_risk(
        open_inputs(spark, data_dir).clean(MEMBERS)
    )


def gold_sales_reconciliation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Account for sales excluded from the daily summaries and reconcile the totals against Gold.

    Existing Gold tables are compared as stored. For source Parquet inputs, they are first published
    under ``root``. Any discrepancy, such as one caused by a stale table, is logged as an error.
    """
    inputs, lake = open_inputs(spark, data_dir), Lakehouse(spark, data_dir)
    fact = inputs.sales()
    dimensions = inputs.clean(PRODUCTS, "id_categ_n1"), inputs.clean(
        STORES, "id_pais", "nom_tienda"
    )
    if not lake.has_layer(GOLD):
        lake = Lakehouse(spark, root)
        fact = lake.write(GOLD, "fact_ventas", fact)
        summaries = {
            "kpi_ventas_diarias": sales.daily_sales(fact, *dimensions),
            "vista_dashboard_ejecutivo": sales.executive_dashboard(fact, *dimensions),
        }
        run_in_parallel(
            spark, lambda table: lake.store(GOLD, table, summaries[table]), summaries
        )

    reconciliation = materialise(audits.sales_reconciliation(fact, *dimensions))

    def reconcile_table(table: str) -> None:
        stored_column, expected_column = _RECONCILIATION_COLUMNS[table]
        stored_total = lake.read(GOLD, table).agg(money_total(stored_column)).first()[0]
        difference = (
            stored_total - reconciliation.agg(money_total(expected_column)).first()[0]
        )
        level = logging.ERROR if difference else logging.INFO
        log.log(
            level,
            "%s holds net sales of %s, a gap of %s",
            table,
            stored_total,
            difference,
        )

    run_in_parallel(spark, reconcile_table, _RECONCILIATION_COLUMNS)
    return reconciliation


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which a fact table has an unusually low or high row count."""
    inputs = open_inputs(spark, data_dir)
    return audits.daily_volume_alerts(
        {table: inputs.clean(table, column) for table, column in DATE_COLUMNS.items()}
    )


def source_column_profile(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Profile every source column into Gold's ``source_column_profile``, for the data catalogue."""
    inputs = open_inputs(spark, data_dir)
    profile = profiling.column_profile(
        {table: inputs.raw(table) for table in SOURCE_TABLES}
    )
    return Lakehouse(spark, root).write(GOLD, "source_column_profile", profile)
