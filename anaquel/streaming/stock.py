"""Live table of stock-out alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, unix_date, when

from anaquel.functions.relational import lookup_join, filter_not_null, union_by_name
from anaquel.functions.scalars import total
from anaquel.operators.dimensions import product_sourcing
from anaquel.operators.inventory import (
    LOOKBACK_DAYS,
    PRODUCT_STORE_KEY,
    with_days_of_cover,
)
from anaquel.operators.stock_history import SNAPSHOT_COLUMNS
from anaquel.schemas import SALES, STOCK
from anaquel.session import scratch_tables
from anaquel.sources.upsert_table import DELETED, UpsertTable
from anaquel.streaming.live_table import UpsertLiveTable


class StockoutAlerts(UpsertLiveTable):
    """Product-store pairs whose latest stock snapshot does not cover demand until replenishment.

    A new snapshot or a late-arriving sale can raise or clear a pair's alert.
    """

    name = "live_stockout_alerts"
    sources = (STOCK, SALES)
    key = PRODUCT_STORE_KEY

    def apply_batch(
        self, batch_id: int, stock_df: DataFrame, sales_df: DataFrame
    ) -> None:
        """Re-evaluate pairs with incoming rows dated in the 14 days up to their latest snapshot."""
        snapshots_df = filter_not_null(
            stock_df, *PRODUCT_STORE_KEY, "fec_snapshot"
        ).select(*PRODUCT_STORE_KEY, "fec_snapshot", *SNAPSHOT_COLUMNS)
        version_columns = ["fec_snapshot", "id_snapshot"]
        latest_snapshots = UpsertTable(
            self.spark,
            f"{self.state_path}/latest_readings",
            PRODUCT_STORE_KEY,
            version_columns,
        )
        latest_snapshots.merge(snapshots_df, batch_id)
        sales_log = self.ledger(SALES, "fec_trans")
        new_sales_df = sales_log.add(
            filter_not_null(sales_df, *PRODUCT_STORE_KEY, "fec_trans"), batch_id
        ).new_rows

        events_df = union_by_name(
            [snapshots_df.withColumnRenamed("fec_snapshot", "fec_trans"), new_sales_df]
        )
        in_window = datediff("fec_snapshot", "fec_trans").between(0, LOOKBACK_DAYS)
        current_stock_df = latest_snapshots.read()
        with scratch_tables(self.spark) as write_scratch:
            affected_df = write_scratch(
                current_stock_df.join(
                    events_df.select(*PRODUCT_STORE_KEY, "fec_trans").distinct(),
                    list(PRODUCT_STORE_KEY),
                )
                .filter(in_window)
                .drop("fec_trans")
                .distinct()
            )
            # Safe to collect: at most one row per calendar date.
            snapshot_days = (
                affected_df.select(unix_date("fec_snapshot")).distinct().collect()
            )
            days = {
                day - offset
                for (day,) in snapshot_days
                for offset in range(LOOKBACK_DAYS + 1)
            }
            daily_units_df = (
                sales_log.on_days(days)
                .groupBy(*PRODUCT_STORE_KEY, "fec_trans")
                .agg(F.sum("qty_vendida").alias("units"))
            )
            demand_df = (
                affected_df.join(daily_units_df, list(PRODUCT_STORE_KEY), "left")
                .groupBy(*affected_df.columns)
                .agg(total(when(in_window, col("units"))).alias("units_14d"))
            )
            self.table.merge(self._alerts(demand_df), batch_id)

    def _alerts(self, demand_df: DataFrame) -> DataFrame:
        coverage_df = with_days_of_cover(
            lookup_join(demand_df, product_sourcing(*self.masters.sourcing()), "art_id")
        )
        return coverage_df.select(
            *PRODUCT_STORE_KEY,
            "id_snapshot",
            "fec_snapshot",
            "units_14d",
            "stock_disponible",
            "cobertura_dias",
            "dias_umbral_riesgo",
            (~col("alerta_quiebre")).alias(DELETED),
        )
