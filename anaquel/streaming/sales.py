"""Live tables built from the sales stream: daily KPIs, member RFM measures and priced returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, explode, sequence, unix_date

from anaquel.functions.relational import lookup_join, filter_not_null, union_by_name
from anaquel.functions.scalars import money_total
from anaquel.operators import rfm, sales
from anaquel.operators.cleaning import fill_missing_text
from anaquel.operators.returns import RETURN_PERIOD_DAYS, returned_value
from anaquel.schemas import PRODUCTS, RETURNS, SALES, STORES
from anaquel.sources.batch_log import BatchLog
from anaquel.streaming.live_table import LiveTable, UpsertLiveTable, week_partition


class DailySales(UpsertLiveTable):
    """Daily sales KPIs. A late-arriving sale causes its transaction date to be recomputed."""

    name = "live_daily_sales"
    sources = (SALES,)
    key = sales.DAILY_SALES_KEY

    def apply_batch(self, batch_id: int, sales_df: DataFrame) -> None:
        sales_log = self.ledger(SALES, "fec_trans")
        sales_batch = sales_log.add(filter_not_null(sales_df, "fec_trans"), batch_id)
        kpis_df = sales.daily_sales(
            sales.sales_fact(fill_missing_text(sales_log.on_days(sales_batch.days))),
            self.masters.clean(PRODUCTS, "id_categ_n1"),
            self.masters.clean(STORES, "id_pais"),
        )
        self.table.merge(kpis_df, batch_id)


class MemberRfmMeasures(UpsertLiveTable):
    """Each member's recency, frequency and spend over the 90 days up to the latest sale seen."""

    name = "live_rfm_measures"
    sources = (SALES,)
    key = ("id_miembro",)

    def apply_batch(self, batch_id: int, sales_df: DataFrame) -> None:
        """Recompute all members if the latest date advances; otherwise only the batch's buyers."""
        sales_log = self.ledger(SALES, "fec_trans")
        # Keep anonymous sales, because they also advance the window.
        sales_batch = sales_log.add(filter_not_null(sales_df, "fec_trans"), batch_id)
        window_end = sales_batch.latest or 0
        recent_sales_df = filter_not_null(
            sales_log.on_days(range(window_end - rfm.WINDOW_DAYS, window_end + 1)),
            "id_miembro",
        )
        window_moved = sales_batch.latest != sales_batch.latest_before
        if not window_moved:
            buyers_df = sales_batch.new_rows.select("id_miembro").distinct()
            recent_sales_df = lookup_join(
                recent_sales_df, buyers_df, "id_miembro", "left_semi"
            )
        measures_df = recent_sales_df.groupBy("id_miembro").agg(
            F.max("fec_trans").alias("ultima_transaccion"),
            (window_end - unix_date(F.max("fec_trans"))).alias("recency"),
            count("*").alias("frecuencia"),
            money_total(sales.net_value()).alias("monto"),
        )
        write = self.table.replace if window_moved else self.table.merge
        write(measures_df, batch_id)


class ReturnsWithSales(LiveTable):
    """Returns made within 30 days of their sale, valued at its price. Either may arrive first."""

    name = "live_returns_with_sales"
    sources = (RETURNS, SALES)

    def open_table(self, path: str) -> BatchLog:
        return BatchLog(self.spark, path, week_partition("fec_devolucion"))

    def apply_batch(
        self, batch_id: int, returns_df: DataFrame, sales_df: DataFrame
    ) -> None:
        """Join incrementally: new returns to all sales, and earlier returns to new sales."""
        returns_log = self.ledger(RETURNS, "fec_devolucion")
        sales_log = self.ledger(SALES, "fec_trans")
        returns_df = filter_not_null(
            returns_df, "id_trans_origen", "fec_devolucion"
        ).select(
            "id_devolucion",
            col("id_trans_origen").alias("id_trans"),
            "fec_devolucion",
            "qty_devuelta",
        )
        returns_batch = returns_log.add(returns_df, batch_id)
        sales_batch = sales_log.add(filter_not_null(sales_df, "fec_trans"), batch_id)
        candidate_sales_df = sales_log.on_days(
            returns_batch.days_around(RETURN_PERIOD_DAYS, 0)
        )
        prior_returns_df = returns_log.on_days(
            sales_batch.days_around(0, RETURN_PERIOD_DAYS), batch_id - 1
        )
        join_inputs = [
            (returns_batch.new_rows, candidate_sales_df),
            (prior_returns_df, sales_batch.new_rows),
        ]
        self.table.append(
            union_by_name(_join_returns_to_sales(*pair) for pair in join_inputs),
            batch_id,
        )


def _join_returns_to_sales(returns_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Join returns to sales within the return period.

    The join key includes the sale's week to avoid skew from transaction IDs reused all year.
    """
    return_date = col("fec_devolucion")
    sale_date = col("fec_trans")
    candidate_weeks = sequence(
        week_partition(return_date - RETURN_PERIOD_DAYS), week_partition(return_date)
    )
    matched_df = returns_df.withColumn("week", explode(candidate_weeks)).join(
        fill_missing_text(sales_df).withColumn("week", week_partition(sale_date)),
        ["id_trans", "week"],
    )
    days_to_return = datediff(return_date, sale_date)
    return matched_df.filter(days_to_return.between(0, RETURN_PERIOD_DAYS)).select(
        "id_devolucion",
        "id_trans",
        "fec_devolucion",
        days_to_return.alias("days_to_return"),
        "qty_devuelta",
        "precio_unitario_venta",
        "canal_venta",
        returned_value().alias("vr_devolucion_estimado"),
    )
