"""Live tables converge to their SQL definitions regardless of row arrival order."""

import random
import uuid
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from anaquel.definitions import get_sql_definition
from anaquel.plans.inputs import open_inputs
from anaquel.schemas import DATE_COLUMNS, SALES, STOCK, VISITS
from anaquel.sources import batch_log
from anaquel.sources.lakehouse import GOLD, SILVER, Lakehouse
from anaquel.streaming.catalogue import LIVE_TABLES
from anaquel.streaming.live_table import FileStreamSource, DeduplicatedLog
from anaquel.streaming.sales import DailySales, MemberRfmMeasures, ReturnsWithSales
from anaquel.streaming.stock import StockoutAlerts
from anaquel.streaming.visits import AbandonedCarts, CleanVisits, VisitSessions
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    day,
    make_df,
    collect_sorted,
)

EQUIVALENT_BATCH_JOBS = {
    CleanVisits.name: "silver_visits",
    DailySales.name: "daily_sales",
}


@pytest.fixture
def deliver(spark, odd_dir, tmp_path, root, monkeypatch):
    """Write rows to the stream source, run a new live table instance, and return its rows."""
    source = FileStreamSource(spark, str(tmp_path / "inbox"))
    monkeypatch.setattr(batch_log, "COMPACT_AFTER", 2)

    def run_stream(table_cls, tables):
        for table in DATE_COLUMNS:
            Path(source.folder, table).mkdir(parents=True, exist_ok=True)
        for table, rows in tables.items():
            file_path = f"{source.folder}/{table}/{uuid.uuid4()}.parquet"
            pq.write_table(make_arrow_table(table, rows), file_path)
        live_table = table_cls(Lakehouse(spark, root), open_inputs(spark, odd_dir))
        live_table.start(source).awaitTermination()
        return live_table.read()

    return run_stream


def out_of_order_batches(tables) -> list[dict[str, list[dict]]]:
    """Split rows into three batches.

    The first ends in mid-December; the last includes duplicate and late-arriving rows.
    """
    rng, batches = random.Random(2), [{}, {}, {}]
    for table, date_col in DATE_COLUMNS.items():
        for row in tables[table]:
            is_recent = row[date_col] and row[date_col] > day("2024-12-17")
            batches[rng.randrange(1 if is_recent else 0, 3)].setdefault(
                table, []
            ).append(row)
        batches[2][table] += batches[0][table][:40]
    return batches


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_handles_late_and_duplicate_rows_across_restarts(
    deliver, odd_rows, odd_dir, name
):
    for batch in out_of_order_batches(odd_rows):
        result_df = deliver(LIVE_TABLES[name], batch)
    assert_matches_sql(
        result_df, get_sql_definition(EQUIVALENT_BATCH_JOBS.get(name, name)), odd_dir
    )


@pytest.mark.parametrize(
    ("kind", "owner", "step"),
    [
        (VisitSessions, VisitSessions, "apply_batch"),
        (MemberRfmMeasures, DeduplicatedLog, "add"),
        (ReturnsWithSales, DeduplicatedLog, "add"),
    ],
)
def test_recovers_from_crash_between_write_and_commit(
    deliver, odd_rows, odd_dir, kind, owner, step
):
    original_method = getattr(owner, step)

    def write_then_crash(*args):
        original_method(*args)
        raise OSError("power cut")

    first, second, third = out_of_order_batches(odd_rows)
    deliver(kind, first)
    with patch.object(owner, step, write_then_crash), pytest.raises(
        StreamingQueryException, match="cut"
    ):
        deliver(kind, second)
    assert_matches_sql(deliver(kind, third), get_sql_definition(kind.name), odd_dir)


def test_small_batch_reads_and_compacts_only_affected_weeks(spark, root):
    dedup_log = DeduplicatedLog(spark, root, "fec_visita")
    january = {"id_visita": 1, "fec_visita": "2024-01-01"}
    june = {"fec_visita": "2024-06-01"}
    dedup_log.add(make_df(spark, VISITS, january, june), 0)
    (old_file,) = dedup_log.on_days(
        [(day("2024-01-01") - day("1970-01-01")).days]
    ).inputFiles()
    # Corrupt the file deliberately so that any attempt to read it fails the test.
    Path(old_file.removeprefix("file://")).write_text("not Parquet")

    add_result = dedup_log.add(
        make_df(spark, VISITS, *[june | {"id_visita": n} for n in (2, 3, 3)]), 1
    )
    dedup_log.log.compact()
    assert collect_sorted(add_result.new_rows, "id_visita") == [(3,)]
    assert collect_sorted(dedup_log.on_days(add_result.days), "id_visita") == [
        (2,),
        (3,),
    ]


def test_cart_is_abandoned_after_seven_days_and_retracted_by_late_sale(deliver):
    join_key = {"id_miembro": 1, "art_id": 1}
    cart = join_key | {"fec_visita": "2024-03-01", "tipo_interaccion": "Carrito"}
    assert deliver(
        AbandonedCarts, {VISITS: [cart], SALES: [{"fec_trans": "2024-03-08"}]}
    ).isEmpty()
    assert deliver(AbandonedCarts, {SALES: [{"fec_trans": "2024-03-09"}]}).count() == 1
    assert deliver(
        AbandonedCarts, {SALES: [join_key | {"fec_trans": "2024-03-08"}]}
    ).isEmpty()


def test_stockout_alert_is_cleared_by_newer_snapshot(deliver):
    stock_key = {"art_id": 1, "id_tienda": 1}
    snapshot = stock_key | {"stock_transito": 0, "stock_reservado": 0}
    low_stock = snapshot | {
        "id_snapshot": 1,
        "fec_snapshot": "2024-03-02",
        "stock_fisico": 1,
    }
    restocked = snapshot | {
        "id_snapshot": 2,
        "fec_snapshot": "2024-03-03",
        "stock_fisico": 500,
    }
    sale = stock_key | {"fec_trans": "2024-03-01", "qty_vendida": 14}
    alerts_df = deliver(StockoutAlerts, {STOCK: [low_stock], SALES: [sale]})
    assert collect_sorted(alerts_df, "cobertura_dias") == [(1,)]
    assert deliver(StockoutAlerts, {STOCK: [restocked]}).isEmpty()


def test_members_are_removed_when_their_sales_fall_outside_window(deliver):
    assert deliver(MemberRfmMeasures, {SALES: [{"id_miembro": 1}]}).isEmpty()
    sales = [{"id_miembro": n, "fec_trans": f"2024-01-0{n}"} for n in (1, 2)]
    assert deliver(MemberRfmMeasures, {SALES: sales}).count() == 2
    measures_df = deliver(MemberRfmMeasures, {SALES: [{"fec_trans": "2024-04-01"}]})
    assert collect_sorted(measures_df, "id_miembro", "recency") == [(2, 90)]


@pytest.mark.parametrize("year", [2024, 1968])
def test_late_sale_on_first_day_of_window_is_counted(deliver, year):
    def make_sale(member_id: int, date: str) -> dict:
        return {
            "id_trans": member_id,
            "id_miembro": member_id,
            "fec_trans": f"{year}-{date}",
        }

    for _ in range(2):
        deliver(
            MemberRfmMeasures, {SALES: [make_sale(1, "01-02"), make_sale(2, "04-01")]}
        )
    late_sales = [make_sale(1, "01-02"), make_sale(3, "01-02"), make_sale(4, "01-01")]
    measures_df = deliver(MemberRfmMeasures, {SALES: late_sales})
    assert collect_sorted(measures_df, "id_miembro", "frecuencia") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_live_tables_can_be_queried_with_sql(spark, deliver, root):
    visit = {"id_miembro": 1, "fec_visita": "2024-03-02"}
    deliver(VisitSessions, {VISITS: [visit]})
    deliver(
        VisitSessions, {VISITS: [visit | {"id_visita": 2, "fec_visita": "2024-03-01"}]}
    )
    deliver(CleanVisits, {})
    lakehouse = Lakehouse(spark, root)
    Path(lakehouse.path(GOLD, "half_written")).mkdir()
    assert lakehouse.create_views() + lakehouse.create_views(SILVER) == [
        VisitSessions.name,
        CleanVisits.name,
    ]
    sessions_df = spark.sql(f"SELECT first_day, visits FROM {VisitSessions.name}")
    assert collect_sorted(sessions_df) == [(day("2024-03-01"), 2)]
    assert spark.table(CleanVisits.name).count() == 2
