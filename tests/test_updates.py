"""Stored tables handle out-of-order changes, replayed batches and interrupted merges."""

import random
from pathlib import Path

from anaquel.definitions import get_sql_definition
from anaquel.functions.relational import create_literal_df
from anaquel.plans.customers.jobs import rfm_weekly_history
from anaquel.plans.updates import jobs
from anaquel.schemas import (
    MEMBER_CHANGES,
    MEMBERS,
    PRODUCTS,
    SALE_CHANGES,
    SALES,
    SCHEMAS,
    STORES,
)
from anaquel.sources.lakehouse import GOLD, Lakehouse
from anaquel.sources.upsert_table import UpsertTable
from tests.support import (
    assert_matches_sql,
    day,
    file_mtimes,
    collect_sorted,
    write_tables,
)


def make_changes(spark, *rows):
    return create_literal_df(spark, rows, "key long, version long, is_deleted boolean")


def test_keeps_latest_version_across_out_of_order_replayed_and_compacted_batches(
    spark, root
):
    rng = random.Random(3)
    feed = [(rng.randrange(12), version, rng.random() < 0.4) for version in range(40)]
    table = UpsertTable(spark, root, ["key"], ["version"], compact_after=2)
    table.replace(make_changes(spark, *[(key, None, False) for key in (0, 0, 99, 99)]))
    for start in (30, 0, 20, 10, 0):
        table.merge(make_changes(spark, *feed[start : start + 10]))

    latest = {key: (version, deleted) for key, version, deleted in feed}
    active_rows = sorted(
        (key, version) for key, (version, deleted) in latest.items() if not deleted
    )
    assert collect_sorted(UpsertTable(spark, root, ["key"]).read()) == [
        *active_rows,
        (99, None),
        (99, None),
    ]


def test_interrupted_merge_is_not_visible_and_can_be_retried(spark, root):
    table = UpsertTable(spark, root, ["key"])
    table.replace(make_changes(spark, (1, 1, False), (2, 1, False)))
    initial_mtimes = file_mtimes(root)
    uncommitted_writer = make_changes(spark, (1, 2, True)).write
    uncommitted_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    uncommitted_writer.parquet(f"{root}/0000000001-changes")
    assert collect_sorted(table.read()) == [(1, 1), (2, 1)]

    table.merge(make_changes(spark, (2, 5, False), (2, 6, False)))
    assert collect_sorted(table.read()) == [(1, 1), (2, 5), (2, 6)]
    assert initial_mtimes.items() <= file_mtimes(root).items()


def test_streaming_merge_is_idempotent_and_supports_time_travel(spark, root):
    table = UpsertTable(spark, root, ["key"], compact_after=1)
    for batch_id, version in [(0, 10), (1, 11), (1, 12)]:
        table.merge(make_changes(spark, (1, version, False)), batch_id)
    assert collect_sorted(table.read()) == [(1, 11)]
    assert collect_sorted(table.read(as_of_batch=0)) == [(1, 10)]
    assert table.has_batch(1) and not table.has_batch(2)


def test_small_merges_do_not_shuffle_or_rewrite_other_key_ranges(spark, root):
    initial_df = make_changes(spark, *[(key, None, False) for key in range(400)])
    table = UpsertTable(spark, root, ["key"], ["version"])
    table.split_by_key(initial_df, 4)
    table.replace(initial_df)
    initial_files = set(table.read().inputFiles())
    initial_mtimes = file_mtimes(root)
    for version in range(13):
        UpsertTable.find(spark, root).merge(
            make_changes(spark, (399 - version % 2, version, False))
        )

    merged_df = table.read()
    assert len(initial_files & set(merged_df.inputFiles())) == 3
    assert initial_mtimes.items() <= file_mtimes(root).items()
    assert collect_sorted(merged_df) == [(key, None) for key in range(398)] + [
        (398, 11),
        (399, 12),
    ]
    unchanged_ranges_plan = (
        merged_df._jdf.queryExecution().sparkPlan().children().head().toString()
    )
    assert "3 paths" in unchanged_ranges_plan and "Join" not in unchanged_ranges_plan


def test_increasing_keys_create_new_ranges_without_rewriting_full_ranges(spark, root):
    initial_df = make_changes(spark, *[(key, None, False) for key in range(20)])
    table = UpsertTable(spark, root, ["key"], ["version"], compact_after=1)
    table.split_by_key(initial_df, 2)
    table.replace(initial_df)
    stale_handle = UpsertTable.find(spark, root)
    table.merge(make_changes(spark, *[(key, 5, key == 29) for key in range(20, 30)]))
    full_range_files = set(table.read().inputFiles())

    stale_handle.merge(
        make_changes(spark, (29, 4, False), (30, 1, False), (31, 1, False))
    )
    table.merge(make_changes(spark, (30, 2, False)))
    assert table.partitions() == {0, 1, 2}
    assert full_range_files < set(table.read().inputFiles())
    assert collect_sorted(table.read().filter("key >= 28")) == [
        (28, 5),
        (30, 2),
        (31, 1),
    ]


def test_sales_upsert_handles_changes_in_reverse_order(
    spark, odd_rows, odd_dir, tmp_path, root
):
    feed = sorted(
        odd_rows[SALE_CHANGES], key=lambda change: change["ts_cambio"], reverse=True
    )
    for name, batch in [("newer", feed[:50]), ("older", feed[40:])]:
        data_dir = write_tables(tmp_path / name, odd_rows | {SALE_CHANGES: batch})
        merged_df = jobs.sales_fact_upsert(spark, data_dir, root, batches=1)
    assert_matches_sql(merged_df, get_sql_definition("sales_fact_upsert"), odd_dir)


def test_late_changes_split_or_delete_stored_versions(spark, tmp_path, root):
    def apply_changes(*feed: tuple) -> list[tuple]:
        columns = ("id_cambio", "id_miembro", "ts_cambio", "operacion", "id_ciudad")
        tables = {
            MEMBERS: [{"id_ciudad": 5}],
            MEMBER_CHANGES: [dict(zip(columns, c)) for c in feed],
        }
        data_dir = write_tables(tmp_path / str(feed[0][0]), tables)
        history_df = jobs.customer_history(spark, data_dir, root, batches=1)
        return collect_sorted(
            history_df, "id_miembro", "version_no", "id_ciudad", "is_current"
        )

    initial_history = apply_changes(
        (1, 1, "2024-06-01", "U", 5), (2, 2, "2024-06-01", "I", 7)
    )
    assert initial_history == [(1, 1, 5, True), (2, 1, 7, True)]
    updated_history = apply_changes(
        (3, 1, "2024-03-01", "U", 6), (4, 2, "2024-06-01", "D", None)
    )
    assert updated_history == [(1, 1, 5, False), (1, 2, 6, False), (1, 3, 5, True)]


def test_refresh_rewrites_only_affected_partitions_and_clears_empty_ones(
    spark, tmp_path, root
):
    sale = {"art_id": 1, "id_tienda": 1, "qty_vendida": 1}
    update = {"operacion": "U", "ts_cambio": "2024-06-01"}
    date_update = sale | update | {"id_trans": 2, "fec_trans": "2024-05-09"}
    sales = [sale | {"fec_trans": date} for date in ("2024-05-01", "2024-05-02")]
    tables = {PRODUCTS: [{}], STORES: [{}], SALES: sales}
    jobs.daily_sales_incremental_refresh(
        spark, write_tables(tmp_path / "before", tables), root
    )
    unchanged_partition = Lakehouse(spark, root).path(
        GOLD, "kpi_ventas_diarias_by_date/fec_trans=2024-05-01"
    )
    initial_mtimes = file_mtimes(unchanged_partition)

    data_dir = write_tables(tmp_path / "after", tables | {SALE_CHANGES: [date_update]})
    for _ in range(2):
        refreshed_df = jobs.daily_sales_incremental_refresh(spark, data_dir, root)
        assert collect_sorted(
            refreshed_df, "fec_trans", "transacciones", "refreshed"
        ) == [
            (day("2024-05-01"), 1, False),
            (day("2024-05-09"), 1, True),
        ]
    assert initial_mtimes and file_mtimes(unchanged_partition) == initial_mtimes


def test_refresh_preserves_corrections_from_earlier_feeds(spark, tmp_path, root):
    sale = {"art_id": 1, "id_tienda": 1, "qty_vendida": 1, "descuento_aplicado": 0}
    sales = [sale | {"fec_trans": "2024-05-01", "precio_unitario_venta": 10}] * 3

    def refresh(*feed: tuple) -> list[tuple]:
        columns = [
            *SCHEMAS[SALE_CHANGES].names[:4],
            "fec_trans",
            "precio_unitario_venta",
        ]
        rows = [sale | dict(zip(columns, change)) for change in feed]
        tables = {PRODUCTS: [{}], STORES: [{}], SALES: sales, SALE_CHANGES: rows}
        data_dir = write_tables(tmp_path / str(feed[0][0]), tables)
        kpis_df = jobs.daily_sales_incremental_refresh(spark, data_dir, root)
        daily_rows = collect_sorted(
            kpis_df, "fec_trans", "transacciones", "ventas_netas"
        )
        return [(date.day, *measures) for date, *measures in daily_rows]

    deletion = (1, "2024-06-01", "D", 1)
    date_update = (2, "2024-06-01", "U", 3, "2024-05-02", 10)
    assert refresh(deletion, date_update) == [(1, 1, 10), (2, 1, 10)]
    price_update = (3, "2024-06-02", "U", 2, "2024-05-01", 50)
    second_date_update = (4, "2024-06-02", "U", 3, "2024-05-03", 10)
    assert refresh(price_update, second_date_update) == [(1, 1, 50), (3, 1, 10)]
    assert refresh((5, "2024-05-15", "U", 1, "2024-05-09", 99)) == [
        (1, 1, 50),
        (3, 1, 10),
    ]


def test_refresh_populates_initially_empty_table(spark, odd_rows, tmp_path):
    data_dir = write_tables(tmp_path, odd_rows | {SALES: []})
    refreshed_df = jobs.daily_sales_incremental_refresh(spark, data_dir)
    assert not refreshed_df.isEmpty()
    assert_matches_sql(
        refreshed_df, get_sql_definition("daily_sales_incremental_refresh"), data_dir
    )


def test_rfm_history_overwrites_only_recomputed_weeks(
    spark, odd_rows, odd_dir, tmp_path, root
):
    sales_through_monday = [
        sale for sale in odd_rows[SALES] if sale["fec_trans"] != day("2024-12-31")
    ]
    rfm_weekly_history(
        spark, write_tables(tmp_path / "monday", {SALES: sales_through_monday}), root
    )
    table_path = Path(Lakehouse(spark, root).path(GOLD, "rfm_weekly_history"))
    initial_mtimes = file_mtimes(table_path / "semana_actualizacion=2024-W51")

    history_df = rfm_weekly_history(spark, odd_dir, root, since=day("2024-12-29"))
    assert_matches_sql(history_df, get_sql_definition("rfm_weekly_history"), odd_dir)
    assert (
        initial_mtimes
        and file_mtimes(table_path / "semana_actualizacion=2024-W51") == initial_mtimes
    )
