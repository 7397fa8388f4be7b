"""Test stock reports against hand-calculated results."""

from pathlib import Path

from anaquel.schemas import PRODUCTS, SALES, STOCK, STORES, SUPPLIERS
from anaquel.sources.lakehouse import GOLD, Lakehouse
from tests.support import assert_same_rows, collect_sorted
from tests.worked_examples import date_in_2024, make_snapshot, make_sale

PRODUCT = {"id_categ_n1": "Hogar", "precio_lista": 10, "id_proveedor": 1}


def test_inventory_cover_history(spark, run, root):
    stock = [
        make_snapshot("06-15", 99),
        make_snapshot("06-15", 20),
        make_snapshot("06-16", 20),
    ]
    sales = [
        make_sale("05-31", units=5),
        make_sale("06-01", units=28),
        make_sale("06-17", units=5),
    ]
    tables = {
        STOCK: stock,
        SALES: sales,
        PRODUCTS: [PRODUCT],
        SUPPLIERS: [{"tiempo_repo_dias": 10}],
    }
    assert collect_sorted(run("inventory_cover_history", tables)) == [
        (1, 1, date_in_2024("06-15"), 28, 20, 10, 10, True),
        (1, 1, date_in_2024("06-16"), 0, 20, 999, 10, False),
    ]
    partition_dirs = Path(
        Lakehouse(spark, root).location(GOLD, "inventory_cover_history")
    ).glob("*=*")
    assert {path.name for path in partition_dirs} == {
        f"fec_snapshot=2024-06-{n}" for n in (15, 16)
    }


def test_stockout_alert_backtest(run):
    levels = [(1, 0), (1, 5), (1, 5), (50, -1), (50, 5)]
    stock = [
        make_snapshot(date, level, id_tienda=store_id)
        for store_id, store_levels in enumerate(levels)
        for date, level in zip(("06-01", "06-08"), store_levels)
    ]
    stock += [
        make_snapshot("06-01", 1, id_tienda=9),
        make_snapshot("06-09", 0, id_tienda=9),
    ]
    sales = [make_sale("06-01", units=14, id_tienda=store_id) for store_id in range(10)]
    backtest_df = run(
        "stockout_alert_backtest", {STOCK: stock, SALES: sales, PRODUCTS: [PRODUCT]}
    )
    assert collect_sorted(backtest_df) == [("Hogar", 1, 2, 1, 1, 1 / 3, 0.5)]


def test_stockout_episodes(run):
    levels = {"06-01": 0, "06-02": None, "06-04": -1, "06-07": 3, "06-09": 0}
    stock = [
        make_snapshot("06-04", 8),
        *(make_snapshot(date, level) for date, level in levels.items()),
    ]
    assert collect_sorted(run("stockout_episodes", {STOCK: stock})) == [
        (
            1,
            1,
            date_in_2024("06-01"),
            date_in_2024("06-04"),
            2,
            date_in_2024("06-07"),
            6,
        ),
        (1, 1, date_in_2024("06-09"), date_in_2024("06-09"), 1, None, 1),
    ]


def test_lost_sales_exclude_units_sold_during_stockout(run):
    stock, sales = [], []
    for store_id, sold_during_stockout in [(1, 0), (2, 15), (3, 20), (4, 99)]:
        stock += [
            make_snapshot("06-01", 0, id_tienda=store_id),
            make_snapshot("06-11", 5, id_tienda=store_id),
        ]
        sales.append(make_sale("05-25", units=28, id_tienda=store_id))
        sales.append(make_sale("06-05", units=sold_during_stockout, id_tienda=store_id))
    lost_sales_df = run(
        "stockout_lost_sales", {STOCK: stock, SALES: sales, PRODUCTS: [PRODUCT]}
    )
    assert collect_sorted(
        lost_sales_df, "id_tienda", "days_out", "lost_units", "lost_list_value"
    ) == [
        (1, 10, 20, 200),
        (2, 10, 5, 50),
        (3, 10, 0, 0),
        (4, 10, 0, 0),
    ]


def test_inventory_turnover(run):
    stock = [
        make_snapshot("12-03", 99),
        make_snapshot("12-04", 8),
        make_snapshot("12-31", -2),
    ]
    sales = [make_sale("12-03"), make_sale("12-04", units=8), make_sale(art_id=2)]
    turnover_df = run(
        "inventory_turnover", {STOCK: stock, SALES: sales, PRODUCTS: [PRODUCT] * 2}
    )
    assert collect_sorted(turnover_df) == [(1, "Hogar", 1, 4, 8, 2, 14)]


def test_replenishment_orders(spark, run, root):
    stock_by_product = {1: (2, 10), 2: (6, 10), 3: (2, None), 4: (50, 99)}
    tables = {
        SUPPLIERS: [{"tiempo_repo_dias": 5}],
        PRODUCTS: [PRODUCT] * 4,
        STOCK: [
            make_snapshot(
                "12-20", level, art_id=product_id, stock_maximo_config=max_stock
            )
            for product_id, (level, max_stock) in stock_by_product.items()
        ],
        SALES: [
            make_sale("12-20", units=14, art_id=product_id)
            for product_id in stock_by_product
        ],
    }
    assert collect_sorted(run("replenishment_orders", tables)) == [
        (1, 1, 2, 12, 120, 2, date_in_2024("12-25"), 1)
    ]
    order_lines_df = Lakehouse(spark, root).read(GOLD, "order_lines")
    assert collect_sorted(order_lines_df, "art_id", "order_units") == [(1, 8), (2, 4)]


def test_stock_transfers(run):
    levels = {1: 15, 2: 13, 3: 4, 4: 6, 5: 99}
    stock = [
        make_snapshot("12-31", level, id_tienda=store_id, stock_minimo_config=10)
        for store_id, level in levels.items()
    ]
    stores = [{"id_pais": "CO"}] * 4 + [{"id_pais": "MX"}]
    assert collect_sorted(run("stock_transfers", {STOCK: stock, STORES: stores})) == [
        (1, 1, 3, "CO", 5),
        (1, 2, 3, "CO", 1),
        (1, 2, 4, "CO", 2),
    ]


def test_daily_stock_value(run):
    stock = [
        make_snapshot("06-01", 3),
        make_snapshot("06-02", 5, art_id=9),
        make_snapshot("06-03", -2),
    ]
    tables = {STOCK: [*stock, make_snapshot("06-04", None)], PRODUCTS: [PRODUCT]}
    assert collect_sorted(run("daily_stock_value", tables)) == [
        (1, date_in_2024("06-01"), 1, 1, 0, 3, 30),
        (1, date_in_2024("06-02"), 2, 1, 0, 8, 30),
        (1, date_in_2024("06-03"), 2, 1, 1, 5, 0),
        (1, date_in_2024("06-04"), 2, 0, 1, 5, 0),
    ]


def test_dead_stock(run):
    stock = [make_snapshot("06-30", 2, art_id=product_id) for product_id in (1, 2, 3)]
    sales = [
        make_sale("03-31"),
        make_sale("07-01"),
        make_sale("04-01", art_id=2),
        make_sale("06-01", units=0, art_id=3),
    ]
    assert collect_sorted(
        run("dead_stock", {STOCK: stock, SALES: sales, PRODUCTS: [PRODUCT]})
    ) == [
        (1, 1, 2, date_in_2024("03-31"), 91, 20),
        (3, 1, 2, None, None, None),
    ]


def test_stock_shrinkage(run):
    levels = {"06-01": 10, "06-03": -1, "06-05": 5, "06-09": 20}
    sales = [
        make_sale("06-01", units=9),
        make_sale("06-05", units=3),
        make_sale("06-06"),
        make_sale("06-10"),
    ]
    tables = {
        STOCK: [make_snapshot(date, level) for date, level in levels.items()],
        SALES: sales,
    }
    assert collect_sorted(run("stock_shrinkage", tables)) == [(1, 1, 2, 4, 2, 16)]


def test_smoothed_demand(run):
    sales = [
        make_sale("06-01", art_id=2),
        make_sale("06-02", units=4),
        make_sale("06-02", units=6),
    ]
    sales += [make_sale("06-14", units=20), make_sale("06-15", units=-1)]
    assert_same_rows(
        run("smoothed_demand", {SALES: sales}).collect(),
        [(1, 1, 2, 11.0, 3.0, 11 / 3), (2, 1, 1, 1.0, 1.0, 1.0)],
    )
