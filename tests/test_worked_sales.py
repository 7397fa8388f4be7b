"""Test sales and return reports against hand-calculated results."""

import math

from anaquel.schemas import PRODUCTS, RETURNS, SALES, STOCK, STORES, SUPPLIERS
from tests.support import assert_same_rows, collect_sorted
from tests.worked_examples import date_in_2024, make_snapshot, returned, make_sale

PRODUCT = {"id_categ_n1": "Hogar", "precio_lista": 10, "id_proveedor": 1}


def test_sales_cube(run):
    sales = [
        make_sale("01-05"),
        make_sale("02-05", units=2),
        make_sale("02-06", id_miembro=None),
        make_sale(None),
    ]
    cube_rows = collect_sorted(
        run(
            "sales_cube",
            {SALES: sales, PRODUCTS: [PRODUCT], STORES: [{"id_pais": "CO"}]},
        )
    )
    assert len(cube_rows) == 8 * 2 + 8
    assert cube_rows[1] == (0, "2024-02", "CO", "Web", "Hogar", 2, 3, 30, 1)
    assert (6, "2024-01", "ALL", "ALL", "Hogar", 1, 1, 10, 1) in cube_rows
    assert cube_rows[-1] == (15, "ALL", "ALL", "ALL", "ALL", 3, 4, 40, 1)


def test_top_products(run):
    sales = [make_sale(art_id=product_id) for product_id in range(1, 12)] + [
        make_sale(art_id=12, units=9)
    ]
    top_df = run("top_products", {SALES: sales, PRODUCTS: [PRODUCT] * 12, STORES: [{}]})
    tied_rows = [(rank, rank - 1, 10, 0.05) for rank in range(2, 11)]
    assert collect_sorted(top_df, "sales_rank", "art_id", "net_sales", "share") == [
        (1, 12, 90, 0.45),
        *tied_rows,
    ]


def test_store_sales_trend(run):
    sales = [
        make_sale("01-26"),
        make_sale("02-01", 5),
        make_sale("02-02", 20),
        make_sale("02-02", id_tienda=9),
    ]
    trend_rows = collect_sorted(
        run("store_sales_trend", {SALES: sales, STORES: [{}, {}]})
    )
    assert len(trend_rows) == 2 * 8
    assert trend_rows[6:8] == [
        (1, date_in_2024("02-01"), 5, 15, 15, 5, None),
        (1, date_in_2024("02-02"), 20, 25, 35, 25, 1.5),
    ]
    assert trend_rows[-1] == (2, date_in_2024("02-02"), 0, 0, 0, 0, None)


def test_store_productivity(run):
    stores = [{"metros_cuadrados": area} for area in (10, 30, 0)]
    sales = [
        make_sale(price=60),
        make_sale("10-02", 20, id_tienda=2),
        make_sale("10-01", 999, id_tienda=2),
    ]
    productivity_df = run("store_productivity", {SALES: sales, STORES: stores})
    assert collect_sorted(
        productivity_df, "id_tienda", "net_per_m2", "peer_net_per_m2", "peer_index"
    ) == [
        (1, 6, 2, 3),
        (2, 2 / 3, 2, 1 / 3),
    ]


def test_product_abc_classes(run):
    sales = [
        make_sale(None, net, art_id=product_id)
        for product_id, net in {1: 15, 2: 80, 3: 5, 9: 70}.items()
    ]
    assert collect_sorted(
        run("product_abc_classes", {SALES: sales, PRODUCTS: [{}] * 4})
    ) == [
        (1, 15, 2, 0.95, "B"),
        (2, 80, 1, 0.8, "A"),
        (3, 5, 3, 1, "C"),
        (4, 0, 4, 1, "C"),
    ]


def test_discount_and_margin(run):
    sales = [
        make_sale(price=8, units=3),
        make_sale(descuento_aplicado=15),
        make_sale(price=None),
    ]
    assert collect_sorted(
        run("discount_and_margin", {SALES: sales, PRODUCTS: [PRODUCT]})
    ) == [(date_in_2024("12-01"), "Hogar", "Web", 2, 1, 40, 34, 24, -4, 0.6)]


def test_hourly_sales_profile(run):
    times = ["23:59:59", "09:00:00", "9:05", None]
    profile_df = run(
        "hourly_sales_profile",
        {SALES: [make_sale("12-29", hra_trans=time) for time in times]},
    )
    assert collect_sorted(profile_df) == [
        (1, 7, -1, 2, 20, 0.5, False),
        (1, 7, 9, 1, 10, 0.25, True),
        (1, 7, 23, 1, 10, 0.25, False),
    ]


def test_sale_price_outliers(run):
    sales = [make_sale(price=price) for price in (2, 3, 8, 10, 27, 28)]
    sales += [make_sale(price=price, art_id=2) for price in (1, 1, 1, 99)]
    outliers_df = run("sale_price_outliers", {SALES: sales})
    assert collect_sorted(
        outliers_df, "id_trans", "priced_sales", "median_price", "direction"
    ) == [
        (1, 6, 9, "low"),
        (6, 6, 9, "high"),
    ]


def test_price_elasticity(run):
    sales = [
        make_sale(price=price, units=units)
        for price, units in [(5, 16), (10, 4), (20, 1), (21, 9)]
    ]
    tables = {
        SALES: [*sales, make_sale(art_id=2)],
        PRODUCTS: [PRODUCT, {"precio_lista": 10}],
    }
    assert_same_rows(
        run("price_elasticity", tables).collect(),
        [("Hogar", 3, -2.0, math.log(4), 1.0), ("SIN_DATO", 1, None, None, None)],
    )


def test_return_rate_by_sale_month(run):
    returns = [
        returned(1, date, vr_reembolso=5) for date in ("01-08", "01-31", "02-01", None)
    ]
    returns.append(returned(1, "01-02", estado_devolucion="Pendiente"))
    tables = {
        SALES: [make_sale("01-01", units=10)],
        RETURNS: returns,
        PRODUCTS: [PRODUCT],
    }
    assert collect_sorted(run("return_rate_by_sale_month", tables)) == [
        (date_in_2024("01-01"), "Hogar", 10, 100, 4, 1, 2, 20, 80, 0.4)
    ]


def test_supplier_scorecard(run):
    tables = {
        SUPPLIERS: [{"razon_social": "Uno", "tiempo_repo_dias": 3}, {}],
        PRODUCTS: [PRODUCT, PRODUCT],
        SALES: [make_sale(units=20)],
        RETURNS: [
            returned(9, units=2, motivo_cod="DEFECTO"),
            returned(9, units=3, art_id=2),
        ],
        STOCK: [
            make_snapshot("12-31", 1),
            make_snapshot("12-31", 1, art_id=2),
            make_snapshot("12-30", 1),
        ],
    }
    assert collect_sorted(run("supplier_scorecard", tables)) == [
        (1, "Uno", 3, 2, 20, 200, 5, 2, 0.25, 2, 1),
        (2, "SIN_DATO", None, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
