"""Test Silver and Gold business rules on cases small enough to verify by hand."""

import datetime
import hashlib

import pytest
from pyspark.sql.functions import lit

from anaquel.functions.dates import iso_week
from anaquel.operators import (
    cleaning,
    conversion,
    dimensions,
    inventory,
    returns,
    rfm,
    sales,
)
from anaquel.schemas import (
    MEMBERS,
    PRODUCTS,
    RETURNS,
    SALES,
    STOCK,
    STORES,
    SUPPLIERS,
    VISITS,
)
from tests.support import day, make_df, collect_sorted

PRODUCT_STORE = {"art_id": 1, "id_tienda": 1}
SALE = PRODUCT_STORE | {
    "id_miembro": 1,
    "fec_trans": "2024-12-31",
    "qty_vendida": 1,
    "precio_unitario_venta": 100,
    "descuento_aplicado": 0,
    "canal_venta": "Web",
}
SNAPSHOT = PRODUCT_STORE | {
    "fec_snapshot": "2024-12-31",
    "stock_transito": 0,
    "stock_reservado": 0,
}


@pytest.fixture
def products(spark):
    return make_df(spark, PRODUCTS, {"id_categ_n1": "Hogar", "id_proveedor": 1})


def make_sales_fact(spark, *rows):
    return sales.sales_fact(make_df(spark, SALES, *[SALE | row for row in rows]))


def make_supplier(spark, lead_time=7):
    return make_df(
        spark, SUPPLIERS, {"razon_social": "Uno", "tiempo_repo_dias": lead_time}
    )


def test_deduplicates_before_filling_null_strings(spark):
    rows = [{"id_trans": 1, "tipo_pago": label} for label in (None, None, "SIN_DATO")]
    cleaned = cleaning.clean(SALES, make_df(spark, SALES, *rows))
    assert (
        collect_sorted(cleaned, "tipo_pago", "qty_vendida") == [("SIN_DATO", None)] * 2
    )


def test_missing_gender_keeps_placeholder_hash(spark):
    members = cleaning.clean(
        MEMBERS, make_df(spark, MEMBERS, {"fec_registro": "2024-12-01"})
    )
    customers = dimensions.customer_dimension(members, day("2024-11-30"))
    assert collect_sorted(customers, "genero", "genero_hash", "antiguedad_dias") == [
        ("No informado", hashlib.sha256(b"SIN_DATO").hexdigest(), -1)
    ]


def test_missing_sensitive_column_is_skipped(spark):
    cleaned = cleaning.clean(MEMBERS, make_df(spark, MEMBERS).drop("genero"))
    assert [name for name in cleaned.columns if name.endswith("_hash")] == [
        "rango_edad_hash"
    ]


def test_tenure_reference_date_defaults_to_today(spark):
    members = make_df(spark, MEMBERS, {"fec_registro": datetime.date.today()})
    assert dimensions.customer_dimension(members).first().antiguedad_dias in (0, 1)


def test_net_value_is_floored_at_zero_and_propagates_nulls(spark):
    discounts = [
        {"qty_vendida": 2, "descuento_aplicado": amount}
        for amount in (30, 500, None, -5)
    ]
    assert collect_sorted(
        make_sales_fact(spark, *discounts), "id_trans", "vr_venta_neto", "ind_descuento"
    ) == [
        (1, 170, True),
        (2, 0, True),
        (3, None, False),
        (4, 205, False),
    ]


def test_store_with_unmapped_country_is_in_daily_kpis_but_not_dashboard(
    spark, products
):
    stores = make_df(
        spark, STORES, {"id_pais": "BR", "tipo_tienda": "Kiosco", "nom_tienda": "Rio"}
    )
    store_dim = dimensions.store_dimension(stores)
    labels = collect_sorted(store_dim, "pais", "zona_distribucion", "tipo_tienda")
    assert labels == [(None, "SUR", "Kiosco")]
    assert sales.daily_sales(make_sales_fact(spark, {}), products, stores).count() == 1
    assert (
        sales.executive_dashboard(make_sales_fact(spark, {}), products, stores).count()
        == 0
    )


def test_consumption_window_spans_fifteen_dates_and_stale_snapshots_are_excluded(
    spark, products
):
    recent_sales = make_sales_fact(
        spark,
        {"art_id": 9},
        {"fec_trans": "2024-12-17", "qty_vendida": 14},
        {"fec_trans": "2024-12-16", "qty_vendida": 99},
    )
    stock = make_df(
        spark,
        STOCK,
        SNAPSHOT,
        SNAPSHOT | {"id_tienda": 2, "fec_snapshot": "2024-12-30"},
    )
    fact = inventory.inventory_fact(stock, recent_sales, products, make_supplier(spark))
    assert collect_sorted(fact, "id_tienda", "promedio_consumo_14dias") == [(1, 1.0)]


@pytest.mark.parametrize(
    ("on_hand", "units_sold", "lead_time", "cover", "alert"),
    [
        pytest.param(0, 0, 7, 999, False, id="empty but not selling"),
        pytest.param(-4, 14, 7, 0, True, id="negative stock"),
        pytest.param(10, 14, 10, 10, True, id="slow supplier"),
        pytest.param(10, 14, 3, 10, False, id="fast supplier"),
        pytest.param(7, 14, None, 7, True, id="unknown lead time"),
        pytest.param(None, 14, 7, None, False, id="unknown stock"),
        pytest.param(17, 34, 7, 7.000000000000001, False, id="cover is a double"),
    ],
)
def test_stockout_alert(spark, products, on_hand, units_sold, lead_time, cover, alert):
    fact = inventory.inventory_fact(
        make_df(spark, STOCK, SNAPSHOT | {"stock_fisico": on_hand}),
        make_sales_fact(spark, {"qty_vendida": units_sold}),
        products,
        make_supplier(spark, lead_time),
    )
    assert collect_sorted(fact, "cobertura_dias", "alerta_quiebre") == [(cover, alert)]


def test_unmatched_return_has_null_value_and_zero_rate(spark, products):
    orphan = {
        "id_trans_origen": 404,
        "art_id": 1,
        "qty_devuelta": 2,
        "canal_devolucion": "App",
    }
    sales_df = make_sales_fact(spark, {})
    returns_df = returns.returns_fact(
        make_df(spark, RETURNS, orphan), sales_df, products, make_supplier(spark)
    )
    assert collect_sorted(returns_df, "motivo_desc", "vr_devolucion_estimado") == [
        ("No informado", None)
    ]
    pattern = returns.return_patterns(returns_df, sales_df, products).first()
    assert pattern.valor_devolucion == pattern.tasa_devolucion_unidades == 0
    assert pattern.unidades_vendidas is None


def test_rfm_ties_are_broken_by_member_id(spark):
    scores = rfm.rfm_scores(
        make_sales_fact(spark, *[{"id_miembro": member} for member in range(1, 6)])
    )
    first, *_, last = collect_sorted(
        scores, "id_miembro", "segmento_rfm", "puntaje_rfm", "segmento_cliente"
    )
    assert first == (1, "R5-F1-M1", 7, "Bajo valor")
    assert last == (5, "R1-F5-M5", 11, "Champions")


def test_week_label_uses_iso_year(spark):
    labels = [iso_week(lit(day(text))) for text in ("2024-12-31", "2021-01-03")]
    assert tuple(spark.range(1).select(*labels).first()) == ("2025-W01", "2020-W53")


def test_conversion_counts_only_visitors_but_average_ticket_uses_all_sales(
    spark, products
):
    visits = [
        {"id_miembro": member, "art_id": 1, "canal_visita": "Web"}
        for member in (1, 1, 2)
    ]
    purchases = make_sales_fact(
        spark, {}, {"id_miembro": 3, "precio_unitario_venta": 300}
    )
    rates = conversion.channel_conversion(
        make_df(spark, VISITS, *visits), purchases, products
    )
    assert collect_sorted(rates) == [("Web", "Hogar", 3, 2, 2, 400, 1, 0.5, 200.0)]
