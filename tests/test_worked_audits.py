"""Test audits, dimensions and merges against hand-calculated results."""

from anaquel.schemas import (
    CSV_LINES,
    MEMBER_CHANGES,
    MEMBERS,
    PRODUCTS,
    RETURNS,
    SALES,
    STOCK,
    STORES,
    SUPPLIERS,
    VISITS,
)
from anaquel.sources.lakehouse import GOLD, SILVER, Lakehouse
from tests.support import collect_sorted
from tests.worked_examples import (
    date_in_2024,
    make_snapshot,
    returned,
    make_sale,
    make_visit,
)


def test_sales_validation(spark, run, root):
    sales = [
        make_sale(id_miembro=None),
        make_sale(id_trans=1, id_miembro=None),
        make_sale(id_trans=2),
        make_sale(id_trans=2, price=-1, units=0),
        make_sale(id_trans=3, price=None, art_id=9, id_tienda=None),
    ]
    rejected_df = run("sales_validation", {SALES: sales, PRODUCTS: [{}], STORES: [{}]})
    assert collect_sorted(rejected_df, "id_trans", "reasons") == [
        (2, "key_conflict"),
        (2, "key_conflict,bad_quantity,negative_amount"),
        (3, "missing_value,unknown_product,unknown_store"),
    ]
    validated_df = Lakehouse(spark, root).read(SILVER, f"{SALES}_validated")
    assert collect_sorted(
        validated_df.filter("verdict = 'accepted'"), "id_trans", "tipo_pago"
    ) == [(1, None)]


def test_sales_key_conflicts(run):
    sales = [
        make_sale(id_trans=1),
        make_sale(id_trans=1),
        make_sale(id_trans=3),
        make_sale(id_trans=2),
    ]
    sales += [make_sale(id_trans=2, units=3, tipo_pago="SIN_DATO")] * 2
    assert collect_sorted(run("sales_key_conflicts", {SALES: sales})) == [
        (1, 2, 1, "", 10, 10),
        (2, 3, 2, "qty_vendida,tipo_pago", 10, 30),
    ]


def test_returns_audit(run):
    sales = [
        make_sale("06-10", units=2),
        make_sale(id_trans=2),
        make_sale(id_trans=2, price=11),
    ]
    returns = [returned(1, None), returned(1, "06-10"), returned(1, "06-09", art_id=2)]
    returns += [returned(2), returned(9), returned(None)]
    assert collect_sorted(run("returns_audit", {SALES: sales, RETURNS: returns})) == [
        (1, 1, "over_returned", 3),
        (3, 1, "other_product,before_sale", 1),
        (4, 2, "ambiguous_sale", 1),
        (5, 9, "no_sale", 1),
        (6, None, "no_sale", None),
    ]


def test_daily_volume_alerts(run):
    counts = {"01-01": 1, "01-08": 3, "01-15": 4, "01-22": 9, "01-29": 1, "01-30": 1}
    sales = [make_sale(date) for date, count in counts.items() for _ in range(count)]
    daily_rows = collect_sorted(
        run("daily_volume_alerts", {SALES: [*sales, make_sale(None)]}).drop(
            "table_name"
        )
    )
    assert len(daily_rows) == 30
    assert daily_rows[27:] == [
        (date_in_2024("01-28"), 0, None, "none"),
        (date_in_2024("01-29"), 1, 3.5, "low"),
        (date_in_2024("01-30"), 1, 0.0, "high"),
    ]


def test_excess_refunds(run):
    returns = [
        returned(1, vr_reembolso=6),
        returned(1, vr_reembolso=7),
        returned(2, vr_reembolso=10),
    ]
    returns.append(returned(2, vr_reembolso=50, estado_devolucion="Rechazada"))
    excess_df = run(
        "excess_refunds", {SALES: [make_sale(), make_sale()], RETURNS: returns}
    )
    assert collect_sorted(
        excess_df, "id_trans", "return_count", "refunds", "excess"
    ) == [(1, 2, 13, 3)]


def test_member_last_purchase_audit(run):
    recorded_dates = [
        date_in_2024("06-10"),
        date_in_2024("06-01"),
        date_in_2024("06-11"),
        None,
        date_in_2024("01-01"),
        None,
    ]
    tables = {
        MEMBERS: [{"fec_ultima_compra": date} for date in recorded_dates],
        SALES: [make_sale("06-10", id_miembro=member_id) for member_id in range(1, 5)],
    }
    assert collect_sorted(
        run("member_last_purchase_audit", tables),
        "id_miembro",
        "days_behind",
        "finding",
    ) == [
        (2, 9, "behind"),
        (3, -1, "ahead"),
        (4, None, "not_recorded"),
        (5, None, "no_sale"),
    ]


def test_member_reidentification_risk(run):
    members = [{"id_ciudad": 7, "genero": gender} for gender in [*"FFFFFMM", None]]
    assert collect_sorted(run("member_reidentification_risk", {MEMBERS: members})) == [
        (7, 8, 1, 1, 3, 3 / 8)
    ]


def test_csv_schema_discovery(run):
    files = {
        "a": ["id,on", "007,True", '-1,""', "too,many,fields"],
        "b": ["id,on", "1.5,"],
    }
    lines = [
        {"tabla": "t", "archivo": file_name, "num_linea": line_number, "linea": line}
        for file_name, file_lines in files.items()
        for line_number, line in enumerate(file_lines, start=1)
    ]
    assert collect_sorted(run("csv_schema_discovery", {CSV_LINES: lines})) == [
        ("a", 1, "t", "id", 2, 0, "bigint", True),
        ("a", 2, "t", "on", 2, 1, "boolean", False),
        ("b", 1, "t", "id", 1, 0, "double", True),
        ("b", 2, "t", "on", 1, 1, None, False),
    ]


def test_channel_label_standardisation(spark, run, root):
    tables = {
        SALES: [make_sale(), make_sale(), make_sale(canal_venta=None)],
        VISITS: [make_visit("01-01", id_visita=1, canal_visita=" WEB")] * 3,
        RETURNS: [returned(1, canal_devolucion="Teléfono")],
        MEMBERS: [{"canal_pref": "TELEFONO"}],
    }
    assert collect_sorted(run("channel_label_standardisation", tables)) == [
        (" WEB", 1, "web", "Web"),
        ("TELEFONO", 1, "telefono", "TELEFONO"),
        ("Teléfono", 1, "telefono", "TELEFONO"),
        ("Web", 2, "web", "Web"),
    ]
    silver_dfs = [
        Lakehouse(spark, root).read(SILVER, f"{table}_standardised") for table in tables
    ]
    assert [
        collect_sorted(df.select(df.colRegex("`canal_.*`"))) for df in silver_dfs
    ] == [
        [(None,), ("Web",), ("Web",)],
        [("Web",)],
        [("TELEFONO",)],
        [("TELEFONO",)],
    ]


def test_gold_build(spark, run, root):
    tables = {
        SUPPLIERS: [{}],
        STORES: [{"id_pais": "UY"}],
        PRODUCTS: [{"id_proveedor": 1, "precio_lista": 12}],
        MEMBERS: [{"fec_registro": date_in_2024("12-22")}],
        SALES: [make_sale(units=14), make_sale(None, price=5)],
        STOCK: [make_snapshot("12-31", 3)],
        RETURNS: [returned(1, units=2)],
    }
    assert collect_sorted(run("gold_build_at_year_close", tables)) == [
        ("dim_clientes", 1, None),
        ("dim_productos", 1, 12),
        ("dim_tiendas", 1, None),
        ("fact_devoluciones", 1, 20),
        ("fact_inventario", 1, 3),
        ("fact_rfm_clientes", 1, 140),
        ("fact_ventas", 2, 145),
        ("kpi_conversion_canal_categoria", 0, 0),
        ("kpi_devoluciones_patrones", 1, 20),
        ("kpi_segmentos_rfm", 1, 140),
        ("kpi_ventas_diarias", 1, 140),
        ("referencias_riesgo_quiebre_7d", 1, 3),
        ("vista_dashboard_ejecutivo", 0, 0),
    ]
    assert collect_sorted(
        Lakehouse(spark, root).read(GOLD, "dim_clientes"), "antiguedad_dias"
    ) == [(10,)]


def test_customer_dimension_upsert(run):
    def make_change(member_id: int, date: str, operation: str) -> dict:
        row = {"id_miembro": member_id, "fec_registro": date_in_2024("12-30")}
        return row | {"ts_cambio": f"2024-{date}", "operacion": operation}

    feed = [
        make_change(2, "06-02", "D"),
        make_change(2, "06-01", "U"),
        make_change(3, "06-01", "D"),
    ]
    tables = {
        MEMBERS: [{"genero": "F"}, {}],
        MEMBER_CHANGES: [*feed, make_change(3, "06-01", "I")],
    }
    merged_df = run("customer_dimension_upsert", tables)
    assert collect_sorted(
        merged_df, "id_miembro", "genero", "antiguedad_dias", "id_cambio"
    ) == [
        (1, "F", None, None),
        (3, "No informado", 2, 4),
    ]


def test_current_stock_upsert(run):
    stock = [
        make_snapshot("12-31", 5),
        make_snapshot("12-31", None),
        make_snapshot("12-01", 9),
    ]
    stock += [
        make_snapshot("12-21", 1, art_id=2, stock_reservado=4),
        make_snapshot("12-31", 1, art_id=None),
    ]
    current_stock_df = run("current_stock_upsert", {STOCK: stock})
    assert collect_sorted(
        current_stock_df, "id_snapshot", "stock_disponible", "age_days"
    ) == [(2, None, 0), (4, 0, 10)]
