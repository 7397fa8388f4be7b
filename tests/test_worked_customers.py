"""Test customer and marketing reports against hand-calculated results."""

from anaquel.schemas import MEMBER_CHANGES, MEMBERS, PRODUCTS, RETURNS, SALES, VISITS
from tests.support import collect_sorted
from tests.worked_examples import date_in_2024, returned, make_sale, make_visit


def test_rfm_segment_summary(run):
    # Member n has n purchases; members with higher IDs purchased more recently.
    sales = [make_sale(f"12-2{n}", id_miembro=n) for n in range(1, 7) for _ in range(n)]
    assert collect_sorted(run("rfm_segment_summary", {SALES: sales})) == [
        ("2024-W52", "Alto valor", 1, 1, 5, 50),
        ("2024-W52", "Bajo valor", 2, 4.5, 1.5, 30),
        ("2024-W52", "Champions", 1, 0, 6, 60),
        ("2024-W52", "En riesgo", 1, 3, 3, 30),
        ("2024-W52", "Potencial", 1, 2, 4, 40),
    ]


def test_rfm_weekly_history(run):
    history_df = run(
        "rfm_weekly_history",
        {SALES: [make_sale("12-27"), make_sale("12-31", 50, id_miembro=2)]},
    )
    assert collect_sorted(history_df) == [
        (date_in_2024("12-29"), 1, "2024-W52", 2, 1, 10, 5, 1, 1, "Bajo valor"),
        (date_in_2024("12-31"), 1, "2025-W01", 4, 1, 10, 1, 1, 1, "Bajo valor"),
        (date_in_2024("12-31"), 2, "2025-W01", 0, 1, 50, 5, 5, 5, "Champions"),
    ]


def test_rfm_segment_migration(run):
    sales = [
        make_sale("10-01"),
        make_sale("10-02", 20, id_miembro=2),
        make_sale("12-31", 30, id_miembro=3),
    ]
    assert collect_sorted(run("rfm_segment_migration", {SALES: sales})) == [
        ("Bajo valor", "Inactivo", 1, 10, 0, 1),
        ("Champions", "Bajo valor", 1, 20, 20, 1),
        ("Inactivo", "Champions", 1, 0, 30, 1),
    ]


def test_cohort_retention(run):
    sales = [
        make_sale("01-31"),
        make_sale("01-01", id_miembro=2),
        make_sale("03-01", 5),
        make_sale("03-02", 5),
    ]
    assert collect_sorted(
        run("cohort_retention", {SALES: [*sales, make_sale("09-01", id_miembro=None)]})
    ) == [
        (date_in_2024("01-01"), 0, 2, 2, 1, 20, 20),
        (date_in_2024("01-01"), 1, 2, 0, 0, 0, 20),
        (date_in_2024("01-01"), 2, 2, 1, 0.5, 10, 30),
    ]


def test_lapsed_members(run):
    last_sale_dates = {1: "10-01", 2: "10-02", 3: "07-04", 4: "07-03", None: "12-31"}
    sales = [
        make_sale(date, id_miembro=member_id)
        for member_id, date in last_sale_dates.items()
    ]
    tables = {
        SALES: [*sales, make_sale("07-04"), make_sale("07-03")],
        VISITS: [make_visit("10-01"), make_visit("11-01")],
    }
    assert collect_sorted(run("lapsed_members", tables)) == [
        (1, date_in_2024("10-01"), 91, 2, 20, 1, date_in_2024("11-01")),
        (3, date_in_2024("07-04"), 180, 1, 10, 0, None),
    ]


def test_customer_360(run):
    sales = [
        make_sale("01-01"),
        make_sale("01-03", id_trans=1),
        make_sale("01-10", canal_venta="App"),
    ]
    tables = {
        MEMBERS: [{}, {}],
        SALES: [*sales, make_sale(None, canal_venta="App")],
        VISITS: [make_visit("02-01")],
        RETURNS: [returned(1, vr_reembolso=4), returned(9, vr_reembolso=5)],
    }
    assert collect_sorted(run("customer_360", tables)) == [
        (
            1,
            4,
            40,
            date_in_2024("01-01"),
            date_in_2024("01-10"),
            3,
            7,
            "App",
            1,
            date_in_2024("02-01"),
            1,
            4,
        ),
        (2, 0, 0, None, None, 0, None, None, 0, None, 0, 0),
    ]


def test_sales_by_member_profile_at_sale(run):
    changes = [
        {
            "id_miembro": 1,
            "ts_cambio": "2024-06-02",
            "operacion": "U",
            "rango_edad": "26-35",
        },
        {"id_miembro": 1, "ts_cambio": "2024-06-03T23:59:59", "operacion": "D"},
    ]
    sales = [make_sale(f"06-0{n}") for n in range(1, 5)] + [
        make_sale("06-01", id_miembro=9)
    ]
    tables = {MEMBERS: [{"rango_edad": "18-25"}], MEMBER_CHANGES: changes, SALES: sales}
    assert collect_sorted(run("sales_by_member_profile_at_sale", tables)) == [
        (date_in_2024("06-01"), "18-25", "SIN_DATO", 2, 1, 20),
        (date_in_2024("06-01"), "26-35", "SIN_DATO", 1, 1, 10),
    ]


def test_visit_funnel(run):
    visits = [make_visit("06-05", id_miembro=member_id) for member_id in (1, 2, 3)]
    cart_dates = {1: "06-05", 2: "06-08", 3: "06-04", 4: "06-05"}
    visits += [
        make_visit(date, "Carrito", id_miembro=member_id)
        for member_id, date in cart_dates.items()
    ]
    sales = [make_sale("06-07", id_miembro=member_id) for member_id in cart_dates]
    funnel_df = run("visit_funnel", {VISITS: visits, SALES: sales, PRODUCTS: [{}]})
    assert collect_sorted(funnel_df) == [("SIN_DATO", 3, 2, 1, 1 / 3, 2)]


def test_conversion_within_7_days(run):
    visits = [
        make_visit("06-03"),
        make_visit("06-04"),
        make_visit("06-09"),
        make_visit("06-09", id_miembro=2),
    ]
    sales = [make_sale("06-11"), make_sale("06-09", id_miembro=2, canal_venta="App")]
    conversion_df = run(
        "conversion_within_7_days", {VISITS: visits, SALES: sales, PRODUCTS: [{}]}
    )
    assert collect_sorted(conversion_df) == [
        (date_in_2024("06-03"), "Web", "SIN_DATO", 4, 2, 2, 1, 0.5)
    ]


def test_last_touch_attribution(run):
    visits = [
        make_visit("06-01"),
        make_visit("06-01", canal_visita="App"),
        make_visit("06-16", art_id=2),
    ]
    sales = [
        make_sale("06-01"),
        make_sale("06-15"),
        make_sale("06-16", 7),
        make_sale("05-31", 7),
    ]
    assert collect_sorted(
        run("last_touch_attribution", {VISITS: visits, SALES: sales})
    ) == [
        (False, "Directo", "Web", 2, 14, None),
        (True, "App", "Web", 2, 20, 7),
    ]
