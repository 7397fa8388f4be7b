"""Row factories for tests with hand-calculated results. All dates are in 2024."""

import datetime

from tests.support import day


def date_in_2024(month_and_day: str) -> datetime.date:
    return day(f"2024-{month_and_day}")


def make_sale(
    date: str | None = "12-31", price: float | None = 10, units: int = 1, **overrides
) -> dict:
    """Build a sale row. Defaults to member 1, product 1, store 1, web channel and no discount."""
    return {
        "id_miembro": 1,
        "id_tienda": 1,
        "art_id": 1,
        "fec_trans": date and date_in_2024(date),
        "qty_vendida": units,
        "precio_unitario_venta": price,
        "descuento_aplicado": 0,
        "canal_venta": "Web",
    } | overrides


def make_visit(
    date: str, interaction_type: str = "Vista producto", **overrides
) -> dict:
    """Build a visit row. Defaults to member 1, product 1 and the web channel."""
    defaults = {"id_miembro": 1, "art_id": 1, "canal_visita": "Web"}
    return (
        defaults
        | {"fec_visita": date_in_2024(date), "tipo_interaccion": interaction_type}
        | overrides
    )


def make_snapshot(date: str, on_hand: int | None, **overrides) -> dict:
    """Build a stock snapshot row. Defaults to product 1, store 1, none in transit or reserved."""
    defaults = {"art_id": 1, "id_tienda": 1, "stock_transito": 0, "stock_reservado": 0}
    return (
        defaults
        | {"fec_snapshot": date_in_2024(date), "stock_fisico": on_hand}
        | overrides
    )


def returned(
    sale_id: int | None, date: str | None = "12-31", units: int = 1, **overrides
) -> dict:
    """Build a return row. Defaults to an approved return of product 1."""
    defaults = {
        "id_trans_origen": sale_id,
        "art_id": 1,
        "estado_devolucion": "Aprobada",
    }
    return (
        defaults
        | {"fec_devolucion": date and date_in_2024(date), "qty_devuelta": units}
        | overrides
    )
