"""Generate synthetic source tables of any size for tests.

Values are derived from a hash of the seed, column and row number. Output is therefore deterministic
across clusters and task retries, and foreign keys need no lookup in the parent table.
"""

import datetime
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_add,
    floor,
    format_string,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from anaquel import schemas
from anaquel.schemas import FOREIGN_KEYS, SCHEMAS, id_column

# Row counts at scale factor 1.
DEFAULT_ROW_COUNTS = {
    schemas.SUPPLIERS: 800,
    schemas.STORES: 150,
    schemas.PRODUCTS: 5_000,
    schemas.MEMBERS: 50_000,
    schemas.SALES: 1_000_000,
    schemas.VISITS: 1_800_000,
    schemas.STOCK: 750_000,
    schemas.RETURNS: 50_000,
}

# A domain maps a uniformly distributed, non-negative 63-bit integer to a column value.
Domain = Callable[[Column], Column]


def _integer(low: int, high: int) -> Domain:
    return lambda draw: draw % (high - low + 1) + low


def _two_decimals(low: float, high: float) -> Domain:
    return lambda draw: _integer(int(low * 100), int(high * 100))(draw) / 100


def _one_of(*labels: str) -> Domain:
    return lambda draw: lit(list(labels))[(draw % len(labels)).cast("int")]


def _gender(draw: Column) -> Column:
    return when(draw % 100 < 48, "M").when(draw % 100 < 95, "F")


def _opening_hours(draw: Column) -> Column:
    minute = _integer(8 * 60, 23 * 60 - 1)(draw)
    return format_string("%02d:%02d:00", floor(minute / 60), minute % 60)


# Categorical values and numeric ranges, keyed by column name.
_CHANNEL = _one_of("Tienda", "Web", "App", "Marketplace")
_DOMAINS: dict[str, Domain] = {
    "pais_origen": _one_of("Colombia", "Mexico", "Chile", "Peru", "Ecuador"),
    "tiempo_repo_dias": _integer(1, 14),
    "calificacion_calidad": _two_decimals(3, 5),
    "tipo_tienda": _one_of("Hipermercado", "Supermercado", "Conveniencia", "Ecommerce"),
    "id_ciudad": _integer(1, 29),
    "id_pais": _one_of("CO", "MX", "CL", "PE", "EC"),
    "metros_cuadrados": _integer(80, 7_999),
    "cod_barra": lambda draw: format_string("%013d", draw % 10**13),
    "id_categ_n1": _one_of(
        "Alimentos y bebidas",
        "Cuidado personal e higiene",
        "Hogar y limpieza",
        "Electronica y tecnologia",
        "Ropa y calzado basico",
        "Bebes y maternidad",
    ),
    "id_categ_n2": _integer(1, 19),
    "id_categ_n3": _integer(1, 99),
    "precio_lista": _two_decimals(3_000, 900_000),
    "peso_kg": _two_decimals(0.1, 25),
    "unid_medida": _one_of("UND", "KG", "LT", "PAQ"),
    "genero": _gender,
    "rango_edad": _one_of("18-25", "26-35", "36-45", "46-60", "60+"),
    "canal_pref": _CHANNEL,
    "hra_trans": _opening_hours,
    "qty_vendida": _integer(1, 7),
    "precio_unitario_venta": _two_decimals(3_000, 900_000),
    "descuento_aplicado": _two_decimals(0, 50_000),
    "tipo_pago": _one_of("Efectivo", "Tarjeta", "PSE", "Nequi", "Transferencia"),
    "canal_venta": _CHANNEL,
    "canal_visita": _CHANNEL,
    "tipo_interaccion": _one_of(
        "Vista producto", "Busqueda", "Entrada tienda", "Carrito"
    ),
    "stock_fisico": _integer(0, 499),
    "stock_transito": _integer(0, 199),
    "stock_reservado": _integer(0, 79),
    "stock_minimo_config": _integer(5, 59),
    "stock_maximo_config": _integer(100, 799),
    "qty_devuelta": _integer(1, 3),
    "motivo_cod": _one_of("DEFECTO", "TALLA", "GARANTIA", "CLIENTE", "OTRO"),
    "canal_devolucion": _CHANNEL,
    "estado_devolucion": _one_of("Aprobada", "Rechazada", "Pendiente"),
    "vr_reembolso": _two_decimals(3_000, 500_000),
}
_NAME_PREFIXES = {
    "razon_social": "Proveedor",
    "nom_tienda": "Tienda",
    "desc_art": "Articulo",
}
_PERCENT_ACTIVE = {
    schemas.SUPPLIERS: 95,
    schemas.STORES: 94,
    schemas.PRODUCTS: 96,
    schemas.MEMBERS: 92,
}


def scaled_row_counts(scale: float) -> dict[str, int]:
    """Return the default row counts multiplied by ``scale``, except for suppliers and stores."""
    fixed_size_tables = (schemas.SUPPLIERS, schemas.STORES)
    return {
        table: (
            row_count if table in fixed_size_tables else max(1, int(row_count * scale))
        )
        for table, row_count in DEFAULT_ROW_COUNTS.items()
    }


def generate_tables(
    spark: SparkSession,
    row_counts: Mapping[str, int] = DEFAULT_ROW_COUNTS,
    seed: int = 42,
    start: datetime.date = datetime.date(2024, 1, 1),
    end: datetime.date = datetime.date(2024, 12, 31),
) -> dict[str, DataFrame]:
    """Generate the source tables with 1-based IDs, valid foreign keys and dates in [start, end]."""

    def generate_column(table: str, column: str) -> Column:
        draw = shiftrightunsigned(xxhash64("id", lit(f"{seed}/{table}/{column}")), 1)
        if column == id_column(table):
            return col("id")
        if parent := FOREIGN_KEYS.get(table, {}).get(column):
            return _integer(1, row_counts[parent])(draw)
        if SCHEMAS[table][column].dataType == schemas.DATE:
            return date_add(
                lit(start), _integer(0, (end - start).days)(draw).cast("int")
            )
        if column in _NAME_PREFIXES:
            return concat_ws(" ", lit(_NAME_PREFIXES[column]), "id")
        if column == "activo":
            return draw % 100 < _PERCENT_ACTIVE[table]
        return _DOMAINS[column](draw)

    return {
        table: spark.range(1, row_counts[table] + 1).select(
            *[
                generate_column(table, f.name).cast(f.dataType).alias(f.name)
                for f in SCHEMAS[table]
            ]
        )
        for table in schemas.SOURCE_TABLES
    }
