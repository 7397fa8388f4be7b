"""Small synthetic tables for edge-case testing.

Values come from low-cardinality domains, so ties, duplicates, nulls, orphaned foreign keys, dates
on window boundaries and changes with identical timestamps are common. Fact tables are skewed
toward one member, product and store.
"""

import csv
import datetime
import io
import random

from anaquel import schemas
from anaquel.schemas import SCHEMAS, id_column

LAST_DAY = datetime.date(2024, 12, 31)
_DAYS_BACK = [
    0,
    0,
    0,
    1,
    2,
    3,
    6,
    7,
    8,
    14,
    15,
    21,
    30,
    31,
    60,
    90,
    91,
    120,
    180,
    181,
    200,
    290,
]
_DATES = [LAST_DAY - datetime.timedelta(days) for days in _DAYS_BACK]
_CHANNELS = (
    ["Web"] * 8 + ["Tienda"] * 4 + [" Web", "WEB", "", "SIN_DATO", "ALL", "Directo"]
)
_CHANNELS += ["Teléfono", "Teléfono", "tienda\t\n"]
_TEXTS = [
    "plain",
    "",
    " padded ",
    'a "quote", comma',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
]
_TEXTS += ["lone\rreturn", "#hash", '"', "ñandú 🛒", "SIN_DATO", "x" * 5_000]
_AMOUNTS = [
    "0",
    "-5",
    "0.01",
    "10",
    "10",
    "10",
    "10.01",
    "12.5",
    "20",
    "30",
    "30.01",
    "99999.99",
]
_QUANTITIES = [-2, 0, 0, 1, 2, 3, 5, 17]

_DOMAINS = {
    "id_proveedor": [1, 1, 2, 3, 4, 77],
    "id_tienda": [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 77],
    "art_id": [1, 1, 1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 8, -3, 2**62],
    "id_miembro": [1] * 20 + [2] * 5 + list(range(-2, 45)),
    "id_trans": list(range(1, 40)) + [5_000, 5_001],
    "id_trans_origen": [1] * 40 + list(range(1, 120)) + [-1],
    "id_pais": ["CO", "CO", "CO", "CO", "MX", "CL", "co", "SIN_DATO"],
    "tipo_tienda": ["Hipermercado", "Ecommerce", "supermercado", "Kiosco"],
    "id_categ_n1": ["Hogar", "Hogar", "Niñez", "SIN_DATO", ""],
    "cod_barra": ["0000000000017", "123", ""],
    "genero": ["F", "M", "f", "", "SIN_DATO"],
    "rango_edad": ["18-25", "18-25", "18-25", "SIN_DATO"],
    "canal_pref": ["Web"] * 6 + ["web"],
    "id_ciudad": [1, 1, 1, 1, 2],
    "hra_trans": ["10:00:00"] * 9
    + ["23:59:59", "24:00:00", "9:05", "", "10:00:00\n", "SIN_DATO"],
    "tipo_pago": ["Contado", "SIN_DATO"],
    "tipo_interaccion": [
        "Vista producto",
        "Carrito",
        "Vista producto",
        "Busqueda",
        "carrito",
    ],
    "motivo_cod": ["DEFECTO", "TALLA", "GARANTIA", "CLIENTE", "OTRO", "defecto"],
    "estado_devolucion": ["Aprobada", "Aprobada", "Rechazada", "aprobada"],
    "operacion": ["I", "U", "U", "D", "d"],
    "tiempo_repo_dias": [-1, 0, 3, 10, 30],
    "stock_maximo_config": [0, 10, 50],
    "ts_cambio": [
        datetime.datetime.combine(date, time)
        for date in _DATES[::3]
        for time in (datetime.time.min, datetime.time(0, 0, 0, 1), datetime.time.max)
    ],
    **dict.fromkeys(["canal_venta", "canal_visita", "canal_devolucion"], _CHANNELS),
}
_DOMAINS_BY_TYPE = {
    schemas.LONG: _QUANTITIES,
    schemas.STRING: _TEXTS,
    schemas.DOUBLE: [0.1, -2.5, 1e-7, 12345678.9, float("nan")],
    schemas.BOOLEAN: [True, True, True, False],
    schemas.DATE: _DATES,
    schemas.MONEY: _AMOUNTS,
}
_ROW_COUNTS = {
    schemas.SUPPLIERS: 6,
    schemas.STORES: 8,
    schemas.PRODUCTS: 30,
    schemas.MEMBERS: 50,
    schemas.SALES: 700,
    schemas.VISITS: 900,
    schemas.STOCK: 700,
    schemas.RETURNS: 200,
    schemas.SALE_CHANGES: 90,
    schemas.MEMBER_CHANGES: 200,
}
_NON_NULL_COLUMNS = {
    schemas.SALE_CHANGES: ("ts_cambio", "operacion", "id_trans"),
    schemas.MEMBER_CHANGES: ("ts_cambio", "operacion", "id_miembro"),
}
# Deliberately malformed CSV fields and lines.
_BAD_FIELDS = ["s/n", " 7", "+7", "1e3", "1.234", "7.", "٣", "9" * 19]
_BAD_FIELDS += ["2023-02-29", "2024-1-1", "true"]
_BAD_LINES = [
    "",
    "1,2",
    '"unclosed,1',
    'stray"quote' + "," * 10,
    '"a"b' + "," * 11,
    "," * 10,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every declared table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        table: [
            _generate_row(rng, table) | {id_column(table): n}
            for n in range(1, row_count + 1)
        ]
        for table, row_count in _ROW_COUNTS.items()
    }
    sales = tables[schemas.SALES]
    sales += [
        row | {"tipo_pago": None, "qty_vendida": 4}
        for row in rng.sample(sales[1:100], 8)
    ]
    sales += [sales[50] | {"tipo_pago": label} for label in (None, "SIN_DATO")]
    sales += [
        _generate_row(rng, schemas.SALES)
        | {"id_trans": 1_000 + n, "id_miembro": 45 + n % 30}
        for n in range(45)
    ]
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
    return tables | {schemas.CSV_LINES: _generate_csv_lines(rng)}


def _generate_row(rng: random.Random, table: str) -> dict:
    def generate_value(field):
        if field.name not in _NON_NULL_COLUMNS.get(table, ()) and rng.random() < 0.07:
            return None
        return rng.choice(_DOMAINS.get(field.name) or _DOMAINS_BY_TYPE[field.dataType])

    return {field.name: generate_value(field) for field in SCHEMAS[table]}


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def generate_line(table: str, corruption_rate: float) -> str:
        if rng.random() < corruption_rate:
            return rng.choice(_BAD_LINES)
        fields = [
            rng.choice(_BAD_FIELDS) if rng.random() < corruption_rate / 2 else value
            for value in _generate_row(rng, table).values()
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines = []
    for table in (schemas.SALES, schemas.PRODUCTS, schemas.SUPPLIERS):
        header = ",".join(SCHEMAS[table].names)
        files = {
            "clean": [header] + [generate_line(table, 0) for _ in range(25)],
            "damaged": [header] + [generate_line(table, 0.2) for _ in range(60)],
            "header_only": [header],
            "Broken_header": ['a"b'] + [generate_line(table, 0) for _ in range(5)],
        }
        lines += [
            {
                "tabla": table,
                "archivo": f"{table}/{name}.csv",
                "num_linea": line_num,
                "linea": text,
            }
            for name, file_lines in files.items()
            for line_num, text in enumerate(file_lines, start=1)
        ]
    return lines
