"""Names and declared schemas of the retail chain's source tables.

Table and column names are Spanish because the operational systems and the dashboards use them.
The first column of every table is its id.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
STRING = StringType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Use decimals for money so that distributed sums do not depend on summation order.
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

SUPPLIERS = "mstr_proveedores"
STORES = "mstr_tiendas"
PRODUCTS = "mstr_articulos"
MEMBERS = "crm_miembros"
SALES = "trans_ventas"
VISITS = "mkt_visitas_canal"
STOCK = "inv_stock_diario"
RETURNS = "post_devoluciones"
SALE_CHANGES = "trans_ventas_cambios"
MEMBER_CHANGES = "crm_miembros_cambios"
CSV_LINES = "landing_csv"

SOURCE_TABLES = (SUPPLIERS, STORES, PRODUCTS, MEMBERS, SALES, VISITS, STOCK, RETURNS)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _change_feed_schema(schema: StructType) -> StructType:
    envelope = _table(id_cambio=LONG, ts_cambio=TIMESTAMP_NTZ, operacion=STRING)
    return StructType(envelope.fields + schema.fields)


SCHEMAS = {
    SUPPLIERS: _table(
        id_proveedor=LONG,
        razon_social=STRING,
        pais_origen=STRING,
        tiempo_repo_dias=LONG,
        calificacion_calidad=DOUBLE,
        activo=BOOLEAN,
    ),
    STORES: _table(
        id_tienda=LONG,
        nom_tienda=STRING,
        tipo_tienda=STRING,
        id_ciudad=LONG,
        id_pais=STRING,
        metros_cuadrados=LONG,
        activo=BOOLEAN,
        fec_apertura=DATE,
    ),
    PRODUCTS: _table(
        art_id=LONG,
        cod_barra=STRING,
        desc_art=STRING,
        id_categ_n1=STRING,
        id_categ_n2=LONG,
        id_categ_n3=LONG,
        id_proveedor=LONG,
        precio_lista=MONEY,
        peso_kg=DOUBLE,
        unid_medida=STRING,
        activo=BOOLEAN,
        fec_alta=DATE,
    ),
    MEMBERS: _table(
        id_miembro=LONG,
        fec_registro=DATE,
        id_ciudad=LONG,
        genero=STRING,
        rango_edad=STRING,
        canal_pref=STRING,
        activo=BOOLEAN,
        fec_ultima_compra=DATE,
    ),
    SALES: _table(
        id_trans=LONG,
        id_miembro=LONG,
        id_tienda=LONG,
        art_id=LONG,
        fec_trans=DATE,
        hra_trans=STRING,
        qty_vendida=LONG,
        precio_unitario_venta=MONEY,
        descuento_aplicado=MONEY,
        tipo_pago=STRING,
        canal_venta=STRING,
    ),
    VISITS: _table(
        id_visita=LONG,
        id_miembro=LONG,
        id_tienda=LONG,
        art_id=LONG,
        fec_visita=DATE,
        canal_visita=STRING,
        tipo_interaccion=STRING,
    ),
    STOCK: _table(
        id_snapshot=LONG,
        art_id=LONG,
        id_tienda=LONG,
        fec_snapshot=DATE,
        stock_fisico=LONG,
        stock_transito=LONG,
        stock_reservado=LONG,
        stock_minimo_config=LONG,
        stock_maximo_config=LONG,
    ),
    RETURNS: _table(
        id_devolucion=LONG,
        id_trans_origen=LONG,
        art_id=LONG,
        id_tienda=LONG,
        fec_devolucion=DATE,
        qty_devuelta=LONG,
        motivo_cod=STRING,
        canal_devolucion=STRING,
        estado_devolucion=STRING,
        vr_reembolso=MONEY,
    ),
    CSV_LINES: _table(
        id_linea=LONG, tabla=STRING, archivo=STRING, num_linea=LONG, linea=STRING
    ),
}
SCHEMAS[SALE_CHANGES] = _change_feed_schema(SCHEMAS[SALES])
SCHEMAS[MEMBER_CHANGES] = _change_feed_schema(SCHEMAS[MEMBERS])

# Event date column of each fact table.
DATE_COLUMNS = {
    SALES: "fec_trans",
    VISITS: "fec_visita",
    STOCK: "fec_snapshot",
    RETURNS: "fec_devolucion",
}

# Channel column of each table that has one.
CHANNEL_COLUMNS = {
    SALES: "canal_venta",
    VISITS: "canal_visita",
    RETURNS: "canal_devolucion",
    MEMBERS: "canal_pref",
}

# Child table -> foreign key column -> referenced parent table.
FOREIGN_KEYS = {
    PRODUCTS: {"id_proveedor": SUPPLIERS},
    SALES: {"art_id": PRODUCTS, "id_tienda": STORES, "id_miembro": MEMBERS},
    VISITS: {"art_id": PRODUCTS, "id_tienda": STORES, "id_miembro": MEMBERS},
    STOCK: {"art_id": PRODUCTS, "id_tienda": STORES},
    RETURNS: {"art_id": PRODUCTS, "id_tienda": STORES, "id_trans_origen": SALES},
}

# PII columns, by table, for which Silver adds a hash.
SENSITIVE_COLUMNS = {MEMBERS: ("genero", "rango_edad")}


def id_column(table: str) -> str:
    """Return the name of a table's id column."""
    return SCHEMAS[table].names[0]


def string_columns(schema: StructType) -> list[str]:
    """Return the names of a schema's string columns."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]
