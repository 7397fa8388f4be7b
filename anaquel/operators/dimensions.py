"""The three dimensions of the star schema: products, stores and customers."""

import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_date,
    datediff,
    lit,
    nullif,
)

from anaquel.functions.relational import lookup_join
from anaquel.functions.scalars import map_code_to_label, recode
from anaquel.operators.cleaning import MISSING_TEXT_PLACEHOLDER

# Margin as a fraction of the list price.
LIST_MARGIN = Decimal("0.30")

# Display label for a missing gender or return reason (Spanish for "not reported").
NOT_REPORTED = "No informado"

# Country names and distribution zones by country code; unmapped codes default to the south zone.
COUNTRY_NAMES = {
    "CO": "Colombia",
    "MX": "Mexico",
    "CL": "Chile",
    "PE": "Peru",
    "EC": "Ecuador",
}
COUNTRY_ZONES = {"CO": "ANDINA", "EC": "ANDINA", "PE": "ANDINA", "MX": "NORTE"}
DEFAULT_ZONE = "SUR"

# The official store formats, which reports show in upper case.
STORE_TYPES = ("Hipermercado", "Supermercado", "Conveniencia", "Ecommerce")


def product_dimension(
    products: DataFrame, suppliers: DataFrame, margin: Decimal = LIST_MARGIN
) -> DataFrame:
    """Build the product dimension with supplier details, category levels and estimated margin.

    ``activo_x`` is the product's active flag and ``activo_y`` is the supplier's. Supplier columns
    are null if the supplier is unknown.
    """
    return lookup_join(
        products.withColumnRenamed("activo", "activo_x"),
        suppliers.withColumnRenamed("activo", "activo_y"),
        "id_proveedor",
    ).select(
        "*",
        *[
            col(f"id_categ_n{level}").alias(f"categoria_nivel_{level}")
            for level in (1, 2, 3)
        ],
        (col("precio_lista") * margin).cast("decimal(20,4)").alias("margen_estimado"),
    )


def store_dimension(stores: DataFrame) -> DataFrame:
    """Build the store dimension with standardised type, country, city and distribution zone."""
    zone = coalesce(map_code_to_label("id_pais", COUNTRY_ZONES), lit(DEFAULT_ZONE))
    return stores.withColumns(
        {
            "tipo_tienda": recode(
                "tipo_tienda",
                {store_type: store_type.upper() for store_type in STORE_TYPES},
            ),
            "pais": map_code_to_label("id_pais", COUNTRY_NAMES),
            "ciudad": concat(lit("Ciudad_"), col("id_ciudad").cast("string")),
            "zona_distribucion": zone,
        }
    )


def customer_dimension(
    members: DataFrame, as_of: datetime.date | None = None
) -> DataFrame:
    """Build the customer dimension with a gender label and tenure on ``as_of`` (default: today)."""
    reference_date = current_date() if as_of is None else lit(as_of)
    return members.withColumns(
        {
            "genero": coalesce(
                nullif("genero", lit(MISSING_TEXT_PLACEHOLDER)), lit(NOT_REPORTED)
            ),
            "antiguedad_dias": datediff(reference_date, "fec_registro"),
        }
    )


def with_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Add the top-level category ``id_categ_n1``, dropping rows with no matching product."""
    return lookup_join(
        facts, products.select("art_id", "id_categ_n1"), "art_id", "inner"
    )


def with_list_price(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Like ``with_category``, but add ``precio_lista`` as well."""
    price_lookup = products.select("art_id", "id_categ_n1", "precio_lista")
    return lookup_join(facts, price_lookup, "art_id", "inner")


def with_country(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the country code ``id_pais``, dropping rows with no matching store."""
    return lookup_join(
        facts, stores.select("id_tienda", "id_pais"), "id_tienda", "inner"
    )


def product_sourcing(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return each product's supplier id and category, with the supplier's lead time and name."""
    return lookup_join(
        products.select("art_id", "id_proveedor", "id_categ_n1"),
        suppliers.select("id_proveedor", "tiempo_repo_dias", "razon_social"),
        "id_proveedor",
    )
