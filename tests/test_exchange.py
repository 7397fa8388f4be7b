"""Tests for CSV and database round trips and for quarantining invalid lines."""

import uuid
from pathlib import Path

import pytest
from anaquel.plans.exchange.deliveries import csv_product_upsert, csv_sales_ingest
from anaquel.plans.inputs import open_inputs
from anaquel.schemas import (
    CSV_LINES,
    DATE,
    BOOLEAN,
    LONG,
    MONEY,
    PRODUCTS,
    SALES,
    SOURCE_TABLES,
    STORES,
    SUPPLIERS,
)
from anaquel.sources.lakehouse import SILVER, Lakehouse
from tests.support import query, collect_sorted, write_tables


def raw_tables(spark, data_dir, tables=SOURCE_TABLES):
    inputs = open_inputs(spark, data_dir)
    return {table: inputs.raw(table) for table in tables}


def test_quarantined_sales_lines_retain_source_file_and_line_number(
    spark, odd_dir, odd_rows, root
):
    statuses = dict(
        csv_sales_ingest(spark, odd_dir, root).select("id_linea", "status").collect()
    )
    assert set(statuses.values()) == {"ok", "coerced", "no_key", "malformed"}
    quarantine_path = (
        Lakehouse(spark, root).location(SILVER, f"{SALES}_csv") + "/verdict=quarantined"
    )
    assert collect_sorted(
        spark.read.parquet(quarantine_path), "archivo", "num_linea", "linea"
    ) == sorted(
        (line["archivo"], line["num_linea"], line["linea"])
        for line_id, line in enumerate(odd_rows[CSV_LINES], start=1)
        if statuses.get(line_id) in ("no_key", "malformed")
    )


def test_empty_product_lines_are_quarantined(spark, samples, root):
    csv_product_upsert(spark, str(samples / "sf0.01"), root)
    validated_df = Lakehouse(spark, root).read(SILVER, f"{PRODUCTS}_csv")
    quarantined = [
        line
        for (line,) in collect_sorted(
            validated_df.filter("verdict = 'quarantined'"), "linea"
        )
    ]
    assert len(quarantined) == 18 and quarantined.count("") == 2


def test_upsert_of_older_price_list_does_not_overwrite_newer_prices(
    spark, tmp_path, root
):
    def upsert_price_list(file_name: str, price: int) -> list[tuple]:
        lines = [
            {
                "tabla": PRODUCTS,
                "archivo": file_name,
                "num_linea": n,
                "linea": f"{n},007,,,,,,{price},,,,",
            }
            for n in (2, 3)
        ]
        data_dir = write_tables(
            tmp_path / file_name, {PRODUCTS: [{}, {}], CSV_LINES: lines}
        )
        products = csv_product_upsert(spark, data_dir, root)
        return collect_sorted(products, "art_id", "cod_barra", "precio_lista", "action")

    expected = [
        (1, None, None, "kept"),
        (2, "007", 20, "updated"),
        (3, "007", 20, "inserted"),
    ]
    assert (
        upsert_price_list("list_2", 20) == upsert_price_list("list_1", 10) == expected
    )
