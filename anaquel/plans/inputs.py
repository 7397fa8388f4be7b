"""Readers for raw and cleaned job inputs, backed by source Parquet files or a lakehouse."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from anaquel.operators import cleaning
from anaquel.operators.sales import sales_fact
from anaquel.schemas import (
    PRODUCTS,
    SALES,
    SCHEMAS,
    SOURCE_TABLES,
    SUPPLIERS,
    id_column,
)
from anaquel.session import write_out
from anaquel.sources.lakehouse import BRONZE, SILVER, Lakehouse
from anaquel.sources.parquet import find_tables, read_table


class Inputs(ABC):
    """Base class for reading input tables, either raw or with the Silver cleaning rules applied."""

    @abstractmethod
    def raw(self, table: str) -> DataFrame:
        """Return the raw source table."""

    def distinct(self, table: str, *required_columns: str) -> DataFrame:
        """Return the deduplicated table. Passing ``required_columns`` enables column pruning.

        In every table except sales, rows with the same id are exact duplicates, so the id and the
        required columns are enough to deduplicate them.
        """
        df = self.raw(table)
        if required_columns and table != SALES:
            df = df.select(*dict.fromkeys([id_column(table), *required_columns]))
        return cleaning.deduplicate_rows(df)

    def clean(self, table: str, *required_columns: str) -> DataFrame:
        """Return the Silver table with at least its id and ``required_columns`` (default: all)."""
        return cleaning.standardise(table, self.distinct(table, *required_columns))

    def filled(self, table: str) -> DataFrame:
        """Return the table with null strings filled.

        Duplicates may remain, so use this only where they cannot affect the result.
        """
        return cleaning.fill_missing_text(self.raw(table))

    def sales(self) -> DataFrame:
        """Return the sales fact."""
        return sales_fact(self.clean(SALES))

    def reusable_sales(self, *columns: str) -> DataFrame:
        """Return sales fact columns that can be read repeatedly without rerunning the cleaning."""
        return write_out(self.sales().select(*columns))

    def sourcing(self) -> tuple[DataFrame, DataFrame]:
        """Return products and suppliers with their supplier, category and lead time columns."""
        return (
            self.clean(PRODUCTS, "id_proveedor", "id_categ_n1"),
            self.clean(SUPPLIERS, "razon_social", "tiempo_repo_dias"),
        )


class DeliveredInputs(Inputs):
    """Inputs read from a directory of ``NAME.parquet`` tables and cleaned on read."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._paths = find_tables(spark, folder)

    def raw(self, table: str) -> DataFrame:
        if table not in self._paths:
            raise FileNotFoundError(f"{self._folder} has no {table}.parquet")
        return read_table(self._spark, self._paths[table], SCHEMAS[table])


class StoredInputs(DeliveredInputs):
    """Inputs read from a lakehouse's Bronze and Silver layers, to avoid cleaning data twice.

    Change feeds and CSV lines are read from the lakehouse root if present, otherwise from Bronze.
    """

    def __init__(self, lake: Lakehouse):
        super().__init__(lake.spark, lake.root)
        self.lake = lake

    def raw(self, table: str) -> DataFrame:
        in_root = table not in SOURCE_TABLES and table in self._paths
        return super().raw(table) if in_root else self.lake.read(BRONZE, table)

    def clean(self, table: str, *required_columns: str) -> DataFrame:
        return self.lake.read(SILVER, table)

    def filled(self, table: str) -> DataFrame:
        return self.clean(table) if table in SOURCE_TABLES else super().filled(table)

    def reusable_sales(self, *columns: str) -> DataFrame:
        return self.sales().select(*columns)


def open_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Open ``data_dir`` as a lakehouse root, falling back to a directory of source tables."""
    lake = Lakehouse(spark, data_dir)
    if lake.has_layer(BRONZE, SILVER):
        return StoredInputs(lake)
    return DeliveredInputs(spark, data_dir)
