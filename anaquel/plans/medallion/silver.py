"""Silver layer: deduplicated source tables with null strings filled."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from anaquel.functions.relational import create_literal_df, alias_columns
from anaquel.operators import cleaning, labels
from anaquel.operators.profiling import null_cells
from anaquel.plans.inputs import open_inputs
from anaquel.schemas import CHANNEL_COLUMNS, MEMBERS, SOURCE_TABLES, string_columns
from anaquel.session import run_in_parallel
from anaquel.sources.lakehouse import SILVER, Lakehouse


def clean_table(lake: Lakehouse, table: str, raw_df: DataFrame) -> DataFrame:
    """Clean one raw table and write it to Silver."""
    return lake.write(SILVER, table, cleaning.clean(table, raw_df))


def silver_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean all eight raw tables into Silver; report row counts and filled and remaining nulls."""
    inputs = open_inputs(spark, data_dir)
    lake = Lakehouse(spark, root)

    def build_table(table: str) -> tuple:
        raw_df = inputs.raw(table)
        observation = Observation()
        string_cols = string_columns(raw_df.schema)
        other_cols = [name for name in raw_df.columns if name not in string_cols]
        metric_exprs = alias_columns(
            rows=count("*"), filled=null_cells(string_cols), left=null_cells(other_cols)
        )
        deduplicated_df = cleaning.deduplicate_rows(raw_df).observe(
            observation, *metric_exprs
        )
        silver_df = lake.write(
            SILVER, table, cleaning.standardise(table, deduplicated_df)
        )
        metrics = [observation.get[name] for name in ("rows", "filled", "left")]
        return table, raw_df.count(), *metrics, len(silver_df.columns)

    return create_literal_df(
        spark,
        run_in_parallel(spark, build_table, SOURCE_TABLES).values(),
        "table_name string, rows_in bigint, rows_out bigint, cells_filled bigint,"
        " nulls_left bigint, column_count int",
    )


def silver_members(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean loyalty members, the only table with PII, and add hashes of its sensitive columns."""
    return clean_table(
        Lakehouse(spark, root), MEMBERS, open_inputs(spark, data_dir).raw(MEMBERS)
    )


def channel_label_standardisation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Map each channel label variant to its canonical label, and return the mapping.

    Writes the mapping to Silver as ``channel_labels``, and each of the four tables with a channel
    column as ``<table>_standardised``. Null channels stay null.
    """
    inputs = open_inputs(spark, data_dir)
    lake = Lakehouse(spark, root)
    label_dfs = [
        inputs.distinct(table, name).select(name)
        for table, name in CHANNEL_COLUMNS.items()
    ]
    mapping = lake.write(SILVER, "channel_labels", labels.label_mapping(label_dfs))

    def standardise_labels(table: str) -> None:
        df = labels.apply_label_mapping(
            inputs.distinct(table), CHANNEL_COLUMNS[table], mapping
        )
        lake.write(SILVER, f"{table}_standardised", df)

    run_in_parallel(spark, standardise_labels, CHANNEL_COLUMNS)
    return mapping
