"""Data quality audits that report which rows are invalid and why, beyond a pass/fail check."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    when,
    zeroifnull,
)

from anaquel.functions.dates import fill_gaps
from anaquel.functions.ordering import RunningSum, with_window_measures
from anaquel.functions.relational import (
    explode_records,
    create_literal_df,
    lookup_join,
    alias_columns,
    filter_not_null,
    split_by_candidate_keys,
    union_by_name,
)
from anaquel.functions.scalars import (
    money_or_zero,
    concat_matching_names,
    safe_divide,
    total,
)
from anaquel.operators.dimensions import COUNTRY_NAMES
from anaquel.operators.returns import APPROVED
from anaquel.operators.sales import net_value, sales_with_unique_id
from anaquel.schemas import (
    DATE_COLUMNS,
    FOREIGN_KEYS,
    MEMBERS,
    MONEY_TOTAL,
    SENSITIVE_COLUMNS,
    id_column,
)

# Reconciliation outcomes in evaluation order. All but the last exclude a sale from a summary.
OUTCOMES = ("no_date", "no_product", "no_store", "unknown_country", "complete")


def validate_sales(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add rejection ``reasons`` to deduplicated raw sales; valid rows get an empty string."""
    conflicting_keys = sales.groupBy("id_trans").count().filter(col("count") > 1)
    candidate_rows, unique_rows = split_by_candidate_keys(
        sales, conflicting_keys, "id_trans"
    )
    flagged = _with_exists_flag(
        candidate_rows, conflicting_keys, "id_trans", "in_conflict"
    )
    flagged = flagged.unionByName(unique_rows.withColumn("in_conflict", lit(False)))
    flagged = _with_exists_flag(flagged, products, "art_id", "has_product")
    flagged = _with_exists_flag(flagged, stores, "id_tienda", "has_store")
    rules = {
        "key_conflict": col("in_conflict"),
        "missing_value": isnull("fec_trans")
        | isnull("qty_vendida")
        | isnull("precio_unitario_venta")
        | isnull("descuento_aplicado"),
        "bad_quantity": col("qty_vendida") <= 0,
        "negative_amount": least("precio_unitario_venta", "descuento_aplicado") < 0,
        "unknown_product": ~col("has_product"),
        "unknown_store": ~col("has_store"),
    }
    return flagged.select(*sales.columns, concat_matching_names(rules).alias("reasons"))


def sales_key_conflicts(raw_sales: DataFrame) -> DataFrame:
    """Return duplicate sale ids and the columns in which their rows differ.

    Duplicate keys are found first to limit the column comparison to their rows.
    """
    duplicate_keys = raw_sales.groupBy("id_trans").count().filter(col("count") > 1)

    def has_conflict(column: str) -> Column:
        is_partly_null = count(column).between(1, count("*") - 1)
        return is_partly_null | (F.min(column) != F.max(column))

    return (
        lookup_join(raw_sales.distinct(), duplicate_keys, "id_trans", "inner")
        .groupBy("id_trans")
        .agg(
            F.max("count").alias("deliveries"),
            count("*").alias("versions"),
            concat_matching_names(
                {name: has_conflict(name) for name in raw_sales.columns}
            ).alias("differing_columns"),
            F.min(net_value()).alias("min_net"),
            F.max(net_value()).alias("max_net"),
        )
    )


def foreign_key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the child rows with a null or orphaned value for each foreign key.

    ``tables`` holds the deduplicated source tables. Each child is scanned once and pre-aggregated
    to a count per key value, so hot or null keys cannot skew the join to the parent.
    """
    fk_columns = ["child_table", "child_column", "parent_table"]
    foreign_keys = [
        (child, column, parent)
        for child, columns in FOREIGN_KEYS.items()
        for column, parent in columns.items()
    ]
    parents = sorted({parent for _, _, parent in foreign_keys})

    def count_key_values(table: str) -> DataFrame:
        records = [
            {
                "link_no": lit(index),
                "parent_no": lit(parents.index(parent)),
                "id": col(name),
            }
            for index, (child, name, parent) in enumerate(foreign_keys)
            if child == table
        ]
        return (
            tables[table]
            .select(explode_records(records))
            .groupBy("link_no", "parent_no", "id")
            .count()
        )

    child_key_counts = union_by_name(map(count_key_values, FOREIGN_KEYS))
    parent_keys = union_by_name(
        tables[parent].select(
            *alias_columns(parent_no=lit(index), id=col(id_column(parent)))
        )
        for index, parent in enumerate(parents)
    )
    is_orphan = isnotnull("id") & isnull("found")
    fk_metrics = (
        child_key_counts.join(
            parent_keys.distinct().withColumn("found", lit(True)),
            ["parent_no", "id"],
            "left",
        )
        .groupBy("link_no")
        .agg(
            F.sum("count").alias("row_count"),
            total(when(isnull("id"), col("count"))).alias("null_rows"),
            total(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
    foreign_keys_df = create_literal_df(
        fk_metrics.sparkSession,
        [(index, *names) for index, names in enumerate(foreign_keys)],
        ", ".join(["link_no int", *[f"{name} string" for name in fk_columns]]),
    )
    return foreign_keys_df.join(fk_metrics, "link_no", "left").drop("link_no").fillna(0)


def returns_audit(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Find returns inconsistent with their sale, with ``findings`` and cumulative returned units."""
    cumulative_returns = with_window_measures(
        returns.withColumn("is_undated", isnull("fec_devolucion")),
        keys=["id_trans_origen"],
        order=["is_undated", "fec_devolucion", "id_devolucion"],
        units_so_far=RunningSum("qty_devuelta"),
    )
    original_sales = sales.groupBy(col("id_trans").alias("id_trans_origen")).agg(
        count("*").alias("versions"),
        F.max("art_id").alias("product_sold"),
        F.max("fec_trans").alias("sold_on"),
        F.max("qty_vendida").alias("units_sold"),
    )
    mismatch_rules = {
        "other_product": col("art_id") != col("product_sold"),
        "before_sale": col("fec_devolucion") < col("sold_on"),
        "over_returned": col("units_so_far") > col("units_sold"),
    }
    findings = (
        when(isnull("versions"), "no_sale")
        .when(col("versions") > 1, "ambiguous_sale")
        .otherwise(concat_matching_names(mismatch_rules))
    )
    return (
        lookup_join(cumulative_returns, original_sales, "id_trans_origen")
        .select(
            "id_devolucion",
            "id_trans_origen",
            findings.alias("findings"),
            when(isnotnull("id_trans_origen"), col("units_so_far")).alias(
                "units_so_far"
            ),
        )
        .filter(col("findings") != "")
    )


def excess_refunds(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Return sales whose total approved refunds exceed the amount paid.

    Sale ids with conflicting rows have an ambiguous amount paid and are left to ``returns_audit``.
    """
    sale_amounts = sales_with_unique_id(
        sales.select("id_trans", "id_miembro", "id_tienda", "vr_venta_neto")
    )
    refund_totals = (
        returns.filter(col("estado_devolucion") == APPROVED)
        .groupBy(col("id_trans_origen").alias("id_trans"))
        .agg(count("*").alias("return_count"), F.sum("vr_reembolso").alias("refunds"))
    )
    excess = (col("refunds") - col("vr_venta_neto")).cast(MONEY_TOTAL)
    return (
        sale_amounts.join(refund_totals, "id_trans")
        .withColumn("excess", excess)
        .filter(col("excess") > 0)
    )


def member_last_purchase_audit(members: DataFrame, sales: DataFrame) -> DataFrame:
    """Return members whose last purchase date in the loyalty system differs from their latest sale.

    Duplicate rows do not affect the result, so ``sales`` may be raw.
    """
    recorded_date = col("fec_ultima_compra")
    actual_date = col("last_sale")
    finding = (
        when(actual_date.isNull(), "no_sale")
        .when(recorded_date.isNull(), "not_recorded")
        .when(recorded_date < actual_date, "behind")
        .otherwise("ahead")
    )
    last_sales = sales.groupBy("id_miembro").agg(F.max("fec_trans").alias("last_sale"))
    return (
        members.select("id_miembro", recorded_date)
        .join(last_sales, "id_miembro", "left")
        .filter(~recorded_date.eqNullSafe(actual_date))
        .withColumns(
            {"days_behind": datediff(actual_date, recorded_date), "finding": finding}
        )
    )


def member_reidentification_risk(
    members: DataFrame, min_group_size: int = 5
) -> DataFrame:
    """Count members per city who fail k-anonymity (k = ``min_group_size``) on gender and age band.

    The Silver hashes map one-to-one to those values, so sharing only the hashes would not
    reduce the risk.
    """
    group_size = col("count")
    return (
        members.groupBy("id_ciudad", *SENSITIVE_COLUMNS[MEMBERS])
        .count()
        .groupBy("id_ciudad")
        .agg(
            F.sum(group_size).alias("members"),
            F.min(group_size).alias("smallest_group"),
            count_if(group_size == 1).alias("unique_members"),
            total(when(group_size < min_group_size, group_size)).alias(
                "exposed_members"
            ),
        )
        .withColumn("exposed_share", safe_divide("exposed_members", "members"))
    )


def sales_reconciliation(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Reconcile the sales fact table with each daily summary, broken down by exclusion reason."""
    flagged = _with_exists_flag(sales, products, "art_id", "has_product")
    sales_with_country = lookup_join(
        flagged, stores.select("id_tienda", "id_pais"), "id_tienda"
    )
    outcome = (
        when(isnull("fec_trans"), "no_date")
        .when(~col("has_product"), "no_product")
        .when(isnull("id_pais"), "no_store")
        .when(~col("id_pais").isin(*COUNTRY_NAMES), "unknown_country")
        .otherwise("complete")
    )
    totals = sales_with_country.groupBy(outcome.alias("outcome")).agg(
        count("*").alias("sale_count"), F.sum("vr_venta_neto").alias("net")
    )

    def get_net_sales(*outcomes: str) -> Column:
        return money_or_zero(when(col("outcome").isin(*outcomes), col("net")))

    all_outcomes = create_literal_df(
        sales.sparkSession, zip(OUTCOMES), "outcome string"
    )
    return all_outcomes.join(totals, "outcome", "left").select(
        "outcome",
        zeroifnull("sale_count").alias("sale_count"),
        get_net_sales(*OUTCOMES).alias("fact_net"),
        get_net_sales("complete", "unknown_country").alias("daily_kpi_net"),
        get_net_sales("complete").alias("dashboard_net"),
    )


def daily_volume_alerts(facts: Mapping[str, DataFrame], factor: int = 2) -> DataFrame:
    """Count daily rows per fact table, flagging deviations from the baseline beyond ``factor``.

    The baseline is the median count for the same weekday over the previous four weeks.
    """
    daily_counts = union_by_name(
        filter_not_null(df, DATE_COLUMNS[table])
        .groupBy(col(DATE_COLUMNS[table]).alias("calendar_date"))
        .agg(*alias_columns(table_name=lit(table), count=count("*")))
        for table, df in facts.items()
    )
    date_window = Window.partitionBy("table_name").orderBy("calendar_date")
    row_count = col("row_count")
    baseline = col("baseline")
    lagged_counts = [
        lag(row_count, 7 * weeks).over(date_window) for weeks in (1, 2, 3, 4)
    ]
    middle_two_sum = (
        sum(lagged_counts) - least(*lagged_counts) - greatest(*lagged_counts)
    )
    alert = when(row_count * factor < baseline, "low").when(
        row_count > baseline * factor, "high"
    )
    return (
        fill_gaps(
            daily_counts, ["table_name"], "calendar_date", through=col("calendar_date")
        )
        .select("table_name", "calendar_date", zeroifnull("count").alias("row_count"))
        .withColumn("baseline", middle_two_sum / 2)
        .withColumn("alert", alert.otherwise("none"))
    )


def _with_exists_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Flag rows whose ``key`` exists in ``lookup_df``, which must be unique on that key."""
    joined = lookup_join(df, lookup_df.select(key, lit(True).alias(flag_column)), key)
    return joined.withColumn(flag_column, isnotnull(flag_column))
