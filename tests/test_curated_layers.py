"""Test that restatements and erasures match a full rebuild from manually updated sources."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from anaquel.definitions import inline_dependencies, get_sql_definition
from anaquel.functions.relational import create_literal_df
from anaquel.operators.restatement import compare_versions
from anaquel.plans.medallion.erasure import member_erasure
from anaquel.plans.medallion.restatement import gold_restatement_report
from anaquel.schemas import (
    CSV_LINES,
    MEMBER_CHANGES,
    MEMBERS,
    PRODUCTS,
    SALE_CHANGES,
    SALES,
    SCHEMAS,
    STORES,
    VISITS,
    id_column,
)
from anaquel.sources.lakehouse import GOLD, Lakehouse
from tests.support import query, collect_sorted, write_tables


def latest_changes(changes: list[dict], key: str) -> dict[int, dict]:
    return {
        c[key]: c
        for c in sorted(changes, key=lambda c: (c["ts_cambio"], c["id_cambio"]))
    }


def apply_changes(
    tables: dict[str, list[dict]], table: str, cdc_table: str
) -> list[dict]:
    key = id_column(table)
    latest_by_key = latest_changes(tables[cdc_table], key)
    rows = [row for row in tables[table] if row[key] not in latest_by_key]
    rows += [change for change in latest_by_key.values() if change["operacion"] != "D"]
    return [{name: row[name] for name in SCHEMAS[table].names} for row in rows]


def test_restatement_reports_every_corrected_sale(
    spark, odd_rows, odd_dir, tmp_path, root
):
    cdc_tables = {SALES: SALE_CHANGES, MEMBERS: MEMBER_CHANGES}
    corrected = {
        table: apply_changes(odd_rows, table, cdc_table)
        for table, cdc_table in cdc_tables.items()
    }
    data_dirs = odd_dir, write_tables(tmp_path / "corrected", odd_rows | corrected)
    old_stats, new_stats = (
        sorted(query(data_dir, get_sql_definition("gold_build")))
        for data_dir in data_dirs
    )

    report = gold_restatement_report(spark, odd_dir, root)
    assert collect_sorted(
        report, "table_name", "rows_old", "rows_new", "control_change"
    ) == [
        (
            name,
            old_count,
            new_count,
            None if old_total is None else new_total - old_total,
        )
        for (name, old_count, old_total), (_, new_count, new_total) in zip(
            old_stats, new_stats
        )
    ]
    per_sale_sql = inline_dependencies(
        "SELECT id_trans, list(f ORDER BY f) FROM sales_fact f GROUP BY 1"
    )
    before, after = (dict(query(data_dir, per_sale_sql)) for data_dir in data_dirs)
    unchanged = {key for key in before if before[key] == after.get(key)}
    keys_by_outcome = [
        after.keys() - before,
        before.keys() - after,
        (before.keys() & after) - unchanged,
        unchanged,
    ]
    assert list(report.filter("table_name = 'fact_ventas'").first()[3:7]) == list(
        map(len, keys_by_outcome)
    )
    restated_df = Lakehouse(spark, root).read(GOLD, "fact_ventas_restated")
    assert {key for (key,) in collect_sorted(restated_df, "id_trans")} == set().union(
        *keys_by_outcome[:3]
    )


def test_versions_are_compared_as_multisets_with_a_tolerance(spark):
    schema = "id long, label string, share double"
    old = [
        (1, None, math.nan),
        (2, "a", 1.0),
        (3, "a", 1.0),
        (4, "a", None),
        (5, "a", 0.0),
    ]
    new = [
        (1, None, math.nan),
        (2, "a", 1 + 1e-12),
        (3, "a", 1.1),
        (4, "a", 0.0),
        *[old[4]] * 2,
    ]
    diff_df = compare_versions(
        create_literal_df(spark, old, schema),
        create_literal_df(spark, new, schema),
        ["id"],
    )
    outcomes = [outcome for _, outcome in collect_sorted(diff_df, "key.id", "outcome")]
    assert outcomes == ["same", "same", "changed", "changed", "changed"]
