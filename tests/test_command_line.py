"""End-to-end CLI tests, from synthetic source tables to a passing quality gate."""

from pathlib import Path

import pytest

from anaquel.cli import main
from anaquel.operators.audits import foreign_key_audit
from anaquel.plans.catalogue import JOBS
from anaquel.schemas import MEMBERS, SALES, SCHEMAS
from anaquel.session import session_settings
from tests.support import day, collect_sorted
from tests.synthetic import generate_tables, scaled_row_counts

ROW_COUNTS = scaled_row_counts(0.01)


def test_generated_tables_match_schemas_and_have_valid_foreign_keys(spark):
    tables = generate_tables(
        spark, ROW_COUNTS, start=day("2023-02-27"), end=day("2023-03-01")
    )
    for name, df in tables.items():
        assert df.schema.simpleString() == SCHEMAS[name].simpleString()
        assert df.count() == ROW_COUNTS[name]
    assert set(
        collect_sorted(foreign_key_audit(tables), "null_rows", "orphan_rows")
    ) == {(0, 0)}
    sales = tables[SALES].toPandas()
    assert {date.day for date in sales.fec_trans} == {27, 28, 1}
    assert set(sales.qty_vendida) == set(range(1, 8))
    assert (sales.hra_trans.min(), sales.hra_trans.max()) == ("08:00:00", "22:59:00")
    assert set(collect_sorted(tables[MEMBERS], "genero")) == {("M",), ("F",), (None,)}


def test_generated_rows_depend_on_seed_but_not_partitioning(spark):
    def generate_members(seed: int, partitions: int) -> list[tuple]:
        with session_settings(
            spark, {"spark.sql.leafNodeDefaultParallelism": str(partitions)}
        ):
            return collect_sorted(generate_tables(spark, ROW_COUNTS, seed)[MEMBERS])

    assert (
        generate_members(1, partitions=1)
        == generate_members(1, partitions=7)
        != generate_members(2, partitions=7)
    )


def test_every_job_is_listed_and_documented(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert JOBS.keys() <= descriptions.keys()
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert not [name for name in descriptions if f"`{name}`" not in docs_text]


@pytest.mark.parametrize("command", [["extract-database"], ["daily-run", "jdbc:"]])
def test_database_commands_require_jdbc_url(spark, monkeypatch, root, command):
    monkeypatch.delenv("ANAQUEL_JDBC_URL", raising=False)
    with pytest.raises(SystemExit, match="ANAQUEL_JDBC_URL"):
        main([*command, root])
