"""Tests for table readability after failed writes and for source file fingerprinting."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, current_date, raise_error, when

from anaquel.sources.filesystem import fingerprint
from anaquel.sources.lakehouse import GOLD, SILVER, Lakehouse
from anaquel.sources.parquet import write_daily_summary
from tests.support import file_mtimes, collect_sorted


def test_failed_overwrite_leaves_previous_version_readable(spark, root):
    lake = Lakehouse(spark, root)
    original_df = lake.write(GOLD, "table", spark.range(2))
    failing_df = spark.range(9).select(
        when(col("id") < 8, 7).otherwise(raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        lake.store(GOLD, "table", failing_df.toDF("id"))
    orphan_file = Path(lake.next_version(GOLD, "table")[1], "part-unfinished.parquet")
    orphan_file.touch()
    assert collect_sorted(Lakehouse(spark, root).read(GOLD, "table")) == [(0,), (1,)]

    assert collect_sorted(lake.write(GOLD, "table", spark.range(5, 6))) == [(5,)]
    assert collect_sorted(original_df) == [
        (0,),
        (1,),
    ] and orphan_file not in file_mtimes(root)


def test_empty_partitioned_tables_are_queryable_with_sql(spark, root):
    lake = Lakehouse(spark, root)
    empty_df = spark.range(0).withColumn("day", current_date())
    lake.write_screened("screened", empty_df, col("id") > 0)
    write_daily_summary(empty_df, lake.path(SILVER, "summary"), "day")
    assert lake.create_views(SILVER) == ["screened", "summary"]
    assert spark.sql(
        "SELECT id, verdict FROM screened JOIN summary USING (id)"
    ).isEmpty()


def test_fingerprint_depends_on_file_mtime_but_not_directory_mtime(spark, tmp_path):
    file = tmp_path / "day=1" / "part"
    file.parent.mkdir()
    file.write_text("a")
    initial_fingerprint = fingerprint(spark, [str(tmp_path)])
    os.utime(tmp_path, (0, 0))
    assert fingerprint(spark, [str(tmp_path)]) == initial_fingerprint
    os.utime(file, (0, 0))
    assert fingerprint(spark, [str(tmp_path)]) != initial_fingerprint
