"""Replaceable tables: one current version for every reader, whatever happens to a writer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.sources.versions import publish, read_current


def rows(table):
    return sorted(r[0] for r in table.collect())


def test_a_second_write_replaces_all_tables_for_later_readers(spark, tmp_path):
    path = str(tmp_path)
    publish({"a": spark.range(3), "b": spark.range(5)}, path)
    reader = read_current(spark, path, "a")
    publish({"a": read_current(spark, path, "a").select((F.col("id") + 10).alias("id")), "b": spark.range(0)}, path)
    assert rows(read_current(spark, path, "a")) == [10, 11, 12]
    assert rows(read_current(spark, path, "b")) == []
    assert rows(reader) == [0, 1, 2]  # who began with the first version can finish with it


def test_a_run_that_stops_halfway_changes_nothing(spark, tmp_path):
    path = str(tmp_path)
    publish({"a": spark.range(3), "b": spark.range(5)}, path)
    fails = spark.range(4).select(F.raise_error(F.lit("stopped for the test")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped for the test"):
        publish({"a": spark.range(100), "b": fails}, path)
    assert rows(read_current(spark, path, "a")) == [0, 1, 2]


def test_nothing_published_yet(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_current(spark, str(tmp_path), "a")
