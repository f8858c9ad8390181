"""Replaceable tables: every write is a new version, and a committed pointer names the current one.

A folder holds one or more tables that are replaced together. ``publish`` writes them to a folder of their own
below it and only then adds one row to the table ``pointers``. Readers follow the newest pointer, so
they see all tables of one version or all of the next, never a half-written one. A run
that stops before the pointer is written changes nothing for them and can simply be repeated.

Old versions stay, so that readers who began with one can finish. Nothing here deletes files: give the
``versions`` folder an expiry rule longer than the longest read, but keep the current version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import table_exists

POINTER = "version long, folder string"


def newest_pointer(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Number and folder of the current version; None if nothing was published yet."""
    if not table_exists(spark, f"{path}/pointers"):
        return None
    newest = spark.read.parquet(f"{path}/pointers").agg(F.max(F.struct("version", "folder")).alias("newest")).first()["newest"]
    return tuple(newest) if newest else None


def publish(tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Replace the tables under ``path`` by ``tables`` for every later reader, and return them as written.

    The new tables may be computed from the current ones. If two jobs publish to one path at the same
    time, both are kept whole and one of them becomes current.
    """
    spark = next(iter(tables.values())).sparkSession
    current = newest_pointer(spark, path)
    folder = f"versions/{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{path}/{folder}/{name}")
    pointer = spark.createDataFrame([(current[0] + 1 if current else 1, folder)], POINTER)
    pointer.coalesce(1).write.mode("append").parquet(f"{path}/pointers")
    return {name: spark.read.schema(table.schema).parquet(f"{path}/{folder}/{name}") for name, table in tables.items()}


def read_current(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The current version of one table. The result keeps to that version, whatever is published later."""
    current = newest_pointer(spark, path)
    if current is None:
        raise FileNotFoundError(f"no table has been published under {path}")
    return spark.read.parquet(f"{path}/{current[1]}/{name}")
