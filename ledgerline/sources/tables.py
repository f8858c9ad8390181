"""Parquet tables laid out as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table. Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a DataFrame as a Parquet table; the default refuses to overwrite."""
    df.write.mode(mode).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True if a Parquet table can be read at ``path``; any other trouble with it is raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True
