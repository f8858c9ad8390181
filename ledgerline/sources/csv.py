"""Typed CSV loading that sets aside lines that do not parse.

Files are read with an explicit schema (never inferred: phone-like or numeric-looking
text stays text). A line with the wrong number of fields, or a value that does not
convert to its column's type without loss, is not loaded or guessed: it goes to a rejects
table with its file and a reason. Bare ``NULL`` reads as NULL, quoted it is the text NULL;
a quoted empty field stays an empty string.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.sequence import prefix_sums

CORRUPT = "_corrupt_record"
QUOTED_MARK = "\x00"  # set before a quoted NULL while its line is parsed, which tells it from a bare one


@dataclass
class LoadResult:
    table: DataFrame
    rejects: DataFrame


def strict_value(text: Column, dtype: T.DataType, date_format: str) -> Column:
    """The text as ``dtype``, NULL if it does not convert or would lose digits."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return F.try_to_date(text, date_format)
    value = text.try_cast(dtype)
    if isinstance(dtype, T.DecimalType):
        exact = text.try_cast(T.DecimalType(38, min(38 - dtype.precision + dtype.scale, 18)))
        return F.when(value == exact, value)
    return value


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files, as columns line and file; a quoted field may hold line breaks.

    Large files are read in splits, by line. A record that spans lines begins and ends with a line that has an odd
    number of quotes, so counting these lines along the file tells which lines belong together, wherever the
    splits fall. Only such lines are brought together. Files without them need no counting.
    """
    source = F.col("_metadata")
    read = spark.read.option("lineSep", "\n").text(path)
    lines = read.select(F.col("value").alias("line"), source["file_path"].alias("file"), source["file_block_start"].alias("split"))
    odd = F.length(F.regexp_replace("line", '[^"]+', "")) % 2
    if not lines.filter(odd == 1).isEmpty():
        placed = lines.withColumns({"place": F.monotonically_increasing_id(), "odd": odd})
        order = [F.asc("split"), F.asc("place")]
        counted = prefix_sums(placed, ["file"], order, {"upto": F.col("odd")})
        whole = (F.col("odd") == 0) & (F.col("upto") % 2 == 0)
        parts = F.array_sort(F.collect_list(F.struct("split", "place", "line")))
        joined = counted.filter(~whole).groupBy("file", F.floor((F.col("upto") + 1) / 2)).agg(F.array_join(parts["line"], "\n").alias("line"))
        lines = counted.filter(whole).select("line", "file").unionByName(joined.select("line", "file"))
    return lines.select(F.regexp_replace("line", "\r\\z", "").alias("line"), "file")


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_value: str = "NULL",
    date_format: str = "yyyy-MM-dd",
) -> LoadResult:
    """Read CSV files with a header against ``schema``; return loaded rows and rejects.

    ``csv_records`` finds the records. ``from_csv`` splits each into text fields and flags a wrong number of
    them; every field is then converted strictly. Raises ValueError if no header names the columns.
    """
    names = schema.fieldNames()
    lines = csv_records(spark, path)
    is_header = F.replace("line", F.lit('"'), F.lit("")) == ",".join(names)
    if lines.filter(is_header).isEmpty():
        raise ValueError(f"{path} has no header line {','.join(names)}")
    quoted_null = f'(^|,)"{re.escape(null_value)}"(?=,|$)'
    marked = F.regexp_replace("line", quoted_null, f'$1"{QUOTED_MARK}{null_value}"')
    texts = ", ".join(f"`{n}` string" for n in [*names, CORRUPT])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "nullValue": null_value, "emptyValue": "", "escape": '"'}
    fields = lines.filter(~is_header & (F.col("line") != "")).withColumn("_f", F.from_csv(marked, texts, options))
    text = {n: F.replace(F.col("_f")[n], F.lit(QUOTED_MARK), F.lit("")) for n in names}
    values = F.struct(*[strict_value(text[f.name], f.dataType, date_format).alias(f.name) for f in schema.fields])
    parsed = fields.withColumn("_v", values)
    lost = F.lit(False)
    for n in names:
        lost = lost | (F.col("_f")[n].isNotNull() & F.col("_v")[n].isNull())
    reason = F.when(F.col("_f")[CORRUPT].isNotNull(), "wrong field count").when(lost, "unconvertible value")
    parsed = parsed.withColumn("reason", reason)
    return LoadResult(parsed.filter("reason IS NULL").select("_v.*"), parsed.filter("reason IS NOT NULL").select("file", "line", "reason"))


def load_tables(
    spark: SparkSession, sources: dict[str, tuple[str, T.StructType]], out_root: str, null_value: str = "NULL"
) -> DataFrame:
    """Load several CSV files into Parquet tables under ``out_root``.

    Writes ``<out_root>/<name>`` and ``<out_root>/<name>_rejects`` per table and returns
    one row per table: table_name, rows_loaded, rows_rejected, counted from the written
    tables.
    """
    counts = []
    for name, (path, schema) in sources.items():
        res = read_csv_typed(spark, path, schema, null_value=null_value)
        res.table.write.mode("errorifexists").parquet(f"{out_root}/{name}")
        res.rejects.write.mode("errorifexists").parquet(f"{out_root}/{name}_rejects")
        loaded = spark.read.parquet(f"{out_root}/{name}").count()
        rejected = spark.read.parquet(f"{out_root}/{name}_rejects").count()
        counts.append((name, loaded, rejected))
    schema = "table_name string, rows_loaded bigint, rows_rejected bigint"
    return spark.createDataFrame(counts, schema)
