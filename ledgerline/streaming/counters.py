"""Counters kept current over a stream of Parquet deliveries.

Both jobs read a folder as a file stream, drop repeated deliveries of a record with
streaming deduplication on its id (no watermark: records with old dates count no
matter how late they arrive, so the id state is kept for good), aggregate, and write
the complete, small result table on every micro-batch with ``foreachBatch``. Progress
and state live in the checkpoint folder, so a stopped job resumes exactly where it
was; a micro-batch that is repeated after a failure writes the same complete result again,
so the result table never double counts.

Each micro-batch replaces the result as a whole, see ``sources.versions``: readers call ``read_result`` and
find the table as the latest finished micro-batch left it, also while the next one is being written.

A micro-batch takes files up to a number of bytes, so that many small files don't make many micro-batches.

The id state grows with the number of distinct records. RocksDB keeps it on local disk of the executors instead of
the heap, and each micro-batch saves only the files that changed. A session that names another state store keeps it,
and so does a job that already has a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources.versions import publish, read_current


RESULT = "result"
BYTES_PER_BATCH = 512 * 1024 * 1024
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _replace_result(path: str):
    def write(batch: DataFrame, epoch: int) -> None:
        publish({RESULT: batch}, path)

    return write


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """The current result of one of the jobs below."""
    return read_current(spark, path, RESULT)


def _source(spark: SparkSession, folder: str, schema: T.StructType, bytes_per_batch: int) -> DataFrame:
    """Parquet files arriving anywhere below ``folder`` (each delivery may be its own sub-folder)."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def lane_rates(shipments: DataFrame) -> DataFrame:
    """Per lane: distinct shipments, disrupted ones, and their rate over non-NULL flags."""
    unique = shipments.dropDuplicates(["shipment_id"])
    g = unique.groupBy("origin_port", "destination_port").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("disruption_occurred") == 1).alias("disrupted"),
        F.count("disruption_occurred").alias("_flagged"),
    )
    return g.select(
        "origin_port",
        "destination_port",
        "shipments",
        "disrupted",
        F.try_divide(F.col("disrupted").cast("double"), F.col("_flagged").cast("double")).alias("disruption_rate"),
    )


def branch_day_revenue(invoices: DataFrame) -> DataFrame:
    """Per (branch, date): distinct invoices and the revenue of one row per invoice."""
    unique = invoices.dropDuplicates(["invoice_id"])
    return unique.groupBy("branch", "date").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("revenue")
    )


def _start(counts: DataFrame, checkpoint: str, result: str, available_now: bool) -> StreamingQuery:
    w = counts.writeStream.outputMode("complete")
    w = w.foreachBatch(_replace_result(result)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    conf = counts.sparkSession.conf
    if conf.get(STATE_STORE, None) is not None:
        return w.start()
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return w.start()  # the query keeps the settings it starts with
    finally:
        conf.unset(STATE_STORE)


def start_lane_rates(
    spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, result: str,
    bytes_per_batch: int = BYTES_PER_BATCH, available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) the per-lane counters; with ``available_now`` it stops when caught up."""
    return _start(lane_rates(_source(spark, source, schema, bytes_per_batch)), checkpoint, result, available_now)


def start_branch_day_revenue(
    spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, result: str,
    bytes_per_batch: int = BYTES_PER_BATCH, available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) revenue per branch and day; with ``available_now`` it stops when caught up."""
    return _start(branch_day_revenue(_source(spark, source, schema, bytes_per_batch)), checkpoint, result, available_now)
