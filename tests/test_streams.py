"""Counters over streams of small deliveries."""

from __future__ import annotations

from ledgerline.streaming import counters


def test_small_files_of_shipments_share_a_micro_batch(spark, tmp_path):
    rows = spark.range(0, 60, 1, 6).selectExpr(
        "id % 50 AS shipment_id", "'A' AS origin_port", "'B' AS destination_port", "CAST(id % 50 % 2 AS int) AS disruption_occurred"
    )
    source, checkpoint, result = (str(tmp_path / name) for name in ("source", "checkpoint", "result"))
    rows.write.parquet(source)
    query = counters.start_lane_rates(spark, source, rows.schema, checkpoint, result)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 0
    assert [tuple(r) for r in counters.read_result(spark, result).collect()] == [("A", "B", 50, 25, 0.5)]


def test_small_files_of_invoices_share_a_micro_batch(spark, tmp_path):
    rows = spark.range(0, 60, 1, 6).selectExpr(
        "CAST(id % 50 AS string) AS invoice_id", "'A' AS branch", "DATE'2024-01-01' AS date", "CAST(2.5 AS decimal(14,4)) AS total"
    )
    source, checkpoint, result = (str(tmp_path / name) for name in ("source", "checkpoint", "result"))
    rows.write.parquet(source)
    query = counters.start_branch_day_revenue(spark, source, rows.schema, checkpoint, result)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 0
    assert [(r.branch, r.invoices, r.revenue) for r in counters.read_result(spark, result).collect()] == [("A", 50, 125)]
