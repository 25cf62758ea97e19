"""Streaming ingest of the landing area.

Each micro-batch of upload notices is routed by file name, parsed into typed
rows for the products, customers and web_logs tables, and its rejects are
quarantined. A ledger of processed uploads makes every upload load exactly
once: notices already in the ledger (an exact repeat arriving in a later
micro-batch) are skipped, and a replayed micro-batch overwrites its own
outputs. Archived queue batches (``stream*`` files) are skipped because
they were loaded from the queue already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators import loading
from cartwheel.sources import landed
from cartwheel.streaming.runner import batch_ids, write_batch

LEDGER_COLUMNS = ["file_key", "landed_at", "target", "rows_loaded", "rows_rejected"]


def ingest_target(routed: DataFrame) -> DataFrame:
    """The routing target, with JSON bodies that are not one array of objects
    marked ``unreadable``."""
    is_json = F.coalesce(F.col("extension").endswith("json"), F.lit(False))
    bad_json = is_json & landed.json_array(F.col("body")).isNull()
    return F.when(bad_json, F.lit("unreadable")).otherwise(F.col("target"))


def ingest_batch(out: str):
    """foreachBatch handler loading one micro-batch of landed files."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ups = landed.uploads(batch)
        if any(b != batch_id for b in batch_ids(spark, f"{out}/ledger")):
            # Uploads recorded by earlier micro-batches; a replay of this one
            # ignores its own partial ledger (partition pruned on batch_id).
            ledger = spark.read.parquet(f"{out}/ledger")
            seen = ledger.where(F.col("batch_id") != batch_id).select(*landed.UPLOAD_KEY)
            ups = ups.join(seen, landed.UPLOAD_KEY, "left_anti")
        routed = landed.with_route(ups)
        routed = routed.withColumn("target", ingest_target(routed)).persist()
        try:
            for target, table in loading.TARGET_TABLES.items():
                parsed = loading.parse_landed(routed, target).persist()
                accepted, rejected = loading.split_rejects(parsed, target)
                write_batch(accepted, f"{out}/tables/{table}", batch_id)
                write_batch(rejected, f"{out}/quarantine/{table}", batch_id)
                per_upload = parsed.groupBy(*landed.UPLOAD_KEY).agg(
                    F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
                    F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"))
                # Written before the parsed rows are released.
                write_batch(per_upload, f"{out}/_counts/{table}", batch_id)
                parsed.unpersist()
            counts = None
            for table in loading.TARGET_TABLES.values():
                part = spark.read.parquet(f"{out}/_counts/{table}/batch_id={batch_id}")
                counts = part if counts is None else counts.unionByName(part)
            ledger = (routed.select(*landed.UPLOAD_KEY, "target")
                      .join(counts, landed.UPLOAD_KEY, "left")
                      .select("file_key", "landed_at", "target",
                              F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                              F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected")))
            # The ledger is written last: a batch that fails earlier is redone whole.
            write_batch(ledger, f"{out}/ledger", batch_id)
        finally:
            routed.unpersist()
    return handle
