"""Structured Streaming jobs over arriving usage events.

Both jobs read a stream of ``usage_event`` rows in arrival order. Redeliveries are
identical copies of an earlier row (same ``event_id``); late events are kept. Progress and
state live in the checkpoint folder, so a restarted query neither loses nor repeats work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bizlens.functions.common import as_instant, hour_of

USAGE_COLUMNS = ("event_id", "event_ts", "ingest_ts", "customer_id", "user_id", "product_key",
                 "claimed_service_key", "call_kind", "metered_units", "billable_units",
                 "charged_amount", "setting_value")


def start_usage_ingest(events: DataFrame, target_path: str, checkpoint_path: str,
                       redelivery_window: str = "10 minutes",
                       available_now: bool = True) -> StreamingQuery:
    """Continuously append distinct events to a table partitioned by the event date.

    Duplicates are removed within ``redelivery_window`` of arrival time, so the
    de-duplication state only holds that window's keys; the watermark is on arrival
    (``ingest_ts``), not on event time, so events that arrive days late are still kept.
    The file sink with a checkpoint writes each micro-batch exactly once.
    """
    clean = (events.select(*USAGE_COLUMNS)
                   .withColumn("__arrival", as_instant("ingest_ts"))
                   .withWatermark("__arrival", redelivery_window)
                   .dropDuplicatesWithinWatermark(["event_id"])
                   .drop("__arrival")
                   .withColumn("event_date", F.to_date("event_ts")))
    writer = (clean.writeStream.format("parquet").outputMode("append")
                   .option("path", target_path).option("checkpointLocation", checkpoint_path)
                   .partitionBy("event_date"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, target_path: str) -> DataFrame:
    """The ingested table with its stored columns (the date partition dropped)."""
    return spark.read.parquet(target_path).select(*USAGE_COLUMNS)


HOURLY_KEYS = ("service_key", "hour_start")


def start_hourly_profile(events: DataFrame, target_path: str, checkpoint_path: str,
                         lateness: str = "5 days", available_now: bool = True) -> StreamingQuery:
    """Hourly totals per service that are revised as late events arrive.

    The watermark on event time bounds both the de-duplication state and the open hourly
    windows to ``lateness``. Each micro-batch writes the hours it changed, tagged with the
    batch id, into its own folder (rewritten if the batch is replayed after a failure);
    ``read_hourly_profile`` keeps the latest version of every hour.
    """
    deduped = (events.select("event_id", as_instant("event_ts").alias("__event"),
                             hour_of("event_ts").alias("hour_start"), "product_key",
                             "metered_units", "billable_units", "charged_amount")
                     .withWatermark("__event", lateness)
                     .dropDuplicatesWithinWatermark(["event_id"]))
    # The window on the watermarked column lets finished hours leave the state; the hour
    # itself is carried as the stored wall-clock value.
    hourly = (deduped.groupBy(F.window("__event", "1 hour").alias("w"), "hour_start",
                              "product_key")
                     .agg(F.count(F.lit(1)).alias("tx_count"),
                          F.coalesce(F.sum("metered_units"), F.lit(0)).cast("long")
                           .alias("metered_units"),
                          F.sum("billable_units").cast("long").alias("billable_units"),
                          F.sum("charged_amount").alias("total_charged")))
    hourly = hourly.select("hour_start",
                           F.col("product_key").alias("service_key"), "tx_count",
                           "metered_units", "billable_units", "total_charged")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
              .write.mode("overwrite").parquet(f"{target_path.rstrip('/')}/batch={batch_id}"))

    writer = (hourly.writeStream.outputMode("update").foreachBatch(write_batch)
                    .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_hourly_profile(spark: SparkSession, target_path: str) -> DataFrame:
    """Current hourly totals: the newest written version of each (service, hour)."""
    versions = spark.read.option("recursiveFileLookup", "true").parquet(target_path)
    latest = (versions.groupBy(*HOURLY_KEYS)
                      .agg(F.max_by(F.struct("tx_count", "metered_units", "billable_units",
                                             "total_charged"), "batch_id").alias("v")))
    return latest.select("hour_start", "service_key", "v.tx_count", "v.metered_units",
                         "v.billable_units", "v.total_charged")
