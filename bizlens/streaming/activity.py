"""The guarded activity load as a Structured Streaming job over arriving CRM rows.

Each micro-batch keeps candidates dated from ``load_from``, drops re-sent copies, splits
the rows by whether their account exists in the (static) parent table, and appends only
activity ids not yet in the target. The target and the skipped-rows side table are
partitioned by activity date, and a batch reads only the partitions of its own dates, so
the check against what is already loaded stays cheap as the target grows. Because every
append is preceded by that anti join, replaying a batch after a restart adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bizlens.functions.common import as_instant, lit_ts
from bizlens.sources.sinks import path_exists

FACT_COLUMNS = ("activity_id", "account_id", "activity_ts", "payload")


def _append_unseen(batch: DataFrame, path: str) -> None:
    spark = batch.sparkSession
    fresh = batch
    if path_exists(spark, path):
        dates = [r[0] for r in batch.select("activity_date").distinct().collect()]
        seen = (spark.read.parquet(path).filter(F.col("activity_date").isin(dates))
                     .select("activity_id"))
        fresh = batch.join(seen, "activity_id", "left_anti")
    if not fresh.isEmpty():
        fresh.write.mode("append").partitionBy("activity_date").parquet(path)


def start_activity_load(activity: DataFrame, parent: DataFrame, target_path: str,
                        skipped_path: str, checkpoint_path: str, load_from: str,
                        resend_window: str = "1 day", available_now: bool = True
                        ) -> StreamingQuery:
    """Start the streaming guarded load; returns the running query."""
    parent_keys = parent.select("entity_id").filter(F.col("entity_id").isNotNull()).distinct()
    rows = (activity.filter(F.col("activity_ts") >= lit_ts(load_from))
                    .select("activity_id", "entity_id", "activity_ts", "notes",
                            as_instant("loaded_at").alias("__arrival"))
                    .withWatermark("__arrival", resend_window)
                    .dropDuplicatesWithinWatermark(["activity_id"]))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        b = batch.dropDuplicates(["activity_id"]).withColumn(
            "activity_date", F.to_date("activity_ts")).cache()
        loadable = b.join(parent_keys, "entity_id", "left_semi")
        skipped = b.join(parent_keys, "entity_id", "left_anti")
        _append_unseen(loadable.select("activity_id", F.col("entity_id").alias("account_id"),
                                       "activity_ts", F.col("notes").alias("payload"),
                                       "activity_date"), target_path)
        _append_unseen(skipped.select("activity_id", F.col("entity_id").alias("account_id"),
                                      "activity_ts", "activity_date"), skipped_path)
        b.unpersist()

    writer = (rows.writeStream.foreachBatch(load_batch)
                  .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_loaded(spark: SparkSession, target_path: str) -> DataFrame:
    return spark.read.parquet(target_path).select(*FACT_COLUMNS)


def read_skipped_report(spark: SparkSession, skipped_path: str) -> DataFrame:
    """Skipped rows per missing account over the whole stream so far."""
    return (spark.read.parquet(skipped_path).groupBy("account_id")
                 .agg(F.count(F.lit(1)).alias("skipped_rows")))
