"""Guarded loads: move rows into a fact table only when their parent exists, never twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.functions.common import lit_ts
from bizlens.sources.sinks import append_new_rows
from bizlens.sources.tables import require_columns

ACTIVITY_SOURCE = {"activity_id": T.LongType(), "entity_id": T.LongType(),
                   "activity_ts": T.TimestampNTZType(), "notes": T.StringType()}
ACTIVITY_PARENT = {"entity_id": T.LongType()}


def activity_candidates(activity: DataFrame, load_from: str) -> DataFrame:
    """Activity rows from ``load_from`` on, one per ``activity_id`` (copies removed)."""
    require_columns(activity, ACTIVITY_SOURCE, "activity source")
    return (activity.filter(F.col("activity_ts") >= lit_ts(load_from))
                    .select("activity_id", "entity_id", "activity_ts", "notes")
                    .dropDuplicates(["activity_id"]))


def split_by_parent(candidates: DataFrame, parent: DataFrame, fk: str = "entity_id",
                    parent_key: str = "entity_id") -> tuple[DataFrame, DataFrame]:
    """(loadable, skipped): candidates whose parent exists, and the rest (NULL keys skip)."""
    require_columns(parent, {parent_key: T.LongType()}, "parent")
    keys = parent.select(F.col(parent_key).alias(fk)).filter(F.col(fk).isNotNull()).distinct()
    return (candidates.join(keys, fk, "left_semi"), candidates.join(keys, fk, "left_anti"))


FACT_COLUMNS = ("activity_id", "account_id", "activity_ts", "payload")
FACT_PARTITION = "activity_date"


def as_fact_rows(loadable: DataFrame) -> DataFrame:
    """Target layout: activity_id, account_id, activity_ts, payload, partitioned by the
    activity date (the layout the streaming load writes too)."""
    return loadable.select("activity_id", F.col("entity_id").alias("account_id"), "activity_ts",
                           F.col("notes").alias("payload"),
                           F.to_date("activity_ts").alias(FACT_PARTITION))


def append_facts(loadable: DataFrame, target_path: str) -> int:
    """Append loadable rows whose activity id is not in the target yet."""
    return append_new_rows(as_fact_rows(loadable), target_path, "activity_id", (FACT_PARTITION,))


def orphan_report(skipped: DataFrame, fk: str = "entity_id") -> DataFrame:
    """Skipped rows per missing parent key, a NULL key being one row."""
    return (skipped.groupBy(F.col(fk).alias("account_id"))
                   .agg(F.count(F.lit(1)).alias("skipped_rows")))


def guarded_load(activity: DataFrame, parent: DataFrame, target_path: str, load_from: str,
                 report_path: str | None = None) -> dict:
    """Append loadable activity rows to the target, skipping ids already there.

    Writes the orphan report of this run to ``report_path`` (replacing the previous one
    at that path) when given. Returns counts: candidates, loaded (rows added by this run),
    skipped. A rerun over the same inputs adds nothing; a run stopped midway leaves no
    partial append, so restarting it gives the same target as one clean run.
    """
    candidates = activity_candidates(activity, load_from)
    loadable, skipped = split_by_parent(candidates, parent)
    loaded = append_facts(loadable, target_path)
    report = orphan_report(skipped)
    if report_path:
        report.write.mode("overwrite").parquet(report_path)
    counts = candidates.agg(F.count(F.lit(1)).alias("c")).first()["c"]
    skipped_n = skipped.count()
    return {"candidates": counts, "loaded": loaded, "skipped": skipped_n}
