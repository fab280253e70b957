"""Result sinks: guarded appends, period partitions with backups, published report sets.

Plain Parquet has no transactions, so every writer here assumes it is the only writer of
its target. A job stopped before its commit leaves no visible files. One stopped during the
commit, which moves files one by one, leaves some of them; appends therefore add only the rows
that the target lacks, so that rerunning a stopped job completes it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.session import cut_lineage


#: Columns of the notes on the periods of a report history.
_NOTE = "period string, n long, h decimal(38,0), noted_at timestamp"


class PeriodExists(RuntimeError):
    """The period is already in the history; the history is left untouched."""


class BackupFailed(RuntimeError):
    """The backup did not read back identically; nothing was written."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet dataset exists at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def fingerprint(df: DataFrame) -> tuple:
    """Order-insensitive (row count, hash sum) of a DataFrame's rows."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)"))
                  .alias("h")).first()
    return row["n"], row["h"]


def append_new_rows(new_rows: DataFrame, target_path: str, key: str,
                    partition_by: tuple[str, ...] = ()) -> int:
    """Append rows whose ``key`` is not in the target yet; returns how many were added.

    With ``partition_by`` (a column the key determines, such as the date of the row) the
    check reads only the target partitions the new rows fall into. The new rows are fixed
    (checkpointed) before the append, because the anti join reads the very folder that
    the append writes to.
    """
    spark = new_rows.sparkSession
    existing = read_if_exists(spark, target_path)
    if existing is not None and partition_by:
        for col in partition_by:
            values = [r[0] for r in new_rows.select(col).distinct().collect()]
            existing = existing.filter(F.col(col).isin(values))
    fresh = new_rows if existing is None else new_rows.join(
        existing.select(key).distinct(), key, "left_anti")
    fresh = cut_lineage(fresh)
    n = fresh.count()
    if n:
        writer = fresh.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target_path)
    return n


def backup(df: DataFrame, backup_root: str) -> str:
    """Copy a dataset to a new folder below ``backup_root`` and confirm it reads back."""
    path = f"{backup_root.rstrip('/')}/backup-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    df.write.mode("error").parquet(path)
    if fingerprint(df.sparkSession.read.parquet(path).select(*df.columns)) != fingerprint(df):
        raise BackupFailed(f"backup at {path} does not match the history")
    return path


def append_period(report: DataFrame, history_path: str, period_col: str, backup_root: str) -> dict:
    """Add one period to a partitioned report history, never rewriting an earlier period.

    ``report`` must hold exactly one value of ``period_col``. If that period is already in
    the history the call aborts without change. Otherwise the history is backed up, the
    backup is confirmed to read back identically, and the period is appended as a new
    partition. Returns what was done (period, rows, backup path).

    What is about to be written is noted below ``history_path/_periods``. A period that a
    stopped run left short of its note is completed by the next call with the same report.
    """
    spark = report.sparkSession
    periods = [r[0] for r in report.select(period_col).distinct().limit(2).collect()]
    if len(periods) != 1:
        raise ValueError(f"report must hold exactly one {period_col}, found {periods}")
    period = periods[0]
    fixed = cut_lineage(report)
    planned = fingerprint(fixed)
    missing, backup_path = fixed, None
    history = read_if_exists(spark, history_path)
    if history is not None:
        present = history.filter(F.col(period_col) == F.lit(period)).select(
            *[F.col(f.name).cast(f.dataType) for f in report.schema])
        if present.limit(1).count():
            noted = _noted(spark, history_path, period)
            if noted is None or present.count() >= noted[0]:
                raise PeriodExists(f"{period_col}={period} is already in {history_path}")
            if noted != planned:
                raise PeriodExists(f"{period_col}={period} is incomplete in {history_path}, "
                                   "and the report has changed since")
            missing = cut_lineage(fixed.exceptAll(present))
        backup_path = backup(history, backup_root)
    note = spark.createDataFrame([(str(period), *planned, dt.datetime.now(dt.timezone.utc))], _NOTE)
    note.coalesce(1).write.mode("append").parquet(f"{history_path.rstrip('/')}/_periods")
    missing.write.mode("append").partitionBy(period_col).parquet(history_path)
    return {"period": period, "rows": planned[0], "backup": backup_path}


def _noted(spark: SparkSession, history_path: str, period) -> tuple | None:
    """Fingerprint of the rows last announced for a period."""
    notes = read_if_exists(spark, f"{history_path.rstrip('/')}/_periods", _NOTE)
    if notes is None:
        return None
    row = notes.filter(F.col("period") == str(period)).orderBy(F.desc("noted_at")).first()
    return (row["n"], row["h"]) if row else None


def publish_tables(tables: dict[str, DataFrame], root: str, fmt: str = "parquet") -> DataFrame:
    """Write several named result tables below ``root`` plus a manifest of what was produced.

    Each table goes to ``root/<name>`` (Parquet, or CSV with a header); the manifest
    (``root/_manifest``) lists table, path, format and row count, and is returned.
    """
    spark = next(iter(tables.values())).sparkSession
    entries = []
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        fixed = cut_lineage(df)
        writer = fixed.write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).csv(path)
        else:
            writer.parquet(path)
        entries.append((name, path, fmt, fixed.count()))
    manifest = spark.createDataFrame(entries, "table string, path string, format string, rows bigint")
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{root.rstrip('/')}/_manifest")
    return spark.read.parquet(f"{root.rstrip('/')}/_manifest")


def overwrite_partition(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions of ``partition_col`` present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).parquet(path))
