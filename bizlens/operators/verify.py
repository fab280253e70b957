"""Read-only verification: independent checks, evidence of produced reports, report files.

A check is a function returning a findings DataFrame (check_name, subject, verdict,
verifiable). ``run_checks`` evaluates each one on its own, so a failing check reports an
ERROR row and the others still run.
"""

from __future__ import annotations

import datetime as dt
import re
from typing import Callable
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.session import cut_lineage

FINDINGS_SCHEMA = "check_name string, subject string, verdict string, verifiable boolean"


def run_checks(spark: SparkSession, checks: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """One findings table from independent checks; a check that fails yields one ERROR row."""
    parts = []
    for name, check in checks.items():
        try:
            found = cut_lineage(check().select("check_name", "subject", "verdict", "verifiable"))
            found.count()
        except Exception:  # the failure is reported as this check's finding
            found = spark.createDataFrame([(name, None, "ERROR", False)], FINDINGS_SCHEMA)
        parts.append(found)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drift_findings(drift: DataFrame) -> DataFrame:
    return drift.select(F.lit("metric_drift").alias("check_name"),
                        F.col("metric_key").alias("subject"), "verdict",
                        (F.col("verdict") != "NO BASELINE").alias("verifiable"))


def default_change_findings(changes: DataFrame, week_start: str) -> DataFrame:
    week = changes.filter(F.col("week_start") == F.lit(week_start).cast("date"))
    return week.select(F.lit("default_change").alias("check_name"),
                       F.col("product_key").alias("subject"),
                       F.when(F.col("changed"), "CHANGED").otherwise("OK").alias("verdict"),
                       F.col("changed").isNotNull().alias("verifiable"))


def unpriced_findings(unpriced: DataFrame) -> DataFrame:
    return unpriced.select(F.lit("unpriced").alias("check_name"),
                           F.col("service_key").alias("subject"),
                           F.lit("INVESTIGATE").alias("verdict"), F.lit(True).alias("verifiable"))


def evidence_gaps(expected: DataFrame, produced: DataFrame, recorded: DataFrame) -> DataFrame:
    """Per expected week: whether its report was produced and whether it was recorded.

    ``issue`` is ``never_produced``, ``produced_not_recorded``, ``recorded_not_produced``
    or NULL when both agree.
    """
    p = produced.select("week_start").distinct().withColumn("produced", F.lit(True))
    r = recorded.select("week_start").distinct().withColumn("recorded", F.lit(True))
    j = (expected.select("week_start").distinct().join(p, "week_start", "full_outer")
                 .join(r, "week_start", "full_outer"))
    pr = F.coalesce("produced", F.lit(False))
    rc = F.coalesce("recorded", F.lit(False))
    issue = (F.when(~pr & ~rc, "never_produced").when(pr & ~rc, "produced_not_recorded")
              .when(~pr & rc, "recorded_not_produced"))
    return j.select("week_start", pr.alias("produced"), rc.alias("recorded"), issue.alias("issue"))


DATE_IN_NAME = r"(\d{4}-\d{2}-\d{2})"


def latest_report(spark: SparkSession, root: str, date_pattern: str = DATE_IN_NAME,
                  fmt: str = "csv") -> DataFrame:
    """Rows of the newest report below ``root``, with its date as ``report_date``.

    A report is a file or a folder of part files; its date is the last one in its path below
    ``root``. Modification times and the names of folders above are never consulted, and
    reports without a date are ignored. Only the newest report is read.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    folder, reports = unquote(urlsplit(root).path).rstrip("/") + "/", {}
    for path in reader.text(root).inputFiles():
        dates = re.findall(date_pattern, unquote(urlsplit(path).path).partition(folder)[2])
        try:
            reports.setdefault(dt.date.fromisoformat(dates[-1]), []).append(unquote(path))
        except (IndexError, ValueError):
            continue
    if not reports:
        raise FileNotFoundError(f"no dated report below {root}")
    newest = max(reports)
    rows = (reader.option("header", True).option("inferSchema", True).csv(reports[newest])
            if fmt == "csv" else reader.parquet(*reports[newest]))
    return rows.withColumn("report_date", F.lit(newest))


def read_by_position(spark: SparkSession, path: str, mapping: dict[int, tuple[str, str]]) -> DataFrame:
    """Read a headerless CSV report, naming and typing its columns by asserted position.

    ``mapping``: position -> (name, type). Raises when the file has fewer columns than the
    mapping asserts.
    """
    raw = spark.read.option("header", False).csv(path)
    width = len(raw.columns)
    if max(mapping) >= width:
        raise ValueError(f"report has {width} columns; mapping expects {max(mapping) + 1}")
    return raw.select(*[F.col(f"_c{pos}").cast(t).alias(name) for pos, (name, t) in mapping.items()])


def cross_report_consistency(a: DataFrame, b: DataFrame, keys: list[str], value: str,
                             tol: float = 0.0) -> DataFrame:
    """Compare one quantity between two reports per key: OK, MISMATCH or missing on a side."""
    left = a.groupBy(*keys).agg(F.sum(value).alias("a_value"))
    right = b.groupBy(*keys).agg(F.sum(value).alias("b_value"))
    j = left.join(right, keys, "full_outer")
    av, bv = F.col("a_value"), F.col("b_value")
    verdict = (F.when(av.isNull(), "MISSING_IN_A").when(bv.isNull(), "MISSING_IN_B")
                .when(F.abs(av - bv) > F.lit(tol) * F.abs(av), "MISMATCH").otherwise("OK"))
    return j.select(*keys, "a_value", "b_value", verdict.alias("verdict"))
