"""Published weekly reports checked against the evidence store that records their figures.

Report files are versions: the week a report stands for is in its file name. Folder names,
drafts and the time a file was last saved say nothing about it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_NAME = r"usage_report_(\d{4}-\d{2}-\d{2})\.csv$"
LINE = ("week_start", "customer_id", "product_key")


def published_lines(report_line: DataFrame) -> DataFrame:
    """Lines of real reports with the ``week_start`` in their file's name.

    If two files stand for one week, the one saved last counts.
    """
    name = F.substring_index("file_path", "/", -1)
    week = F.try_to_date(F.regexp_extract(name, f"^{REPORT_NAME}", 1), "yyyy-MM-dd")
    lines = report_line.withColumn("week_start", week).filter(F.col("week_start").isNotNull())
    newest = lines.groupBy("week_start").agg(F.max(F.struct("modified_at", "file_path")).alias("kept")).select(
        F.col("week_start").alias("__week"), F.col("kept.file_path").alias("__path"))
    return lines.join(newest, (F.col("week_start") == F.col("__week")) & (F.col("file_path") == F.col("__path"))).drop(
        "__week", "__path")


def newest_report(report_line: DataFrame) -> DataFrame:
    """Lines of the report with the latest week in its name."""
    lines = published_lines(report_line)
    newest = lines.agg(F.max("week_start").alias("__newest"))
    return lines.join(newest, F.col("week_start") == F.col("__newest")).drop("__newest")


def recording_gaps(report_line: DataFrame, evidence: DataFrame) -> DataFrame:
    """Per week from the first to the last known one: what was reported and what was recorded.

    A line (customer and service) is recorded when any of its figures is. ``issue`` is
    ``never_produced``, ``never_recorded``, ``recorded_in_part``, ``recorded_not_produced``
    or null.
    """
    produced = published_lines(report_line).select(*LINE).distinct().withColumn("produced", F.lit(1))
    recorded = evidence.select(*LINE).distinct().withColumn("recorded", F.lit(1))
    weeks = produced.join(recorded, list(LINE), "full_outer").groupBy("week_start").agg(
        F.count("produced").alias("produced_lines"), F.count("recorded").alias("recorded_lines"),
        F.count(F.when(F.col("produced").isNotNull() & F.col("recorded").isNull(), 1)).alias("missing_lines"))
    span = weeks.agg(F.min("week_start").alias("a"), F.max("week_start").alias("b")).filter("a IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("produced_lines", "recorded_lines", "missing_lines")]
    out = calendar.join(weeks, "week_start", "left").select("week_start", *counts)
    issue = (F.when((F.col("produced_lines") == 0) & (F.col("recorded_lines") == 0), "never_produced")
              .when(F.col("produced_lines") == 0, "recorded_not_produced")
              .when(F.col("recorded_lines") == 0, "never_recorded")
              .when(F.col("missing_lines") > 0, "recorded_in_part"))
    return out.withColumn("issue", issue)


def compare_positions(report_line: DataFrame, evidence: DataFrame, columns: DataFrame, agreement: float = 0.9) -> DataFrame:
    """Whether each reported figure stands at its asserted position in the evidence store.

    ``columns`` asserts a ``column_name`` for each ``column_position``. Every figure is compared
    with all positions recorded for its line, so a column that was inserted in the store shows
    as figures that moved. One row per week and column name: ``compared`` and ``agreeing`` lines
    at the asserted position, ``found_position`` where most lines agree (the asserted one on
    ties) with its ``found_agreeing``, and a verdict: ``OK``, ``MOVED`` when another position
    holds at least ``agreement`` of the lines and more than the asserted one, ``DIFFERS``,
    ``NOT_RECORDED`` or ``NOT_REPORTED``. Null figures are not compared.
    """
    # The asserted columns are few, and they name columns of the report.
    asserted = {r["column_name"]: r["column_position"] for r in columns.collect()}
    figures = published_lines(report_line).select(*LINE, F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(position).cast("long").alias("asserted_position"),
                 F.col(name).cast("decimal(38,6)").alias("reported"))
        for name, position in asserted.items()])).alias("f")).select(*LINE, "f.*")
    stored = evidence.select(*LINE, F.col("column_position").alias("position"),
                             F.col("metric_value").cast("decimal(38,6)").alias("recorded"))
    same = F.col("reported") == F.col("recorded")
    cells = figures.join(stored, list(LINE)).groupBy("week_start", "column_name", "asserted_position", "position").agg(
        F.count(same).alias("compared"), F.count(F.when(same, 1)).alias("agreeing"))
    own = F.col("position") == F.col("asserted_position")
    best = F.max(F.struct(F.col("agreeing"), own.cast("int").alias("own"), (-F.col("position")).alias("minus")))
    found = cells.groupBy("week_start", "column_name").agg(
        F.max(F.when(own, F.col("compared"))).alias("compared"), F.max(F.when(own, F.col("agreeing"))).alias("agreeing"),
        best.alias("best"), F.max("compared").alias("lines"))
    names = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.lit(p).cast("long").alias("asserted_position"))
                                for n, p in asserted.items()])).alias("c")
    weeks = figures.select("week_start").distinct().withColumn("reported", F.lit(True)).join(
        stored.select("week_start").distinct().withColumn("recorded", F.lit(True)), "week_start", "full_outer")
    rows = weeks.select("week_start", "reported", "recorded", names).select("week_start", "reported", "recorded", "c.*")
    rows = rows.join(found, ["week_start", "column_name"], "left")
    at_own = F.coalesce("agreeing", F.lit(0))
    verdict = (F.when(F.col("recorded").isNull(), "NOT_RECORDED").when(F.col("reported").isNull(), "NOT_REPORTED")
                .when((F.col("compared") > 0) & (F.col("agreeing") == F.col("compared")), "OK")
                .when((F.col("best.agreeing") > at_own) & (F.col("best.agreeing") >= agreement * F.col("lines")), "MOVED")
                .otherwise("DIFFERS"))
    both = F.col("reported") & F.col("recorded")
    return rows.select("week_start", "column_name", "asserted_position",
                       F.coalesce("compared", F.lit(0)).alias("compared"), at_own.alias("agreeing"),
                       F.when(both, -F.col("best.minus")).alias("found_position"),
                       F.when(both, F.col("best.agreeing")).alias("found_agreeing"), verdict.alias("verdict"))
