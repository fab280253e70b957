"""Published reports, late corrections, revenue and status classes on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bizlens.operators import codebook as cb
from bizlens.operators import evidence as ev
from bizlens.operators import lifecycle as lc
from bizlens.operators import usage as us
from bizlens.plans import codebook as cplan
from bizlens.plans import modelling as mplan
from bizlens.sources.tables import Tables

WEEKS = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(6)]


def report_tables(spark):
    """Six weeks: one without a report, one not recorded, one in part, one with an inserted column."""
    lines, evidence = [], []
    for w, week in enumerate(WEEKS):
        for customer in range(10):
            figures = (100 + customer, 2000 + 7 * customer, 3 + customer)
            if w != 1:
                saved = dt.datetime(2024, 6, 1) if w == 0 else dt.datetime.combine(week, dt.time()) + dt.timedelta(days=7)
                lines.append((f"archive-2024-12-30/usage_report_{week}.csv", saved, customer, "sync", *figures))
            if w in (1, 2) or (w == 3 and customer > 5):
                continue
            stored = (55, *figures) if w == 4 else figures
            evidence += [(week, customer, "sync", p, v) for p, v in enumerate(stored, 1)]
    lines += [(f"current/usage_draft_{dt.date(2024, 5, 6)}.csv", dt.datetime(2024, 7, 1), 1, "sync", 1, 1, 1),
              ("current/usage_report_2024-13-99.csv", dt.datetime(2024, 7, 1), 1, "sync", 1, 1, 1)]
    return (spark.createDataFrame(lines, "file_path string, modified_at timestamp_ntz, customer_id long, product_key string, "
                                         "request_count long, billable_units long, active_users long"),
            spark.createDataFrame(evidence, "week_start date, customer_id long, product_key string, column_position long, "
                                            "metric_value long"),
            spark.createDataFrame([(1, "request_count"), (2, "billable_units"), (3, "active_users")],
                                  "column_position long, column_name string"))


def test_gaps_are_told_apart(spark):
    lines, evidence, _ = report_tables(spark)
    got = {r.week_start: r.issue for r in ev.recording_gaps(lines, evidence).collect()}
    assert got == dict(zip(WEEKS, [None, "never_produced", "never_recorded", "recorded_in_part", None, None]))
    assert ev.recording_gaps(lines.limit(0), evidence.limit(0)).count() == 0


def test_newest_report_goes_by_the_week_in_its_name(spark):
    rows = ev.newest_report(report_tables(spark)[0]).collect()
    assert len(rows) == 10 and {r.week_start for r in rows} == {WEEKS[-1]}


def test_an_inserted_column_and_changed_values_are_told_apart(spark):
    lines, evidence, columns = report_tables(spark)
    changed = (F.col("week_start") == F.lit(WEEKS[5])) & (F.col("column_position") == 2) & (F.col("customer_id") < 3)
    evidence = evidence.withColumn("metric_value", F.when(changed, 1).otherwise(F.col("metric_value")))
    got = {(r.week_start, r.column_name): r for r in ev.compare_positions(lines, evidence, columns).collect()}
    assert {(r.verdict, r.found_position - r.asserted_position) for k, r in got.items() if k[0] == WEEKS[4]} == {("MOVED", 1)}
    last = got[WEEKS[5], "billable_units"]
    assert (last.verdict, last.compared, last.agreeing) == ("DIFFERS", 10, 7)
    assert got[WEEKS[0], "active_users"].verdict == got[WEEKS[3], "active_users"].verdict == "OK"
    assert got[WEEKS[2], "active_users"].verdict == "NOT_RECORDED"


def test_late_usage_counts_from_the_report_run(spark):
    run = dt.datetime(2024, 1, 8, 8)
    events = [(1, dt.datetime(2024, 1, 7, 23, 59), run - dt.timedelta(seconds=1), 10), (2, dt.datetime(2024, 1, 1), run, 30),
              (2, dt.datetime(2024, 1, 1), run, 30), (3, dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 9), 5)]
    df = spark.createDataFrame([(*e, 7, "sync") for e in events], "event_id long, event_ts timestamp_ntz, "
                               "ingest_ts timestamp_ntz, billable_units long, customer_id long, product_key string")
    assert [tuple(r) for r in us.late_adjustments(df).collect()] == [(dt.date(2024, 1, 1), 7, "sync", 10, 1, 30, 75.0)]


def profile(spark, rates: dict[int, int]):
    return spark.createDataFrame([("A", b, 100, r) for b, r in rates.items()],
                                 "product_family string, offset_bin int, activities long, refusals long")


@pytest.mark.parametrize("rates, want", [
    ({-5: 10, -4: 20, -3: 10, -2: 20, -1: 20}, {("quiet_start", 3), ("retention_start", 2)}),
    ({-9: 10, -8: 40, -3: 10, -2: 11}, {("quiet_start", 8), ("retention_start", 2)}),
    ({-6: 5, -5: 9}, {("retention_start", 5)}), ({-6: 5, -3: 9}, set()), ({0: 5, 1: 90}, set())])
def test_breaks_before_contract_end(spark, rates, want):
    rows = lc.phase_boundaries(profile(spark, rates)).collect()
    for family in ("A", "ALL"):
        assert {(r.boundary, r.months_before_end) for r in rows if r.product_family == family} == want


def test_records_get_a_class_only_from_a_clear_mapping(spark):
    status = spark.createDataFrame([(i, t) for i, t in enumerate([1, 1, 2, 3, 4])], "status_id long, status_type_id int")
    mapping = spark.createDataFrame([(1, "X"), (2, "X"), (2, "Y"), (3, None), (9, "Z")], "status_type_id long, class_code string")
    got = [(r.class_code, r.mapping_issue) for r in cb.remap_codebook(status, mapping).orderBy("status_id").collect()]
    assert got == [("X", None), ("X", None), (None, "several"), (None, "null_class"), (None, "missing")]
    issues = {r.status_type_id: (r.mapping_issue, r.records) for r in cb.mapping_issues(status, mapping).collect()}
    assert issues == {2: ("several", 1), 3: ("null_class", 1), 4: ("missing", 1), 9: ("not_in_use", 0)}


def test_classes_that_cannot_be_told_apart(spark):
    rows = [("A", "x"), ("A", None), ("B", "x"), ("B", None), ("B", "x"), ("B", None), ("C", "y")]
    df = spark.createDataFrame(rows, "class_code string, a string")
    got = {(r.class_a, r.class_b): (r.overlap, r.same_values) for r in cb.class_overlap(df, ["a"]).collect()}
    assert got == {("A", "B"): (1.0, True), ("A", "C"): (0.0, False), ("B", "C"): (0.0, False)}


def test_remapped_records_keep_every_row(spark, sf001):
    assert cplan.remap_codebook(spark, sf001).count() == Tables(spark, sf001).account_status.count()


def test_experiment_arms_are_paired_and_repeatable(spark, sf001):
    rows = mplan.ranking_experiment(spark, sf001).toPandas()
    again = mplan.ranking_experiment(spark, sf001).toPandas()
    assert dict(zip(rows.entity_id, rows.arm)) == dict(zip(again.entity_id, again.arm))
    pairs = rows.groupby([rows.territory_id.fillna(-1), "pair_number"]).arm
    assert (pairs.nunique() == pairs.size()).all() and pairs.size().max() == 2
    calls = mplan.call_list(spark, sf001).toPandas().merge(rows, on="entity_id")
    assert len(calls) == len(rows)


def test_forecast_is_calibrated_and_monotone(spark, sf001):
    rows = mplan.conversion_forecast(spark, sf001).orderBy("score").toPandas()
    assert rows.conversion_probability.between(0, 1).all() and rows.conversion_probability.is_monotonic_increasing
    assert len(rows) == rows.entity_id.nunique() > 0
