"""Jobs that write: reruns, restarts, backups, dated outputs and failing checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bizlens.operators import verify as vf
from bizlens.plans import jobs
from bizlens.plans import modelling as mplan
from bizlens.sources.sinks import PeriodExists, append_period, path_exists
from bizlens.sources.tables import SchemaError


def test_guarded_load_is_idempotent_and_conserves_rows(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "fact")
    first = jobs.run_guarded_load(spark, sf001, target, os.path.join(scratch_dir, "orphans"))
    assert first["loaded"] + first["skipped"] == first["candidates"]
    again = jobs.run_guarded_load(spark, sf001, target)
    assert again["loaded"] == 0
    fact = spark.read.parquet(target)
    assert fact.count() == first["loaded"] == fact.select("activity_id").distinct().count()
    report = spark.read.parquet(os.path.join(scratch_dir, "orphans"))
    assert report.agg(F.sum("skipped_rows")).first()[0] == first["skipped"]


def test_guarded_load_by_hand(spark, scratch_dir):
    from bizlens.operators import load as ld
    # Accounts 1, 2, 2 and NULL; only account 1 exists in the parent.
    act = spark.createDataFrame(
        [(1, 1, dt.datetime(2024, 2, 1), "a"), (2, 2, dt.datetime(2024, 2, 1), "b"),
         (3, 2, dt.datetime(2024, 2, 2), "c"), (4, None, dt.datetime(2024, 2, 3), "d"),
         (1, 1, dt.datetime(2024, 2, 1), "a")],
        "activity_id long, entity_id long, activity_ts timestamp_ntz, notes string")
    parent = spark.createDataFrame([(1,)], "entity_id long")
    target = os.path.join(scratch_dir, "fact")
    done = ld.guarded_load(act, parent, target, "2024-01-01 00:00:00", os.path.join(scratch_dir, "r"))
    assert (done["candidates"], done["loaded"], done["skipped"]) == (4, 1, 3)
    skips = {r.account_id: r.skipped_rows for r in spark.read.parquet(os.path.join(scratch_dir, "r")).collect()}
    assert skips == {2: 2, None: 1}
    assert ld.guarded_load(act, parent, target, "2024-01-01 00:00:00")["loaded"] == 0


def test_guarded_load_checks_columns(spark, scratch_dir):
    from bizlens.operators import load as ld
    bad = spark.createDataFrame([(1, "x")], "activity_id long, entity_id string")
    with pytest.raises(SchemaError):
        ld.guarded_load(bad, bad, os.path.join(scratch_dir, "t"), "2024-01-01 00:00:00")


def test_nightly_rerun_loads_nothing(spark, sf001, scratch_dir):
    target, out = os.path.join(scratch_dir, "fact"), os.path.join(scratch_dir, "out")
    first = jobs.nightly_load_and_reconcile(spark, sf001, target_path=target, out_root=out,
                                            run_date="2024-07-01").first()
    second = jobs.nightly_load_and_reconcile(spark, sf001, target_path=target, out_root=out,
                                             run_date="2024-07-01").first()
    assert first.loaded + first.skipped == first.candidates
    assert second.loaded == 0 and second.months == first.months
    assert spark.read.parquet(target).count() == first.loaded


def test_weekly_report_history_rules(spark, sf001, scratch_dir):
    history = os.path.join(scratch_dir, "history")
    backups = os.path.join(scratch_dir, "backups")
    with pytest.raises(ValueError):
        jobs.publish_weekly_usage_report(spark, sf001, history, backups, "2024-04-16")
    first = jobs.publish_weekly_usage_report(spark, sf001, history, backups, "2024-04-08")
    assert first["backup"] is None
    before = spark.read.parquet(history).filter(F.col("week_start") == "2024-04-08").collect()
    second = jobs.publish_weekly_usage_report(spark, sf001, history, backups, "2024-04-15")
    assert second["backup"] and path_exists(spark, second["backup"])
    after = spark.read.parquet(history).filter(F.col("week_start") == "2024-04-08").collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    with pytest.raises(PeriodExists):
        jobs.publish_weekly_usage_report(spark, sf001, history, backups, "2024-04-15")
    weeks = {r[0] for r in spark.read.parquet(history).select("week_start").distinct().collect()}
    assert weeks == {dt.date(2024, 4, 8), dt.date(2024, 4, 15)}
    manifest = spark.read.parquet(f"{history}_manifest").collect()
    assert sorted(r.period for r in manifest) == ["2024-04-08", "2024-04-15"]


def test_a_half_written_period_is_completed(spark, scratch_dir):
    history, backups = os.path.join(scratch_dir, "h"), os.path.join(scratch_dir, "b")
    week = lambda p, n: spark.range(n).select("id", F.lit(p).alias("p")).repartition(4)
    append_period(week("w1", 5), history, "p", backups)
    append_period(week("w2", 40), history, "p", backups)
    # As if the run had stopped while its files were being moved into place.
    lost = sorted(f for f in os.listdir(os.path.join(history, "p=w2")) if f.endswith(".parquet"))[0]
    os.remove(os.path.join(history, "p=w2", lost))
    counts = lambda: {r.p: r["count"] for r in spark.read.parquet(history).groupBy("p").count().collect()}
    assert counts()["w2"] < 40
    with pytest.raises(PeriodExists, match="changed since"):
        append_period(week("w2", 41), history, "p", backups)
    assert append_period(week("w2", 40), history, "p", backups)["rows"] == 40
    assert counts() == {"w1": 5, "w2": 40}
    assert spark.read.parquet(history).where("p = 'w2'").select("id").distinct().count() == 40
    with pytest.raises(PeriodExists, match="already"):
        append_period(week("w2", 40), history, "p", backups)


def test_append_period_refuses_mixed_periods(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "x int, p string")
    with pytest.raises(ValueError):
        append_period(df, os.path.join(scratch_dir, "h"), "p", os.path.join(scratch_dir, "b"))


def test_failing_check_reports_error_and_others_run(spark):
    def good():
        return spark.createDataFrame([("ok_check", "x", "OK", True)], vf.FINDINGS_SCHEMA)


    def broken():
        return spark.range(1).select(F.col("no_such_column"))

    rows = vf.run_checks(spark, {"ok_check": good, "broken": broken}).collect()
    assert ("ok_check", "x", "OK", True) in [tuple(r) for r in rows]
    assert ("broken", None, "ERROR", False) in [tuple(r) for r in rows]


def test_latest_report_uses_name_date_not_mtime(spark, scratch_dir):
    root = os.path.join(scratch_dir, "reports")
    for day, value in (("2024-04-08", "old"), ("2024-04-15", "new")):
        spark.createDataFrame([(value,)], "v string").coalesce(1).write.option("header", True) \
             .csv(os.path.join(root, f"usage_report_{day}"))
    # Touch the older report so it is the most recently modified.
    older = os.path.join(root, "usage_report_2024-04-08")
    for name in os.listdir(older):
        os.utime(os.path.join(older, name), (4_000_000_000, 4_000_000_000))
    rows = vf.latest_report(spark, root).collect()
    assert [(r.v, r.report_date) for r in rows] == [("new", dt.date(2024, 4, 15))]


def test_latest_report_ignores_the_dates_of_folders_above(spark, scratch_dir):
    root = os.path.join(scratch_dir, "2030-01-01 archive")
    for name in ("usage_2024-04-08", "usage_2024-04-15", "notes"):
        spark.createDataFrame([(name, 7)], "v string, n int").write.option("header", True).csv(os.path.join(root, name))
    assert [tuple(r) for r in vf.latest_report(spark, root).collect()] == [
        ("usage_2024-04-15", 7, dt.date(2024, 4, 15))]
    with pytest.raises(FileNotFoundError):
        vf.latest_report(spark, os.path.join(root, "notes"))


def test_validation_writes_the_scores_it_reports(spark, sf001, scratch_dir):
    rows = {r.metric: r for r in mplan.out_of_time_validation(spark, sf001, root=scratch_dir).collect()}
    scores = spark.read.parquet(os.path.join(scratch_dir, "holdout_scores"))
    assert scores.count() == rows["out_of_time"].n_rows == scores.select("entity_id", "freeze_date").distinct().count()
    assert scores.agg(F.sum("y_holdout")).first()[0] == rows["out_of_time"].n_positive


def test_refresh_rerun_replaces_only_its_freeze(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "refresh")
    first = jobs.run_propensity_refresh(spark, sf001, out).count()
    again = jobs.run_propensity_refresh(spark, sf001, out).count()
    assert first == again
    calls = spark.read.parquet(os.path.join(out, "call_list"))
    assert calls.count() == first
    ranks = calls.agg(F.min("call_rank"), F.max("call_rank"), F.countDistinct("call_rank")).first()
    assert tuple(ranks) == (1, first, first)
    assert spark.read.parquet(os.path.join(out, "runs", "2023-01-01", "model", "terms")).count() > 0
    assert spark.read.parquet(os.path.join(out, "runs", "2023-01-01", "model", "validation")).count() == 3


def test_snapshot_rerun_replaces_only_its_freeze(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "features")
    jobs.write_feature_snapshot(spark, sf001, path, "2022-01-01")
    older = spark.read.parquet(path).filter(F.col("freeze_date") == "2022-01-01").count()
    first = jobs.write_feature_snapshot(spark, sf001, path, "2023-01-01").count()
    again = jobs.write_feature_snapshot(spark, sf001, path, "2023-01-01").count()
    counts = {r[0]: r[1] for r in spark.read.parquet(path).groupBy("freeze_date").count().collect()}
    assert first == again and counts == {dt.date(2022, 1, 1): older, dt.date(2023, 1, 1): first}


def test_published_reports_list_their_tables(spark, sf001, scratch_dir):
    baskets = {r.table: r.rows for r in
               jobs.publish_basket_report(spark, sf001, os.path.join(scratch_dir, "b")).collect()}
    assert set(baskets) == {"association_rules", "exact_baskets"}
    assert spark.read.parquet(os.path.join(scratch_dir, "b", "exact_baskets")).count() == \
        baskets["exact_baskets"]
    drift = jobs.publish_price_drift_report(spark, sf001, os.path.join(scratch_dir, "d"),
                                            "2024-07-01").collect()
    assert {r.table for r in drift} == {"hourly_verdicts", "unpriced_services"}
    assert os.path.isdir(os.path.join(scratch_dir, "d", "report_date=2024-07-01", "hourly_verdicts"))
    personas = {r.table: r.rows for r in
                jobs.publish_personas(spark, sf001, os.path.join(scratch_dir, "p")).collect()}
    profiles = spark.read.parquet(os.path.join(scratch_dir, "p", "profiles"))
    assert personas["profiles"] == 6 * profiles.select("feature").distinct().count()
    assert profiles.filter("feature = 'is_public'").agg(F.sum("members")).first()[0] == personas["assignments"]
