"""Scheduled jobs that write: nightly guarded load and reconciliation, the weekly usage
report and its verification, and the full propensity refresh.

Each job takes its output folders as arguments; when a folder is not given, a fresh one
below the session's shared checkpoint folder is used, so a run never touches another
run's output by accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.common import with_totals
from bizlens.functions.ranking import global_row_number
from bizlens.operators import features as feat
from bizlens.operators import load as ld
from bizlens.operators import reconcile as rc
from bizlens.operators import usage as us
from bizlens.operators import verify as vf
from bizlens.plans import modelling as mplan
from bizlens.plans import propensity as prop
from bizlens.plans import usage as uplan
from bizlens.session import run_folder
from bizlens.sources.sinks import (append_period, overwrite_partition, path_exists,
                                   publish_tables)
from bizlens.sources.tables import SCHEMAS, Tables, require_columns

LOAD_FROM = "2024-01-01 00:00:00"
PERIOD_START = "2023-01-01"
FACT_SCHEMA = "activity_id bigint, account_id bigint, activity_ts timestamp_ntz, payload string"


def _read_target(spark: SparkSession, path: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.parquet(path).select(*ld.FACT_COLUMNS)
    return spark.createDataFrame([], FACT_SCHEMA)


# --- nightly ---------------------------------------------------------------------------

def run_guarded_load(spark: SparkSession, data_dir: str, target_path: str,
                     report_path: str | None = None, load_from: str = LOAD_FROM) -> dict:
    """Load CRM activity into the fact folder, skipping orphans and rows already loaded."""
    t = Tables(spark, data_dir)
    return ld.guarded_load(t.crm_activity, t.register_entity, target_path, load_from, report_path)


def guarded_activity_load(spark: SparkSession, data_dir: str, load_from: str = LOAD_FROM,
                          target_path: str | None = None) -> DataFrame:
    """Run the guarded load into a target (a fresh, empty one by default) and return it."""
    target = target_path or run_folder(spark, "activity_fact")
    run_guarded_load(spark, data_dir, target, f"{target}_orphans", load_from)
    return _read_target(spark, target)


def orphan_report(spark: SparkSession, data_dir: str, load_from: str = LOAD_FROM) -> DataFrame:
    """Activity rows the guarded load skips, per missing parent account."""
    t = Tables(spark, data_dir)
    candidates = ld.activity_candidates(t.crm_activity, load_from)
    return ld.orphan_report(ld.split_by_parent(candidates, t.register_entity)[1])


def nightly_load_and_reconcile(spark: SparkSession, data_dir: str, load_from: str = LOAD_FROM,
                               period_start: str = PERIOD_START, target_path: str | None = None,
                               out_root: str | None = None, run_date: str | None = None
                               ) -> DataFrame:
    """Guarded load with its skip report, then the ledger reconciliation, in one control row.

    Findings are written as dated outputs below ``out_root`` (``<report>/run_date=...``);
    the ledger is only read. A second run over the same inputs loads nothing. The date is
    ``run_date``, or else the day of the newest activity, so a restart repeats its outputs.
    """
    t = Tables(spark, data_dir)
    target = target_path or run_folder(spark, "activity_fact")
    out = (out_root or run_folder(spark, "nightly")).rstrip("/")
    day = run_date or str(t.crm_activity.agg(F.max(F.col("loaded_at").cast("date"))).first()[0] or load_from[:10])
    candidates = ld.activity_candidates(t.crm_activity, load_from)
    loadable, skipped = ld.split_by_parent(candidates, t.register_entity)
    loaded = ld.append_facts(loadable, target)
    orphans = ld.orphan_report(skipped)
    recon = rc.reconcile_periods(t.ledger_line, period_start)
    missing = rc.missing_between_layers(t.ledger_line, period_start)
    for name, df in (("orphan_report", orphans), ("revenue_reconciliation", recon),
                     ("missing_between_layers", missing)):
        # Written to its folder whole, so that a night without findings replaces earlier ones too.
        df.write.mode("overwrite").parquet(f"{out}/{name}/run_date={day}")

    def done(name):
        return spark.read.parquet(f"{out}/{name}/run_date={day}")

    o, r, m = done("orphan_report"), done("revenue_reconciliation"), done("missing_between_layers")
    row = candidates.agg(F.count(F.lit(1)).alias("candidates"))
    for part in (o.agg(F.coalesce(F.sum("skipped_rows"), F.lit(0)).cast("long").alias("skipped"),
                       F.count(F.lit(1)).alias("orphan_accounts")),
                 r.agg(F.count(F.lit(1)).alias("months"),
                       F.count(F.when(F.col("verdict") == "INVESTIGATE", 1)).alias("investigate_months"),
                       F.count(F.when(~F.col("verifiable"), 1)).alias("unverifiable_months")),
                 m.agg(F.count(F.when(F.col("issue") == "missing_in_staging", 1))
                        .alias("missing_in_staging"),
                       F.count(F.when(F.col("issue") == "missing_in_mart", 1))
                        .alias("missing_in_mart"))):
        row = with_totals(row, part)
    return row.select("candidates", F.lit(loaded).cast("long").alias("loaded"), "skipped",
                      "orphan_accounts", "months", "investigate_months", "unverifiable_months",
                      "missing_in_staging", "missing_in_mart")


# --- weekly report ---------------------------------------------------------------------

def publish_weekly_usage_report(spark: SparkSession, data_dir: str, history_path: str,
                                backup_root: str, week_start: str = uplan.REPORT_WEEK,
                                manifest_path: str | None = None) -> dict:
    """Append one week to the usage report history, with a verified backup and a manifest.

    Refuses a week that does not start on Monday and aborts without change when the week
    is already in the history (``PeriodExists``).
    """
    us.check_monday(week_start)
    usage = require_columns(Tables(spark, data_dir).usage_event, SCHEMAS["usage_event"],
                            "usage_event")
    report = us.weekly_consumption(usage, week_start)
    done = append_period(report, history_path, "week_start", backup_root)
    manifest = spark.createDataFrame(
        [("weekly_usage_report", history_path, str(done["period"]), done["rows"], done["backup"])],
        "table string, path string, period string, rows bigint, backup string")
    manifest.write.mode("append").parquet(manifest_path or f"{history_path}_manifest")
    return done


def weekly_usage_report(spark: SparkSession, data_dir: str, week_start: str = uplan.REPORT_WEEK,
                        history_path: str | None = None) -> DataFrame:
    """Publish one week of the usage report into its history and return that week's rows.

    Without a history path the week goes into a fresh history (and backup) folder.
    """
    root = None if history_path else run_folder(spark, "weekly_report")
    history = history_path or f"{root}/history"
    backups = f"{history}_backups" if history_path else f"{root}/backups"
    publish_weekly_usage_report(spark, data_dir, history, backups, week_start)
    columns = ["week_start", "customer_id", "product_key", "request_count", "billable_units",
               "billable_units_prev", "pct_change"]
    return (spark.read.parquet(history)
                 .filter(F.col("week_start") == F.lit(week_start).cast("date")).select(*columns))


def weekly_report_verification(spark: SparkSession, data_dir: str,
                               week_start: str = uplan.CHECK_WEEK,
                               out_path: str | None = None) -> DataFrame:
    """Monday read-only verification: drift, default changes and unpriced services.

    Each check runs on its own; one that fails reports ERROR and the rest still report.
    The findings are written as a dated result below ``out_path`` (a fresh folder by default).
    """
    t = Tables(spark, data_dir)
    ts = f"{week_start} 00:00:00"
    checks = {
        "metric_drift": lambda: vf.drift_findings(
            us.weekly_metric_drift(t.usage_event, uplan.LOOKBACK_START, week_start)),
        "default_change": lambda: vf.default_change_findings(us.default_changes(t.usage_event),
                                                             week_start),
        "unpriced": lambda: vf.unpriced_findings(
            us.unpriced_services(t.usage_event, t.price_list, ts, uplan.AS_OF)),
    }
    findings = vf.run_checks(spark, checks)
    path = f"{out_path or run_folder(spark, 'findings')}/week={week_start}"
    findings.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- propensity refresh ---------------------------------------------------------------

def run_propensity_refresh(spark: SparkSession, data_dir: str, out_root: str,
                           freeze: str = prop.FREEZE, eval_end: str = prop.EVAL_END,
                           family: str = prop.FAMILY) -> DataFrame:
    """Register to validated call list for one freeze date; returns the new call list.

    Writes below ``out_root``: features, conversions, labels, power check, AUCs and the
    call list, each partitioned by ``freeze_date`` (a rerun replaces only that freeze's
    partitions), and the fitted model with its term table and AUCs under ``runs/<freeze>/model``.
    """
    out = out_root.rstrip("/")
    fz = F.lit(freeze).cast("date")
    features = prop.propensity_feature_build(spark, data_dir, freeze, family)
    overwrite_partition(features, f"{out}/features", "freeze_date")
    features = spark.read.parquet(f"{out}/features").filter(F.col("freeze_date") == fz)
    conversions = prop.conversion_date_resolution(spark, data_dir, family)
    overwrite_partition(conversions.withColumn("freeze_date", fz), f"{out}/conversions",
                        "freeze_date")
    conversions = spark.read.parquet(f"{out}/conversions").filter(F.col("freeze_date") == fz)
    labels = feat.out_of_time_labels(features, conversions, freeze, eval_end)
    overwrite_partition(labels, f"{out}/labels", "freeze_date")
    labels = spark.read.parquet(f"{out}/labels").filter(F.col("freeze_date") == fz)
    power = feat.holdout_power(labels)
    overwrite_partition(power.withColumn("freeze_date", fz), f"{out}/power_check", "freeze_date")
    model, aucs = mplan.validated_model(spark, features, labels, mplan.SPECIFICATION, f"{out}/runs/{freeze}")
    aucs.write.mode("overwrite").parquet(f"{out}/runs/{freeze}/model/validation")
    scored = model.score(features)
    prospects = scored.filter(F.col(mplan.LABEL) == 0).select("entity_id", "score", "territory_id")
    ranked = global_row_number(prospects, [("score", True), ("entity_id", False)], "call_rank")
    overwrite_partition(ranked.select("entity_id", "score", "call_rank", "territory_id")
                              .withColumn("freeze_date", fz), f"{out}/call_list", "freeze_date")
    return (spark.read.parquet(f"{out}/call_list").filter(F.col("freeze_date") == fz)
                 .select("entity_id", "score", "call_rank", "territory_id"))


def propensity_refresh(spark: SparkSession, data_dir: str, freeze: str = prop.FREEZE,
                       eval_end: str = prop.EVAL_END, out_root: str | None = None) -> DataFrame:
    """Full refresh into ``out_root`` (a fresh folder by default); returns the call list."""
    return run_propensity_refresh(spark, data_dir, out_root or run_folder(spark, "refresh"),
                                  freeze, eval_end)


# --- published result tables -----------------------------------------------------------

def publish_basket_report(spark: SparkSession, data_dir: str, root: str,
                          as_of: str = "2024-06-30") -> DataFrame:
    """Association rules and exact baskets written side by side as one report."""
    from bizlens.plans import baskets as bplan
    return publish_tables({"association_rules": bplan.basket_association(spark, data_dir, as_of),
                           "exact_baskets": bplan.exact_baskets(spark, data_dir, as_of)}, root)


def write_basket_association(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the basket report (to a fresh folder by default) and return its rules."""
    root = root or run_folder(spark, "baskets")
    publish_basket_report(spark, data_dir, root)
    return spark.read.parquet(f"{root}/association_rules")


def write_recommendations(spark: SparkSession, data_dir: str, path: str | None = None,
                          freeze: str = prop.FREEZE) -> DataFrame:
    """Next-best-product recommendations written keyed by customer and freeze date.

    Returns the written recommendations of ``freeze`` (a fresh folder when no path).
    """
    from bizlens.plans import baskets as bplan
    recs = bplan.next_best_product(spark, data_dir, freeze)
    path = path or run_folder(spark, "recommendations")
    overwrite_partition(recs.withColumn("freeze_date", F.lit(freeze).cast("date")), path,
                        "freeze_date")
    return (spark.read.parquet(path).filter(F.col("freeze_date") == F.lit(freeze).cast("date"))
                 .select(*recs.columns))


def publish_price_drift_report(spark: SparkSession, data_dir: str, root: str,
                               report_date: str = uplan.AS_OF) -> DataFrame:
    """Hourly step verdicts and unpriced-service findings as one dated report."""
    return publish_tables({"hourly_verdicts": uplan.usage_price_drift_check(spark, data_dir),
                           "unpriced_services": uplan.unpriced_services(spark, data_dir)},
                          f"{root.rstrip('/')}/report_date={report_date}")


def write_price_drift(spark: SparkSession, data_dir: str, root: str | None = None,
                      report_date: str = uplan.AS_OF) -> DataFrame:
    """Publish the price drift report (to a fresh folder by default) and return its verdicts."""
    root = root or run_folder(spark, "price_drift")
    publish_price_drift_report(spark, data_dir, root, report_date)
    return spark.read.parquet(f"{root}/report_date={report_date}/hourly_verdicts")


def publish_personas(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Persona assignments and, per cluster and feature, member count and mean."""
    assigned, profiles = mplan.persona_model(spark, data_dir)
    return publish_tables({"assignments": assigned, "profiles": profiles}, root)


def write_personas(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish personas and profiles (to a fresh folder by default); returns the assignments."""
    root = root or run_folder(spark, "personas")
    publish_personas(spark, data_dir, root)
    return spark.read.parquet(f"{root}/assignments")


def persona_profiles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the personas and return their profiles: size and mean of every feature."""
    root = root or run_folder(spark, "personas")
    publish_personas(spark, data_dir, root)
    return spark.read.parquet(f"{root}/profiles")


def write_conversions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Resolved conversion dates written as a table (a fresh folder when no path)."""
    conversions = prop.conversion_date_resolution(spark, data_dir)
    path = path or run_folder(spark, "conversions")
    conversions.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*conversions.columns)


def _written_partition(spark: SparkSession, df: DataFrame, path: str, freeze: str) -> DataFrame:
    overwrite_partition(df, path, "freeze_date")
    return (spark.read.parquet(path).filter(F.col("freeze_date") == F.lit(freeze).cast("date"))
                 .select(*df.columns))


def write_feature_snapshot(spark: SparkSession, data_dir: str, path: str | None = None,
                           freeze: str = prop.FREEZE, family: str = prop.FAMILY) -> DataFrame:
    """Feature snapshot written partitioned by freeze_date; a rerun replaces only its freeze.

    Returns the written snapshot of ``freeze`` (a fresh folder when no path).
    """
    features = prop.propensity_feature_build(spark, data_dir, freeze, family)
    return _written_partition(spark, features, path or run_folder(spark, "features"), freeze)


def write_split_labels(spark: SparkSession, data_dir: str, path: str | None = None,
                       freeze: str = prop.FREEZE, eval_end: str = prop.EVAL_END) -> DataFrame:
    """Out-of-time labels written partitioned by freeze_date."""
    labels = prop.out_of_time_labels(spark, data_dir, freeze, eval_end)
    return _written_partition(spark, labels, path or run_folder(spark, "labels"), freeze)


def write_call_list(spark: SparkSession, data_dir: str, path: str | None = None,
                    freeze: str = prop.FREEZE) -> DataFrame:
    """Call list by stored scores written partitioned by freeze_date."""
    calls = mplan.call_list(spark, data_dir, freeze)
    written = _written_partition(spark, calls.withColumn("freeze_date", F.lit(freeze).cast("date")),
                                 path or run_folder(spark, "call_list"), freeze)
    return written.select(*calls.columns)


def save_propensity_model(spark: SparkSession, data_dir: str, path: str | None = None,
                          freeze: str = prop.FREEZE) -> DataFrame:
    """Fit the propensity model, save it with its term table below ``path``; returns the terms."""
    path = path or run_folder(spark, "model")
    mplan.fit_propensity_model(spark, data_dir, freeze).model.save(spark, path)
    return spark.read.parquet(f"{path.rstrip('/')}/terms")
