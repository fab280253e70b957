"""Metered usage: unit prices, price steps, unpriced services, consumption reports.

All jobs start from one row per ``event_id`` (redelivered events are identical copies).
Time buckets are computed on the event's own timestamp, never the arrival time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.common import (bounded_broadcast, days_between, exact_pct, hour_of,
                                      lit_date, lit_ts, monday_of, month_of, round_half_away, safe_div,
                                      with_totals)
from bizlens.functions.sequences import gap_sessions, with_previous
from bizlens.sources.tables import LOOKUP_ROW_BOUNDS


def distinct_events(usage: DataFrame) -> DataFrame:
    """One row per ``event_id``."""
    return usage.dropDuplicates(["event_id"])


def priced_transactions(usage: DataFrame, window_start: str) -> DataFrame:
    """Transactions with an implied unit price: positive units and a known charge.

    ``price = charged_amount / metered_units`` as a double; ``service_key`` is the trusted
    metered service (``product_key``).
    """
    tx = distinct_events(usage.filter((F.col("event_ts") >= lit_ts(window_start))
                                      & (F.col("metered_units") > 0)
                                      & F.col("charged_amount").isNotNull()))
    return tx.select("event_id", "event_ts", F.col("product_key").alias("service_key"),
                     "metered_units", "charged_amount",
                     (F.col("charged_amount").cast("double")
                      / F.col("metered_units").cast("double")).alias("price"))


def hourly_price_profile(tx: DataFrame) -> DataFrame:
    """Per service and hour: price range and mean, volume, charge, ratio to previous hour.

    The ratio window runs over hourly rows (one per service and hour), so its partitions
    are bounded by the time span, not by the number of transactions.
    """
    hourly = (tx.groupBy("service_key", hour_of("event_ts").alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("tx_count"), F.min("price").alias("min_price"),
                     F.max("price").alias("max_price"), F.avg("price").alias("mean_price"),
                     F.avg(F.col("metered_units").cast("double")).alias("units_per_tx"),
                     F.sum("charged_amount").alias("total_charged")))
    w = Window.partitionBy("service_key").orderBy("hour_start")
    return hourly.withColumn("price_ratio", safe_div("mean_price", F.lag("mean_price").over(w))
                             ).select("hour_start", "service_key", "tx_count", "min_price",
                                      "max_price", "mean_price", "units_per_tx",
                                      "total_charged", "price_ratio")


def detect_steps(tx: DataFrame, min_tx: int = 5, tol: float = 0.10) -> DataFrame:
    """Hourly price and volume with step verdicts against the previous kept hour.

    Hours under ``min_tx`` transactions are dropped before the comparison. Verdicts use
    the unrounded ratios; the outputs are rounded (price 6, ratios 4, units 1 places).
    """
    hourly = (tx.groupBy("service_key", hour_of("event_ts").alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("tx_count"), F.avg("price").alias("unit_price"),
                     F.avg(F.col("metered_units").cast("double")).alias("units_per_tx"))
                .filter(F.col("tx_count") >= min_tx))
    w = Window.partitionBy("service_key").orderBy("hour_start")
    prev_p, prev_u = F.lag("unit_price").over(w), F.lag("units_per_tx").over(w)
    hourly = (hourly.withColumn("__has_prev", prev_p.isNotNull())
                    .withColumn("price_ratio", safe_div("unit_price", prev_p))
                    .withColumn("units_ratio", safe_div("units_per_tx", prev_u)))
    moved_p = F.abs(F.col("price_ratio") - 1) > tol
    moved_u = F.abs(F.col("units_ratio") - 1) > tol
    verdict = (F.when(~F.col("__has_prev"), "no_baseline")
                .when(moved_p & moved_u, "CONFOUNDED_BOTH_MOVED")
                .when(moved_p, "PRICE_STEP").when(moved_u, "VOLUME_STEP")
                .otherwise("stable"))
    return hourly.select("hour_start", "service_key", "tx_count",
                         round_half_away("unit_price", 6).alias("unit_price"),
                         round_half_away("price_ratio", 4).alias("price_ratio"),
                         round_half_away("units_per_tx", 1).alias("units_per_tx"),
                         round_half_away("units_ratio", 4).alias("units_ratio"),
                         verdict.alias("verdict"))


def unpriced_services(usage: DataFrame, price_list: DataFrame, window_start: str,
                      as_of: str) -> DataFrame:
    """Services charged at moments no price-list interval covers.

    Interval bounds are dates meaning midnight and both ends are inclusive; an open end
    runs to ``as_of``. The price list is a small lookup, broadcast after a size check, so
    the anti join is a hash join on the service with the time range as a residual.
    """
    prices = bounded_broadcast(
        price_list.select(F.col("service_key").alias("__svc"),
                          F.col("valid_from").cast("timestamp_ntz").alias("__from"),
                          F.coalesce(F.col("valid_to"), lit_date(as_of)).cast("timestamp_ntz")
                           .alias("__to")),
        LOOKUP_ROW_BOUNDS["price_list"])
    events = distinct_events(usage.filter(F.col("event_ts") >= lit_ts(window_start))
                                  .select("event_id", "event_ts", "product_key"))
    cond = ((events["product_key"] == prices["__svc"])
            & (events["event_ts"] >= prices["__from"]) & (events["event_ts"] <= prices["__to"]))
    uncovered = events.join(prices, cond, "left_anti")
    return (uncovered.groupBy(F.col("product_key").alias("service_key"))
                     .agg(F.min("event_ts").alias("first_charged"),
                          F.max("event_ts").alias("last_charged"),
                          F.count(F.lit(1)).alias("tx_count")))


def charge_audit(usage: DataFrame, price_list: DataFrame, as_of: str) -> DataFrame:
    """Billed amounts beside what the price list asks, per month, customer and service.

    Prices change at midnight, so usage is added up per day first and priced then. Where
    several prices cover a moment, the one valid latest counts, then the lowest.
    """
    events = distinct_events(usage.select("event_id", "event_ts", "customer_id", "product_key", "metered_units",
                                          "charged_amount"))
    day = F.col("event_ts").cast("date")
    # Both ends of an interval are inclusive midnights, so midnight itself is priced apart.
    moment = F.when(F.col("event_ts") == day.cast("timestamp_ntz"), F.lit(0)).otherwise(F.lit(1))
    both = F.col("metered_units").isNotNull() & F.col("charged_amount").isNotNull()
    keys = ["service_key", "day", "after_midnight"]
    days = events.groupBy("customer_id", F.col("product_key").alias("service_key"), day.alias("day"),
                          moment.alias("after_midnight")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("charged_amount").alias("charged"),
        F.sum(F.when(both, F.col("charged_amount"))).alias("comparable"),
        F.sum(F.when(both, F.col("metered_units"))).cast("decimal(20,0)").alias("units"))
    prices = bounded_broadcast(price_list.select(
        F.col("service_key").alias("__service"), "valid_from", F.coalesce("valid_to", lit_date(as_of)).alias("__to"),
        "unit_price"), LOOKUP_ROW_BOUNDS["price_list"])
    covers = ((F.col("service_key") == F.col("__service")) & (F.col("valid_from") <= F.col("day"))
              & (F.date_add("day", F.col("after_midnight")) <= F.col("__to")))
    listed = days.select(*keys).distinct().join(prices, covers).groupBy(*keys).agg(
        F.max(F.struct("valid_from", (-F.col("unit_price")).alias("minus"))).alias("price"))
    priced = days.join(listed, keys, "left").withColumn("list_price", -F.col("price.minus"))
    covered, money = F.col("list_price").isNotNull(), "decimal(28,6)"

    def total(value):
        return F.coalesce(F.sum(value).cast(money), F.lit(0).cast(money))

    return priced.groupBy(month_of("day").alias("period"), "customer_id", "service_key").agg(
        F.sum("events").alias("events"), total(F.when(covered, F.col("comparable"))).alias("charged_amount"),
        total(F.col("units") * F.col("list_price")).alias("list_amount"),
        total(F.when(~covered, F.col("charged"))).alias("unpriced_amount")).select(
        "period", "customer_id", "service_key", "events", "charged_amount", "list_amount",
        (F.col("charged_amount") - F.col("list_amount")).cast(money).alias("difference"), "unpriced_amount")


def locate_price_change(tx: DataFrame) -> DataFrame:
    """Per service, the largest relative price jump between consecutive transactions.

    Consecutive means by (event_ts, event_id) within the service. The comparison is done
    per (service, day) and stitched across day edges, so a busy service is spread over
    many tasks. Ties go to the earliest jump.
    """
    seq = with_previous(tx.select("service_key", "event_ts", "event_id", "price"),
                        ["service_key"], ["event_ts", "event_id"], "price",
                        F.col("event_ts").cast("date"), "price_before")
    jumps = seq.filter(F.col("price_before").isNotNull() & (F.col("price_before") != 0)) \
               .withColumn("relative_jump", F.abs(F.col("price") / F.col("price_before") - 1))
    best = (jumps.groupBy("service_key")
                 .agg(F.min(F.struct((-F.col("relative_jump")).alias("j"), "event_ts", "event_id",
                                     "price_before", "price")).alias("b")))
    return best.select("service_key", F.col("b.event_ts").alias("change_ts"),
                       F.col("b.price_before").alias("price_before"),
                       F.col("b.price").alias("price_after"),
                       (-F.col("b.j")).alias("relative_jump"))


def decompose_cost_change(tx: DataFrame, change_ts: str, start: str, end: str) -> DataFrame:
    """Price and volume before and after ``change_ts`` per service, plus a fixed-mix total.

    One pass with conditional aggregates. The ``ALL`` row sums the services present in
    both periods; its ``price_change_pct`` is the index with the before-period units as
    weights, so a shift in service mix does not read as a price change.
    """
    ts = F.col("event_ts")
    before = (ts >= lit_ts(start)) & (ts < lit_ts(change_ts))
    after = (ts >= lit_ts(change_ts)) & (ts < lit_ts(end))
    units = F.col("metered_units")
    cost = F.col("charged_amount")
    per = (tx.filter(before | after).groupBy("service_key")
             .agg(F.count(F.when(before, 1)).alias("tx_before"),
                  F.count(F.when(after, 1)).alias("tx_after"),
                  F.sum(F.when(before, units)).alias("u_b"), F.sum(F.when(after, units)).alias("u_a"),
                  F.sum(F.when(before, cost)).alias("c_b"), F.sum(F.when(after, cost)).alias("c_a"))
             .filter((F.col("tx_before") > 0) & (F.col("tx_after") > 0)))
    per = (per.withColumn("price_before", safe_div("c_b", "u_b"))
              .withColumn("price_after", safe_div("c_a", "u_a")))
    rows = per.select("service_key", "tx_before", "tx_after", "price_before", "price_after",
                      safe_div("u_b", "tx_before").alias("units_per_tx_before"),
                      safe_div("u_a", "tx_after").alias("units_per_tx_after"),
                      (F.lit(100.0) * (safe_div("price_after", "price_before") - 1))
                       .alias("price_change_pct"))
    total = per.agg(
        F.lit("ALL").alias("service_key"),
        F.sum("tx_before").cast("long").alias("tx_before"),
        F.sum("tx_after").cast("long").alias("tx_after"),
        safe_div(F.sum("c_b"), F.sum("u_b")).alias("price_before"),
        safe_div(F.sum("c_a"), F.sum("u_a")).alias("price_after"),
        safe_div(F.sum("u_b"), F.sum("tx_before")).alias("units_per_tx_before"),
        safe_div(F.sum("u_a"), F.sum("tx_after")).alias("units_per_tx_after"),
        (F.lit(100.0) * (safe_div(F.sum(F.col("price_after") * F.col("u_b")),
                                  F.sum(F.col("price_before") * F.col("u_b"))) - 1))
         .alias("price_change_pct"))
    return rows.unionByName(total.filter(F.col("tx_before").isNotNull()))


def field_trust_audit(usage: DataFrame) -> DataFrame:
    """Per trusted service, how often the caller-claimed key disagrees (NULL disagrees)."""
    ev = distinct_events(usage.select("event_id", "product_key", "claimed_service_key"))
    claimed = F.col("claimed_service_key")
    return (ev.groupBy(F.col("product_key").alias("service_key"))
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count(F.when(claimed.isNull() | (claimed != F.col("product_key")), 1))
                    .alias("disagreements"),
                   F.count(F.when(claimed.isNull(), 1)).alias("null_claims"))
              .withColumn("disagreement_pct", exact_pct("disagreements", "events")))


def cost_attribution(usage: DataFrame) -> DataFrame:
    """Total and per-invocation cost by trusted service and call kind."""
    ev = distinct_events(usage.select("event_id", "product_key", "call_kind", "charged_amount"))
    per = (ev.groupBy(F.col("product_key").alias("service_key"), "call_kind")
             .agg(F.count(F.lit(1)).alias("invocations"),
                  F.count("charged_amount").alias("priced"),
                  F.sum("charged_amount").alias("total_cost")))
    svc_total = F.sum("total_cost").over(Window.partitionBy("service_key"))
    return per.select(
        "service_key", "call_kind", "invocations", "priced", "total_cost",
        round_half_away(safe_div("total_cost", "priced"), 6).alias("cost_per_invocation"),
        round_half_away(F.lit(100.0) * safe_div("total_cost", svc_total), 2)
         .alias("share_of_cost_pct"))


def check_monday(week_start: str) -> None:
    if dt.date.fromisoformat(week_start).weekday() != 0:
        raise ValueError(f"week_start {week_start} is not a Monday")


def weekly_consumption(usage: DataFrame, week_start: str) -> DataFrame:
    """Per customer and product: this week's requests and units beside the previous week's.

    One scan over the two weeks with conditional aggregates. Pairs active only in the
    previous week give no row.
    """
    check_monday(week_start)
    ws = dt.date.fromisoformat(week_start)
    prev_start = (ws - dt.timedelta(days=7)).isoformat()
    next_start = (ws + dt.timedelta(days=7)).isoformat()
    ts = F.col("event_ts")
    this = (ts >= lit_ts(week_start)) & (ts < lit_ts(next_start))
    prev = (ts >= lit_ts(prev_start)) & (ts < lit_ts(week_start))
    ev = distinct_events(usage.filter((ts >= lit_ts(prev_start)) & (ts < lit_ts(next_start)))
                              .select("event_id", "event_ts", "customer_id", "product_key",
                                      "billable_units"))
    agg = (ev.groupBy("customer_id", "product_key")
             .agg(F.count(F.when(this, 1)).alias("request_count"),
                  F.sum(F.when(this, F.col("billable_units"))).alias("billable_units"),
                  F.count(F.when(prev, 1)).alias("__prev_n"),
                  F.sum(F.when(prev, F.col("billable_units"))).alias("billable_units_prev"))
             .filter(F.col("request_count") > 0))
    change = F.col("billable_units") - F.col("billable_units_prev")
    return agg.select(
        lit_date(week_start).alias("week_start"), "customer_id", "product_key",
        "request_count", F.col("billable_units").cast("long"),
        F.col("billable_units_prev").cast("long"),
        exact_pct(change, "billable_units_prev", 1).alias("pct_change"))


def late_adjustments(usage: DataFrame, run_hour: int = 8) -> DataFrame:
    """Usage per week, customer and product that was not yet known when its report was run.

    A week's report runs on the Monday after it at ``run_hour``. An event belongs to the week
    it happened in, and is late when it reached the log at or after that run. Only lines with
    late events are returned, with what the report could show beside what it missed.
    """
    events = distinct_events(usage.select("event_id", "event_ts", "ingest_ts", "customer_id", "product_key",
                                          "billable_units"))
    week = monday_of("event_ts")
    run = F.date_add(week, 7).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(run_hour))
    late = F.col("ingest_ts") >= run
    units = F.col("billable_units")
    lines = (events.groupBy(week.alias("week_start"), "customer_id", "product_key")
                   .agg(F.coalesce(F.sum(F.when(~late, units)), F.lit(0)).cast("long").alias("reported_units"),
                        F.count(F.when(late, 1)).alias("late_requests"),
                        F.coalesce(F.sum(F.when(late, units)), F.lit(0)).cast("long").alias("late_units"))
                   .filter("late_requests > 0"))
    return lines.withColumn("understated_pct", exact_pct(
        "late_units", F.col("reported_units") + F.col("late_units"), 1))


def customer_events(usage: DataFrame, customer_id: int) -> DataFrame:
    return distinct_events(usage.filter(F.col("customer_id") == customer_id))


def user_consumption(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per mapped user: requests and metered units (0 when every unit is NULL)."""
    mapped = users.filter(F.col("sub_unit_name").isNotNull()).select("user_id", "sub_unit_name")
    return (events.join(mapped, "user_id")
                  .groupBy("user_id", "sub_unit_name")
                  .agg(F.count(F.lit(1)).alias("request_count"),
                       F.coalesce(F.sum("metered_units"), F.lit(0)).cast("long")
                        .alias("metered_units")))


def heavy_users(usage: DataFrame, users: DataFrame, customer_id: int,
                top_n: int = 100) -> DataFrame:
    """Top users of one customer by metered units, with cumulative share of all its users.

    The ranking is a distributed top-k (each task keeps its best ``top_n``); the running
    share is computed over those ``top_n`` rows against a separately aggregated total.
    """
    per_user = user_consumption(customer_events(usage, customer_id), users)
    total = per_user.agg(F.sum("metered_units").alias("__total"))
    order = [F.col("metered_units").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(top_n)
    w = Window.orderBy(*order)
    top = (top.withColumn("consumption_rank", F.row_number().over(w).cast("long"))
              .withColumn("__running", F.sum("metered_units").over(
                  w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    top = with_totals(top, total)
    return top.select("consumption_rank", "user_id", "sub_unit_name", "request_count",
                      "metered_units",
                      exact_pct("metered_units", "request_count", 1, scale=1)
                       .alias("units_per_request"),
                      exact_pct("__running", "__total", 1).alias("cumulative_pct"))


def observed_window(usage: DataFrame, assumed_start: str) -> DataFrame:
    """True first and last use per customer and product against an assumed start."""
    ev = distinct_events(usage.select("event_id", "event_ts", "customer_id", "product_key",
                                      "billable_units"))
    early = F.col("event_ts") < lit_ts(assumed_start)
    agg = (ev.groupBy("customer_id", "product_key")
             .agg(F.min("event_ts").alias("first_event_ts"),
                  F.max("event_ts").alias("last_event_ts"),
                  F.count(F.lit(1)).alias("events"),
                  F.sum("billable_units").cast("long").alias("billable_units"),
                  F.coalesce(F.sum(F.when(early, F.col("billable_units"))), F.lit(0))
                   .cast("long").alias("units_before_assumed_start")))
    return agg.select(
        "customer_id", "product_key", "first_event_ts", "last_event_ts", "events",
        "billable_units", "units_before_assumed_start",
        exact_pct("units_before_assumed_start", "billable_units", 1).alias("pct_omitted"),
        days_between(F.col("first_event_ts").cast("date"),
                     lit_ts(assumed_start).cast("date")).alias("start_error_days"))


UNMAPPED = "(unmapped)"


def usage_breakdown(usage: DataFrame, users: DataFrame, customer_id: int) -> DataFrame:
    """One customer's usage overall, per sub-unit and per week in one grouping-sets pass."""
    ev = customer_events(usage, customer_id).select("event_id", "event_ts", "user_id",
                                                    "metered_units")
    ev = (ev.join(users.select("user_id", "sub_unit_name"), "user_id", "left")
            .withColumn("sub_unit", F.coalesce("sub_unit_name", F.lit(UNMAPPED)))
            .withColumn("week_start", monday_of("event_ts")))
    agg = (ev.groupingSets([[], ["sub_unit"], ["week_start"]], "sub_unit", "week_start")
             .agg(F.grouping_id().alias("__gid"), F.count(F.lit(1)).alias("events"),
                  F.countDistinct("user_id").alias("users"),
                  F.coalesce(F.sum("metered_units"), F.lit(0)).cast("long").alias("metered_units")))
    level = (F.when(F.col("__gid") == 3, "overall").when(F.col("__gid") == 1, "sub_unit")
              .otherwise("week"))
    agg = agg.withColumn("level", level)
    overall = agg.filter(F.col("level") == "overall").select(
        F.col("metered_units").alias("__overall"))
    return (with_totals(agg, overall)
            .select("level", "sub_unit", "week_start", "events", "users", "metered_units",
                    exact_pct("metered_units", "__overall").alias("share_pct")))


def session_profile(usage: DataFrame, users: DataFrame, customer_id: int, top_n: int = 20,
                    gap_minutes: int = 30) -> DataFrame:
    """Gap-based sessions of the heaviest users: requests and units per session."""
    top = heavy_users(usage, users, customer_id, top_n).select("user_id")
    ev = customer_events(usage, customer_id).join(top, "user_id", "left_semi") \
        .select("user_id", "event_ts", "event_id", "metered_units")
    sess = gap_sessions(ev, "user_id", "event_ts", "event_id", gap_minutes * 60)
    agg = (sess.groupBy("user_id", F.col("session_start_ts").alias("session_start"))
               .agg(F.max("event_ts").alias("session_end"),
                    F.count(F.lit(1)).alias("requests"),
                    F.coalesce(F.sum("metered_units"), F.lit(0)).cast("long")
                     .alias("metered_units")))
    return agg.select("user_id", "session_start", "session_end", "requests", "metered_units",
                      exact_pct("metered_units", "requests", 1, scale=1)
                       .alias("units_per_request"))


def weekly_metric_drift(usage: DataFrame, lookback_start: str, week_start: str,
                        k: float = 3.0) -> DataFrame:
    """Week-over-week ratio of each metric against that metric's own ratio history.

    Mean and population SD are over all of the metric's non-null ratios, the tested week
    included. Windows run over weekly rows (one per metric and week).
    """
    ev = distinct_events(usage.filter(F.col("event_ts") >= lit_ts(lookback_start))
                              .select("event_id", "event_ts", "product_key", "billable_units"))
    weekly = (ev.groupBy(F.col("product_key").alias("metric_key"),
                         monday_of("event_ts").alias("week_start"))
                .agg(F.sum("billable_units").cast("long").alias("value")))
    w = Window.partitionBy("metric_key").orderBy("week_start")
    weekly = weekly.withColumn("prev_value", F.lag("value").over(w))
    weekly = weekly.withColumn("__ratio", safe_div("value", "prev_value"))
    whole = Window.partitionBy("metric_key")
    weekly = (weekly.withColumn("__mean", F.avg("__ratio").over(whole))
                    .withColumn("__sd", F.stddev_pop("__ratio").over(whole))
                    .withColumn("n_ratios", F.count("__ratio").over(whole)))
    out = weekly.filter((F.col("week_start") == lit_date(week_start)) & (F.col("n_ratios") > 0))
    verdict = (F.when(F.col("prev_value").isNull(), "NO BASELINE")
                .when((F.col("__sd") > 0) & (F.abs(F.col("__ratio") - F.col("__mean"))
                                             > F.lit(k) * F.col("__sd")), "INVESTIGATE")
                .otherwise("OK"))
    return out.select("week_start", "metric_key", "prev_value", "value",
                      round_half_away("__ratio", 3).alias("ratio"), "n_ratios",
                      verdict.alias("verdict"))


def default_changes(usage: DataFrame) -> DataFrame:
    """Most common setting per product and week, and whether it moved from the week before."""
    ev = distinct_events(usage.select("event_id", "event_ts", "product_key", "setting_value"))
    counts = (ev.groupBy("product_key", monday_of("event_ts").alias("week_start"),
                         "setting_value")
                .agg(F.count(F.lit(1)).alias("n")))
    weekly = (counts.groupBy("product_key", "week_start")
                    .agg(F.sum("n").alias("events"),
                         F.min(F.struct((-F.col("n")).alias("neg_n"),
                                        F.col("setting_value").alias("v"))).alias("m")))
    w = Window.partitionBy("product_key").orderBy("week_start")
    weekly = weekly.select("product_key", "week_start", F.col("events").cast("long"),
                           F.col("m.v").alias("mode_setting"),
                           (-F.col("m.neg_n") / F.col("events")).alias("mode_share"))
    weekly = weekly.withColumn("prev_mode", F.lag("mode_setting").over(w))
    return weekly.withColumn("changed", F.when(F.row_number().over(w) == 1, None)
                             .otherwise(~F.col("prev_mode").eqNullSafe(F.col("mode_setting"))))


def approx_weekly_active_users(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events and approximate distinct users per product and week (HyperLogLog++)."""
    ev = distinct_events(usage.select("event_id", "event_ts", "product_key", "user_id"))
    return (ev.groupBy("product_key", monday_of("event_ts").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("events"),
                   F.approx_count_distinct("user_id", rsd).cast("long").alias("active_users")))


def weekly_consumption_all(usage: DataFrame) -> DataFrame:
    """Every week's consumption per customer and product, each beside its previous week.

    Same rows as ``weekly_consumption`` for each Monday, computed for all weeks at once:
    one aggregation per (customer, product, week) and a join to the week before.
    """
    ev = distinct_events(usage.select("event_id", "event_ts", "customer_id", "product_key",
                                      "billable_units"))
    weekly = (ev.groupBy("customer_id", "product_key", monday_of("event_ts").alias("week_start"))
                .agg(F.count(F.lit(1)).alias("request_count"),
                     F.sum("billable_units").cast("long").alias("billable_units")))
    prev = weekly.select("customer_id", "product_key",
                         F.date_add("week_start", 7).alias("week_start"),
                         F.col("billable_units").alias("billable_units_prev"))
    j = weekly.join(prev, ["customer_id", "product_key", "week_start"], "left")
    change = F.col("billable_units") - F.col("billable_units_prev")
    return j.select("week_start", "customer_id", "product_key", "request_count",
                    "billable_units", "billable_units_prev",
                    exact_pct(change, "billable_units_prev", 1).alias("pct_change"))


def weekly_metric_values(usage: DataFrame, lookback_start: str) -> DataFrame:
    """Weekly billable units per product (the metric series the weekly checks watch)."""
    ev = distinct_events(usage.filter(F.col("event_ts") >= lit_ts(lookback_start))
                              .select("event_id", "event_ts", "product_key", "billable_units"))
    return (ev.groupBy(monday_of("event_ts").alias("week_start"), "product_key")
              .agg(F.sum("billable_units").cast("long").alias("billable_units")))
