"""Small inputs built here, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bizlens.operators import baskets as bk
from bizlens.operators import codebook as cb
from bizlens.operators import features as feat
from bizlens.operators import lifecycle as lc
from bizlens.operators import modelling as md
from bizlens.operators import usage as us
from bizlens.operators import value as val
from bizlens.sources.tables import SCHEMAS
from pyspark.sql import types as T

D = dt.date
TS = dt.datetime


def frame(spark, table, rows, **overrides):
    """A DataFrame with the full schema of ``table``; rows give only the columns they set."""
    fields = SCHEMAS[table]
    schema = T.StructType([T.StructField(c, t, True) for c, t in fields.items()])
    full = [tuple(r.get(c) for c in fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_contact_on_freeze_day_is_not_counted(spark):
    ent = frame(spark, "register_entity", [dict(entity_id=1, status_code="active",
                registered_on=D(2020, 1, 1), municipality_id=5, legal_form_code="LTD")])
    mun = frame(spark, "municipality", [dict(municipality_id=5, sales_branch_id=10)])
    act = frame(spark, "crm_activity", [dict(activity_id=9, entity_id=1,
                activity_date=D(2023, 1, 1), outcome_code="refused")])
    lines = frame(spark, "order_line", [])
    row = feat.propensity_features(ent, mun, act, lines, "2023-01-01", "PLANNER").first()
    assert (row.contact_count, row.never_contacted, row.days_since_first_contact,
            row.ever_refused) == (0, 1, None, 0)


def test_status_and_exclusion_rules(spark):
    ent = frame(spark, "register_entity", [
        dict(entity_id=1, status_code="active", registered_on=D(2020, 1, 1)),
        dict(entity_id=2, status_code="active", registered_on=D(2020, 1, 1), exclusion_code="X"),
        dict(entity_id=3, status_code="Active", registered_on=D(2020, 1, 1)),
        dict(entity_id=4, status_code="active", registered_on=None),
        dict(entity_id=5, status_code="active", registered_on=D(2023, 1, 1))])
    ids = sorted(r.entity_id for r in feat.eligible_population(ent, "2023-01-01").collect())
    assert ids == [1, 5]


def _evidence(spark, rows):
    return frame(spark, "contract", [dict(contract_id=i, customer_id=c, product_family="PLANNER",
                                          sales_channel=ch, contract_status=st, contract_date=d)
                                     for i, (c, ch, st, d) in enumerate(rows)])


def test_conversion_quality_grades(spark):
    contract = _evidence(spark, [
        (1, "partner", None, D(2020, 1, 1)), (1, "selfservice", "paid", D(2020, 12, 31)),
        (2, "partner", None, D(2020, 1, 1)), (2, "selfservice", "paid", D(2021, 1, 1)),
        (3, "partner", None, D(2018, 1, 1)), (3, "partner", None, D(2021, 1, 1)),
        (4, "partner", None, D(1900, 1, 1)),
        (5, "contracts", "cancelled", D(2020, 1, 1)), (5, "renewals", "pending", D(2020, 1, 1))])
    ev = feat.conversion_evidence(contract, "PLANNER", "1995-01-01", "2024-06-30")
    got = {r.entity_id: (r.evidence_spread_days, r.evidence_quality)
           for r in feat.resolve_conversion_dates(ev).collect()}
    assert got == {1: (365, "consistent"), 2: (366, "REVIEW_wide_spread"),
                   3: (1096, "single_source")}


def test_out_of_time_label_boundaries(spark):
    pop = spark.createDataFrame([(1,), (2,), (3,), (4,)], "entity_id long")
    conv = spark.createDataFrame([(1, D(2022, 12, 31)), (2, D(2023, 1, 1)), (3, D(2024, 1, 1))],
                                 "entity_id long, converted_on date")
    got = {r.entity_id: (r.y_train, r.y_holdout, r.holdout_eligibility) for r in
           feat.out_of_time_labels(pop, conv, "2023-01-01", "2024-01-01").collect()}
    assert got == {1: (1, 0, "exclude_already_customer"), 2: (0, 1, "scoreable"),
                   3: (0, 0, "scoreable"), 4: (0, 0, "scoreable")}


@pytest.mark.parametrize("positives,verdict", [(49, feat.TOO_FEW), (50, "OK")])
def test_power_threshold(spark, positives, verdict):
    rows = [(i, 0, 1 if i < positives else 0, "scoreable") for i in range(200)]
    labels = spark.createDataFrame(rows, "entity_id long, y_train int, y_holdout int, "
                                         "holdout_eligibility string")
    assert feat.holdout_power(labels).first().power_verdict == verdict


def test_power_on_empty_input_is_not_verifiable(spark):
    labels = spark.createDataFrame([], "entity_id long, y_train int, y_holdout int, "
                                       "holdout_eligibility string")
    row = feat.holdout_power(labels).first()
    assert (row.n_rows, row.power_verdict, row.verifiable) == (0, "OK", False)


def test_parameter_budget_floor(spark):
    df = spark.createDataFrame([(1 if i < 387 else 0,) for i in range(1000)], "is_converted int")
    row = feat.parameter_budget(df).first()
    assert (row.max_defensible_params, row.base_rate_pct, row.events_per_parameter) == (38, 38.7, 17.6)


def test_constant_indicator_gives_null_correlation(spark):
    df = spark.createDataFrame([(1, 0), (1, 1), (1, 0)], "a int, b int")
    row = feat.collinearity_screen(df, ["a", "b"]).first()
    assert row.pearson_r is None and row.n == 3


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "s double, y int")
    assert md.exact_auc(df, "s", "y").first().auc == pytest.approx(0.875)


def test_decile_sizes_follow_ntile(spark):
    df = spark.createDataFrame([(i, i / 23.0, i % 2) for i in range(23)], "k long, s double, y int")
    sizes = {r.score_decile: r.n for r in md.calibration_table(df, "s", "y", "k").collect()}
    assert [sizes[d] for d in range(1, 11)] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]


def _baskets(spark):
    # Customers: {A,B}, {A,B,C}, {A}, {C}.
    return spark.createDataFrame([(1, "A"), (1, "B"), (2, "A"), (2, "B"), (2, "C"), (3, "A"),
                                  (4, "C")], "customer_id long, product string")


def test_association_rules_by_hand(spark):
    rules = {(r.product_a, r.product_b): r for r in
             bk.association_rules(_baskets(spark), 1).collect()}
    ab = rules[("A", "B")]
    assert (ab.n_both, ab.support_pct, ab.confidence_a_to_b_pct, ab.confidence_b_to_a_pct,
            ab.lift) == (2, 50.0, 66.67, 100.0, 1.33)
    assert rules[("A", "C")].lift == 0.67 and rules[("B", "C")].lift == 1.0


def test_exact_baskets_count_whole_baskets(spark):
    rows = {r.exact_basket: (r.n_customers, r.pct_of_customers)
            for r in bk.exact_baskets(_baskets(spark)).collect()}
    assert rows == {"A + B": (1, 25.0), "A + B + C": (1, 25.0), "A": (1, 25.0), "C": (1, 25.0)}


def test_holding_ends_on_as_of_day(spark):
    contract = frame(spark, "contract", [
        dict(contract_id=1, customer_id=1, item_id=7, valid_from=D(2020, 1, 1), valid_to=D(2024, 6, 30)),
        dict(contract_id=2, customer_id=2, item_id=7, valid_from=D(2020, 1, 1), valid_to=None)])
    cat = frame(spark, "catalogue_item", [dict(item_id=7, product_name=" planner core ",
                                               product_layer="core")])
    assert [(r.customer_id, r.product) for r in bk.holdings(contract, cat, "2024-06-30").collect()] \
        == [(2, "PLANNER CORE")]


def test_next_best_product_skips_owned_and_breaks_ties(spark):
    scores = frame(spark, "score_snapshot", [
        dict(entity_id=1, product_key=k, freeze_date=D(2023, 1, 1), score=s, model_version="nbp-v3")
        for k, s in (("A", 0.9), ("C", 0.4), ("B", 0.4))] + [
        dict(entity_id=2, product_key=k, freeze_date=D(2023, 1, 1), score=0.5, model_version="nbp-v3")
        for k in ("A", "B", "C")])
    ent = frame(spark, "register_entity", [dict(entity_id=1), dict(entity_id=2)])
    contract = frame(spark, "contract", [
        dict(contract_id=1, customer_id=1, product_key="A", valid_from=D(2020, 1, 1))] + [
        dict(contract_id=10 + i, customer_id=2, product_key=k, valid_from=D(2020, 1, 1))
        for i, k in enumerate("ABC")])
    got = [(r.customer_id, r.next_best_product) for r in
           bk.next_best_product(scores, ent, contract, "2023-01-01").collect()]
    assert got == [(1, "B")]


def test_step_verdicts(spark):
    # (tx count, price, units) per hour; the second hour is too thin to compare against.
    hours = [(5, 1.0, 100), (4, 9.0, 9), (5, 0.8, 133), (5, 1.0, 133), (5, 1.0, 200), (5, 1.0, 200)]
    rows, eid = [], 0
    for h, (n, price, units) in enumerate(hours):
        for _ in range(n):
            rows.append((eid, TS(2024, 1, 1, h, 10), "svc", units, Decimal(str(price * units))))
            eid += 1
    tx = spark.createDataFrame(rows, "event_id long, event_ts timestamp_ntz, product_key string, "
                                     "metered_units long, charged_amount decimal(18,6)")
    tx = tx.select("event_id", "event_ts", F.col("product_key").alias("service_key"),
                   "metered_units", "charged_amount",
                   (F.col("charged_amount").cast("double") / F.col("metered_units")).alias("price"))
    got = [r.verdict for r in us.detect_steps(tx).orderBy("hour_start").collect()]
    assert got == ["no_baseline", "CONFOUNDED_BOTH_MOVED", "PRICE_STEP", "VOLUME_STEP", "stable"]


def test_price_list_end_day_means_midnight(spark):
    usage = frame(spark, "usage_event", [dict(event_id=1, event_ts=TS(2024, 1, 7, 10, 0),
                                              product_key="svc"),
                                         dict(event_id=2, event_ts=TS(2024, 1, 7, 0, 0),
                                              product_key="svc")])
    prices = frame(spark, "price_list", [dict(service_key="svc", valid_from=D(2024, 1, 1),
                                              valid_to=D(2024, 1, 7))])
    rows = us.unpriced_services(usage, prices, "2024-01-01 00:00:00", "2024-06-30").collect()
    assert [(r.service_key, r.tx_count, r.first_charged) for r in rows] == [
        ("svc", 1, TS(2024, 1, 7, 10, 0))]


def test_weekly_change_and_missing_baseline(spark):
    usage = frame(spark, "usage_event", [
        dict(event_id=1, event_ts=TS(2024, 4, 9), customer_id=1, product_key="p", billable_units=100),
        dict(event_id=2, event_ts=TS(2024, 4, 16), customer_id=1, product_key="p", billable_units=150),
        dict(event_id=3, event_ts=TS(2024, 4, 16), customer_id=2, product_key="p", billable_units=150),
        dict(event_id=3, event_ts=TS(2024, 4, 16), customer_id=2, product_key="p", billable_units=150)])
    got = {r.customer_id: (r.request_count, r.pct_change)
           for r in us.weekly_consumption(usage, "2024-04-15").collect()}
    assert got == {1: (1, 50.0), 2: (1, None)}
    with pytest.raises(ValueError):
        us.weekly_consumption(usage, "2024-04-16")


def test_range_and_rows_frames_for_running_shares(spark):
    durations = spark.createDataFrame(
        [(i, t, "n", None, D(2020, 1, 1), D(2020, 1, 2), 1)
         for i, t in enumerate([1] * 5 + [2] * 5 + [3] * 2)],
        "status_id long, status_type_id int, status_type_name string, applied_by_role string, "
        "valid_from date, effective_to date, duration_days int")
    got = sorted(r.cumulative_pct for r in cb.codebook_profile(durations).collect())
    assert got == [83.33, 83.33, 100.0]
    usage = frame(spark, "usage_event", [
        dict(event_id=i, event_ts=TS(2024, 1, 1), customer_id=9, user_id=u, metered_units=m,
             product_key="p") for i, (u, m) in enumerate([(1, 5), (2, 5), (3, 2)])])
    users = frame(spark, "app_user", [dict(user_id=u, customer_id=9, sub_unit_name="s")
                                      for u in (1, 2, 3)])
    got = [r.cumulative_pct for r in us.heavy_users(usage, users, 9).orderBy("consumption_rank")
           .collect()]
    assert got == [41.7, 83.3, 100.0]


def test_gini_with_unused_types(spark):
    status = frame(spark, "account_status", [dict(status_id=i, status_type_id=3,
                                                  valid_from=D(2020, 1, 1)) for i in range(4)])
    assert cb.usage_gini(status, "2019-01-01", n_types=4).first().gini == pytest.approx(0.75)


@pytest.mark.parametrize("weeks,verdict", [(11, "INVESTIGATE"), (9, "OK")])
def test_drift_needs_enough_ratios(spark, weeks, verdict):
    start = D(2024, 1, 1)
    rows = [dict(event_id=i, event_ts=TS.combine(start + dt.timedelta(days=7 * i), dt.time()),
                 product_key="m", billable_units=100) for i in range(weeks)]
    last = start + dt.timedelta(days=7 * weeks)
    rows.append(dict(event_id=999, event_ts=TS.combine(last, dt.time()), product_key="m",
                     billable_units=900))
    usage = frame(spark, "usage_event", rows)
    row = us.weekly_metric_drift(usage, "2024-01-01", last.isoformat()).first()
    assert row.verdict == verdict


def test_lifecycle_phase_boundaries(spark):
    as_of = D(2024, 6, 30)
    rows = [dict(contract_id=i, customer_id=1, contract_status="active",
                 valid_from=D(2020, 1, 1), valid_to=None if d is None else as_of + dt.timedelta(days=d))
            for i, d in enumerate([-1, 0, 90, 91, 180, 181, None])]
    got = [r.lifecycle_phase for r in
           lc.lifecycle_phase(frame(spark, "contract", rows), "2024-06-30").orderBy("contract_id").collect()]
    assert got == ["post_contract", "retention", "retention", "quiet", "quiet", "open"]
    with pytest.raises(ValueError):
        lc.lifecycle_phase(frame(spark, "contract", rows), "2024-06-30", 180, 90)


def test_facts_after_the_freeze_do_not_change_features(spark, sf001):
    from bizlens.sources.tables import Tables
    t = Tables(spark, sf001)
    base = feat.propensity_features(t.register_entity, t.municipality, t.crm_activity,
                                    t.order_line, "2023-01-01", "PLANNER")
    # Extra contacts and confirmed orders made up for the test, all dated on or after the freeze.
    ids = t.register_entity.select("entity_id").limit(50)
    more_acts = ids.select(
        (F.col("entity_id") + 9_000_000_000).alias("activity_id"), "entity_id",
        F.lit(TS(2023, 1, 1, 9)).alias("activity_ts"), F.lit(D(2023, 1, 1)).alias("activity_date"),
        F.lit(TS(2023, 1, 2)).alias("loaded_at"), F.lit("refused").alias("outcome_code"),
        F.lit(77).cast("long").alias("owning_user_id"), F.lit("phone").alias("activity_kind"),
        F.lit(None).cast("string").alias("notes"))
    more_lines = ids.select(
        (F.col("entity_id") + 9_000_000_000).alias("order_line_id"), F.lit(1).cast("long").alias("order_id"),
        "entity_id", F.lit(40121).cast("long").alias("item_id"), F.lit("PLANNER").alias("product_family"),
        F.lit("Planner Core").alias("product_name_at_sale"), F.lit(D(2023, 6, 1)).alias("order_date"),
        F.lit("confirmed").alias("order_status"), F.lit(Decimal("1.00")).cast("decimal(18,2)").alias("net_amount"))
    grown = feat.propensity_features(t.register_entity, t.municipality,
                                     t.crm_activity.unionByName(more_acts),
                                     t.order_line.unionByName(more_lines), "2023-01-01", "PLANNER")
    assert base.exceptAll(grown).count() == 0 and grown.exceptAll(base).count() == 0


def test_association_rules_of_a_large_catalogue(spark):
    # 2000 products; customers i and i + 1000 hold products i and i + 1 together.
    held = spark.range(2000).selectExpr("id AS customer_id", "explode(array(id % 1000 * 2, id % 1000 * 2 + 1)) AS p") \
                .selectExpr("customer_id", "format_string('%04d', p) AS product")
    rules = bk.association_rules(held, 2).collect()
    assert len(rules) == 1000
    assert {(r.n_both, r.support_pct, r.confidence_a_to_b_pct, r.lift) for r in rules} == {(2, 0.1, 100.0, 1000.0)}


def test_lift_of_very_many_customers(spark):
    n = 3_000_000_000
    row = spark.range(1).select(bk._exact_lift(*[F.lit(x) for x in (n, 2 * n, n, 2 * n)]).alias("lift"))
    assert row.first().lift == 1.0


def test_order_of_first_purchases_by_hand(spark):
    starts = [(1, "A", D(2020, 1, 1)), (1, "B", D(2021, 1, 1)), (1, "B", D(2019, 1, 1)),
              (2, "A", D(2023, 1, 1)), (2, "B", D(2023, 1, 1)), (2, None, D(2018, 1, 1)),
              (3, "A", D(2023, 1, 1)), (3, "B", D(2023, 6, 1)), (4, "A", D(2023, 1, 1)), (4, "B", None)]
    contract = frame(spark, "contract", [dict(customer_id=c, product_family=f, valid_from=d) for c, f, d in starts])
    catalogue = frame(spark, "catalogue_item", [dict(item_id=1, launch_date=D(2022, 1, 1))])
    rows = {r.cohort: tuple(r)[1:] for r in bk.ladder_test(contract, catalogue).collect()}
    assert rows == {"all": ("A", "B", 3, 1, 1, 1), "post_launch": ("A", "B", 2, 1, 0, 1)}


def test_cancelled_contracts_are_no_realised_value(spark):
    contract = frame(spark, "contract", [
        dict(customer_id=1, product_key="P", contract_status=s, valid_from=D(2023, 2, 1), contract_value=Decimal(v))
        for s, v in (("confirmed", 10), ("cancelled", 90))])
    rows = val.realised_value(contract, "2023-01-01", "2024-01-01").collect()
    assert [(r.entity_id, r.realised) for r in rows] == [(1, 10)]


def test_planted_leaks_are_found(spark):
    activity = frame(spark, "crm_activity", [
        dict(activity_id=1, entity_id=1, activity_date=D(2022, 5, 1), loaded_at=TS(2022, 5, 2)),
        dict(activity_id=2, entity_id=1, activity_date=D(2023, 5, 1), loaded_at=TS(2023, 5, 2)),
        dict(activity_id=3, entity_id=2, activity_date=D(2022, 8, 1), loaded_at=TS(2022, 8, 2))])
    lines = frame(spark, "order_line", [
        dict(entity_id=3, product_family="OTHER", order_date=D(2023, 2, 1)),
        dict(entity_id=2, product_family="PLANNER", order_date=D(2022, 6, 1))])
    schema = ("entity_id long, freeze_date date, contact_count long, other_products_owned long, is_converted int, "
              "flag int")
    fz = D(2023, 1, 1)
    labels = "entity_id long, converted_on date, y_train int, y_holdout int, holdout_eligibility string"

    def audit(features, known):
        rows = feat.leakage_audit(spark.createDataFrame(features, schema), spark.createDataFrame(known, labels),
                                  activity, lines, "2023-01-01", "PLANNER", ["flag"]).collect()
        return {r.check: r["count"] for r in rows if r.verdict == "LEAK"}

    clean = [(1, fz, 1, 0, 0, 1), (2, fz, 1, 0, 1, 1), (3, fz, 0, 0, 0, 0)]
    out = "exclude_already_customer"
    assert audit(clean, [(1, None, 0, 0, "scoreable"), (2, D(2022, 9, 1), 1, 0, out)]) == {}
    # Entity 1 counts the later contact, 3 the later order; 2 was contacted after it converted
    # and is scored in the holdout although it is a customer.
    leaking = [(1, fz, 2, 0, 0, 1), (2, fz, 1, 0, 1, 1), (3, fz, 0, 1, 0, 0)]
    assert audit(leaking, [(2, D(2022, 7, 1), 1, 0, "scoreable")]) == {
        "contacts_dated_after_freeze": 1, "orders_dated_after_freeze": 1, "contacts_after_conversion": 1,
        "train_holdout_window_overlap": 1}


def test_clusters_that_do_not_settle_are_refused(spark):
    from bizlens.operators import clusters as cl
    rows = spark.createDataFrame([([0.0],), ([1.0],), ([5.0],)], "f array<double>")
    with pytest.raises(RuntimeError, match="not converged"):
        cl.kmeans_fixed_point(rows, "f", 2, max_rounds=0)
