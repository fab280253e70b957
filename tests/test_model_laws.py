"""Fits, ranks and sketches checked against brute force, NumPy or their stated laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bizlens.functions.ranking import global_row_number
from bizlens.operators import modelling as md
from bizlens.operators import regression as rg
from bizlens.plans import codebook as cplan
from bizlens.plans import modelling as mplan
from bizlens.plans import usage as uplan
from bizlens.sources.tables import Tables


def irls(x: np.ndarray, y: np.ndarray, iters: int = 100) -> np.ndarray:
    """Plain Newton-Raphson for unpenalized logistic regression (x includes the intercept)."""
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ beta))
        w = p * (1 - p)
        step = np.linalg.solve(x.T @ (x * w[:, None]), x.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def dense_design(fit, rows) -> tuple[np.ndarray, np.ndarray]:
    """The fitted columns and the labels of the rows that were not set aside."""
    design, state = fit.model.design, fit.model.state
    pdf = rows.select(*rg._model_columns(design.spec), F.col(mplan.LABEL).alias("y")).toPandas()
    codes, values = design.encode(pdf)
    x = np.zeros((len(pdf), len(design.terms)))
    for slot in range(codes.shape[1]):
        x[np.arange(len(pdf)), codes[:, slot]] += values[:, slot]
    free = np.isnan(state.outcomes(codes, values))
    return x[free][:, state.fitted], pdf["y"].to_numpy(float)[free]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("spec", ["SPECIFICATION", "FULL_SPECIFICATION"])
def test_logistic_fit_is_the_maximum_likelihood_solution(spark, data_root, folder, spec):
    spec, rows = getattr(mplan, spec), mplan.full_model_features(mplan._features(spark, f"{data_root}/{folder}"))
    fit = rg.fit_logistic(rows, mplan.LABEL, spec)
    x, y = dense_design(fit, rows)
    assert np.linalg.matrix_rank(x / np.linalg.norm(x, axis=0)) == x.shape[1]
    with np.errstate(over="ignore"):
        p = 1 / (1 + np.exp(-x @ fit.model.state.beta[fit.model.state.fitted]))
    assert np.abs(x.T @ (y - p)).max() < 1e-4 * max(1, y.sum())
    if spec == mplan.SPECIFICATION:
        assert list(fit.model.coefficients().values()) == pytest.approx(list(irls(x, y)), rel=1e-4, abs=1e-6)
    table = {r.term: r for r in fit.model.terms(spark).collect()}
    for t, fitted in zip(fit.model.design.terms, fit.model.state.fitted):
        if not fit.model.design.is_reference(t):
            assert (table[t.name].coefficient is not None) == fitted


def test_is_public_sector_is_aliased_with_legal_forms(spark, sf001):
    fit = mplan.fit_propensity_model(spark, sf001)
    assert "is_public_sector" not in fit.model.coefficients()


def test_exact_auc_matches_pair_count(spark, sf001):
    t = Tables(spark, sf001)
    scores = md.stored_scores(t.score_snapshot, "planner-v7", "PLANNER-CORE-1", "2023-01-01")
    scores = scores.filter(F.col("score").isNotNull()).withColumn(
        "y", (F.xxhash64("entity_id") % 5 == 0).cast("int"))
    pdf = scores.toPandas()
    pos = pdf[pdf.y == 1].score.to_numpy()
    neg = pdf[pdf.y == 0].score.to_numpy()
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert md.exact_auc(scores, "score", "y").first().auc == pytest.approx(wins / (len(pos) * len(neg)))


def test_cross_validation_laws(spark, sf001):
    rows = {r.fold: r for r in mplan.cross_validated_auc(spark, sf001).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5]
    assert sum(rows[f].n_rows for f in range(1, 6)) == rows[0].n_rows
    assert all(0 <= rows[f].auc <= 1 for f in range(1, 6))
    assert rows[0].auc == pytest.approx(np.mean([rows[f].auc for f in range(1, 6)]))


def test_vif_is_diagonal_of_inverse_correlation(spark, sf001):
    got = {r.feature: r.vif for r in mplan.variance_inflation(spark, sf001).collect()}
    pdf = mplan._features(spark, sf001).select(*mplan.VIF_FEATURES).toPandas().astype(float)
    keep = [c for c in mplan.VIF_FEATURES if pdf[c].std() > 0]
    inv = np.linalg.inv(np.corrcoef(pdf[keep].to_numpy().T))
    for i, c in enumerate(keep):
        assert got[c] == pytest.approx(inv[i, i], rel=1e-6)


def test_value_model_r2_matches_least_squares_and_ceiling(spark, sf001):
    got = {r.spec: r for r in mplan.value_model_fit(spark, sf001).collect()}
    pdf = (mplan.first_contract_values(spark, sf001).filter(F.col("contract_value") > 0)
           .toPandas())
    pdf["employee_band"] = pdf["employee_band"].fillna("null")
    for spec, y in (("levels", pdf.contract_value.astype(float)),
                    ("logs", np.log(pdf.contract_value.astype(float)))):
        x = np.column_stack([np.ones(len(pdf))] + [
            (pdf[c] == lv).to_numpy(float) for c in ("legal_form_code", "employee_band")
            for lv in pdf[c].value_counts().index[1:]])
        beta, *_ = np.linalg.lstsq(x, y.to_numpy(), rcond=None)
        resid = y.to_numpy() - x @ beta
        r2 = 1 - resid @ resid / ((y - y.mean()) ** 2).sum()
        assert got[spec].r2 == pytest.approx(r2, abs=1e-6)
    values = mplan.first_contract_values(spark, sf001).filter(F.col("contract_value") > 0)
    from bizlens.operators import value as val
    ceiling = val.explained_variance_ceiling(values, mplan.VALUE_DIMS).first().ceiling
    assert got["levels"].r2 <= ceiling + 1e-9


def test_two_proportion_test(spark, sf001):
    r = mplan.compare_customer_bases(spark, sf001).first()
    p = (r.seg_a + r.seg_b) / (r.n_a + r.n_b)
    z = (r.seg_a / r.n_a - r.seg_b / r.n_b) / math.sqrt(p * (1 - p) * (1 / r.n_a + 1 / r.n_b))
    assert r.z == pytest.approx(z) and r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))


def _kmeans_laws(assigned, features_pdf, key, k):
    """Every cluster non-empty, centroid = mean of members, each row nearest its own."""
    pdf = assigned.merge(features_pdf, on=key)
    x = np.vstack(pdf["__f"].to_numpy())
    assert sorted(pdf.cluster.unique()) == list(range(k))
    centers = np.vstack([x[pdf.cluster.to_numpy() == c].mean(axis=0) for c in range(k)])
    d = np.sqrt(((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2))
    own = d[np.arange(len(x)), pdf.cluster.to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-6)
    assert np.allclose(own, pdf.distance.to_numpy(), atol=1e-6)


def test_persona_kmeans_laws(spark, sf001):
    from bizlens.operators import baskets as bk
    from bizlens.operators import clusters as cl
    t = Tables(spark, sf001)
    products = mplan._core_products(t)
    held = bk.holdings(t.contract, t.catalogue_item, "2024-06-30")
    assigned, profiles = cl.customer_personas(held, t.register_entity, products, 6)
    raw = cl.persona_features(held, t.register_entity, products)
    feats = [f"own_{i}" for i in range(len(products))] + ["size_code", "is_public"]
    z = cl.standardize(raw, feats).withColumn("__f", F.array(*[F.col(f"z_{c}") for c in feats]))
    _kmeans_laws(assigned.toPandas(), z.select("customer_id", "__f").toPandas(), "customer_id", 6)
    table = profiles.toPandas()
    assert set(table.groupby("feature").members.sum()) == {assigned.count()}
    assert set(table.groupby("cluster").feature.count()) == {table.feature.nunique()}
    owners = held.groupBy("product").agg(F.countDistinct("customer_id").alias("n")).toPandas().set_index("product").n
    sums = (table.members * table.mean_value).groupby(table.feature).sum()
    assert all(sums[p] == pytest.approx(n, rel=1e-6) for p, n in owners.items())


def test_status_type_kmeans_laws(spark, sf001):
    from bizlens.operators import clusters as cl
    status = Tables(spark, sf001).account_status
    dims = {"applied_by_role": True, "account_type": False, "sales_stage": False, "outcome": True}
    vectors, _ = cl.status_type_vectors(status, "2019-01-01", "2024-06-30", dims)
    assigned = mplan.cluster_status_types(spark, sf001)
    k = min(7, vectors.count())
    _kmeans_laws(assigned.toPandas(), vectors.toPandas(), "status_type_id", k)


def test_approx_percentiles_within_rank_tolerance(spark, sf001):
    durations = cplan.status_durations(spark, sf001).toPandas()
    approx = cplan.approx_status_duration_percentiles(spark, sf001).toPandas()
    for r in approx.itertuples():
        values = np.sort(durations[durations.status_type_id == r.status_type_id].duration_days)
        n = len(values)
        assert r.record_count == n
        tol = max(1, 0.01 * n)
        for p, v in ((0.5, r.median_days), (0.9, r.p90_days)):
            ranks = np.nonzero(values == v)[0]
            assert len(ranks) and np.min(np.abs(ranks - p * (n - 1))) <= tol


def test_approx_active_users_within_five_percent(spark, sf001):
    approx = uplan.approx_weekly_active_users(spark, sf001).toPandas()
    usage = Tables(spark, sf001).usage_event.dropDuplicates(["event_id"])
    exact = (usage.groupBy("product_key", uplan.us.monday_of("event_ts").alias("week_start"))
                  .agg(F.countDistinct("user_id").alias("exact"), F.count("*").alias("events"))
                  .toPandas())
    m = approx.merge(exact, on=["product_key", "week_start"])
    assert len(m) == len(approx) == len(exact)
    assert (m.events_x == m.events_y).all()
    assert (np.abs(m.active_users - m.exact) <= np.maximum(0, 0.05 * m.exact)).all()


def test_distributed_row_number_equals_window(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    scores = t.score_snapshot.select("entity_id", "product_key", "score").dropDuplicates(
        ["entity_id", "product_key"])
    mine = global_row_number(scores, [("score", True), ("entity_id", False),
                                      ("product_key", False)], "r")
    ref = scores.withColumn("r2", F.row_number().over(Window.orderBy(
        F.col("score").desc_nulls_last(), "entity_id", "product_key")))
    j = mine.join(ref, ["entity_id", "product_key"])
    assert j.count() == scores.count()
    assert j.filter(F.col("r") != F.col("r2")).count() == 0
