"""Fitted, saved and reduced models: hand-made rows, round trips and the jobs built on them."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from bizlens.operators import features as feat
from bizlens.operators import modelling as md
from bizlens.operators import regression as rg
from bizlens.plans import jobs
from bizlens.plans import modelling as mplan
from bizlens.plans import propensity as prop
from bizlens.sources.tables import SchemaError

SPEC = rg.Specification(("form",), ("flag",), (("form", "flag"),))


def rows_of(spark, cells: list[tuple]):
    """(form, flag, rows, positives) spelled out row by row."""
    rows = [(form, flag, int(i < positives)) for form, flag, n, positives in cells for i in range(n)]
    return spark.createDataFrame(rows, "form string, flag int, y int")


def test_saturated_model_gives_the_observed_rates(spark, scratch_dir):
    cells = [("a", 0, 40, 10), ("a", 1, 30, 15), ("b", 0, 20, 4), ("b", 1, 10, 6), (None, 0, 8, 2), (None, 1, 5, 3)]
    fit = rg.fit_logistic(rows_of(spark, cells), "y", SPEC)
    assert fit.model.n_parameters == 6
    assert fit.model.coefficients()["intercept"] == pytest.approx(math.log(10 / 30))
    table = {r.term: r for r in fit.model.terms(spark).collect()}
    assert set(table) == {"intercept", "form=b", "form=null", "flag", "form=b:flag", "form=null:flag"}
    assert table["intercept"].std_error == pytest.approx(math.sqrt(1 / 10 + 1 / 30), rel=1e-6)
    fit.model.save(spark, scratch_dir)
    loaded = rg.load_model(spark, scratch_dir)
    asked = spark.createDataFrame([(form, flag, p / n) for form, flag, n, p in cells] + [("unseen", 1, 0.5), ("a", None, None)],
                                  "form string, flag int, rate double")
    for model in (fit.model, loaded):
        scores = [(r.rate, r.score) for r in model.score(asked).collect()]
        assert all(score == pytest.approx(rate, abs=1e-8) for rate, score in scores[:-1])
        assert 0.25 < scores[-1][1] < 0.5
    with pytest.raises(SchemaError, match="flag"):
        loaded.score(asked.drop("flag"))


def test_terms_without_a_finite_estimate_have_no_figures(spark):
    cells = [("a", 0, 40, 10), ("b", 0, 20, 4), ("c", 0, 6, 0), ("d", 0, 4, 4), ("a", 1, 5, 0), ("b", 1, 5, 0)]
    model = rg.fit_logistic(rows_of(spark, cells), "y", rg.Specification(("form",), ("flag",))).model
    table = {r.term: r for r in model.terms(spark).collect()}
    assert all(table[t].coefficient is None and table[t].std_error is None for t in ("form=c", "form=d", "flag"))
    assert table["form=b"].coefficient == pytest.approx(math.log(4 / 16) - math.log(10 / 30))
    scores = {(r.form, r.flag): r.score for r in model.score(rows_of(spark, cells)).distinct().collect()}
    assert (scores["c", 0], scores["d", 0], scores["b", 1]) == (0.0, 1.0, 0.0)


def test_any_number_of_levels(spark):
    df = spark.range(30_000).select(F.concat(F.lit("v"), F.col("id") % 1500).alias("form"),
                                    (F.xxhash64("id") % 3 == 0).cast("int").alias("y"))
    model = rg.fit_logistic(df, "y", rg.Specification(("form",))).model
    rates = df.groupBy("form").agg(F.avg("y").alias("rate"))
    worst = model.score(rates).agg(F.max(F.abs(F.col("score") - F.col("rate")))).first()[0]
    assert model.n_parameters == 1500 and worst < 1e-6


def test_empty_and_constant_training_rows(spark):
    df = rows_of(spark, [("a", 0, 5, 0), ("b", 1, 5, 0)])
    assert rg.fit_logistic(df.limit(0), "y", SPEC).model.n_parameters == 0
    model = rg.fit_logistic(df, "y", SPEC).model
    assert model.score(df).agg(F.max("score")).first()[0] < 0.2


def test_full_model_is_one_consistent_row(spark, sf001, scratch_dir):
    row = mplan.full_model_validation(spark, sf001, root=scratch_dir).collect()
    features = mplan._features(spark, sf001)
    assert len(row) == 1 and row[0].n_rows == features.count()
    assert row[0].positives == features.filter("is_converted = 1").count()
    assert row[0].events_per_parameter == math.floor(10 * row[0].positives / row[0].n_parameters + 0.5) / 10
    model = rg.load_model(spark, os.path.join(scratch_dir, "model"))
    again = md.exact_auc(model.score(mplan.full_model_features(features)), "score", "is_converted").first().auc
    assert row[0].auc_in_sample == pytest.approx(again)
    written = spark.read.parquet(os.path.join(scratch_dir, "holdout_scores"))
    assert row[0].auc_out_of_time == md.exact_auc(written, "score", "y_holdout").first().auc


def test_rescoring_the_old_snapshot_repeats_the_refresh(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "model")
    jobs.save_propensity_model(spark, sf001, path)
    calls = jobs.propensity_refresh(spark, sf001).select("entity_id", F.col("score").alias("fresh"))
    root = os.path.join(scratch_dir, "scores")
    old = mplan.register_rescore(spark, sf001, "2023-01-01", path, root)
    rows = prop.propensity_feature_build(spark, sf001, "2024-01-01").count()
    both = calls.join(old, "entity_id")
    assert both.count() == calls.count() > 0
    assert both.agg(F.max(F.abs(F.col("fresh") - F.col("score")))).first()[0] < 1e-9
    for _ in range(2):
        assert mplan.register_rescore(spark, sf001, "2024-01-01", path, root).count() == rows
    assert spark.read.parquet(f"{root}/scores").count() == old.count() + rows


def test_small_sample_model_spends_its_budget(spark, data_root):
    row = mplan.small_sample_model(spark, f"{data_root}/sf0.1").first()
    assert row.parameter_budget == row.positives // 10
    assert 1 <= row.n_parameters <= row.parameter_budget + 1
    nothing = mplan.small_sample_model(spark, f"{data_root}/sf0.001", freeze="2017-01-01").first()
    assert nothing.selected_features == "" and nothing.n_parameters == 1
    assert {nothing.auc_in_sample, nothing.auc_cross_validated, nothing.auc_out_of_time} <= {0.5, None}


def test_renamed_product_recovers_its_history(spark, sf001):
    row = mplan.renamed_product_model(spark, sf001).first()
    assert row.positives > row.positives_as_stored
    assert row.positives == mplan.catalogued_features(spark, sf001, "2023-01-01", "ARCHIVE").filter("is_converted = 1").count()


def test_contrast_has_the_same_terms_for_each_sibling(spark, sf001):
    rows = mplan.product_profile_contrast(spark, sf001).collect()
    terms = {f: {r.term for r in rows if r.product_family == f} for f in ("ARCHIVE", "CONNECT")}
    assert terms["ARCHIVE"] == terms["CONNECT"] and "intercept" in terms["ARCHIVE"]
    assert all((r.coefficient is None) == (r.flagship_coefficient is None) for r in rows)
    assert all(0 <= r.p_value <= 1 for r in rows if r.z is not None)


def test_merged_levels_keep_their_rows(spark):
    df = spark.createDataFrame([("a", 1)] * 10 + [("b", 0)] * 3 + [(None, 1)] * 2, "g string, y int")
    counts = {r.g: r["count"] for r in feat.merge_rare_levels(df, "g", "y").groupBy("g").count().collect()}
    assert counts == {"a": 10, "__other__": 3, "__missing__": 2}
