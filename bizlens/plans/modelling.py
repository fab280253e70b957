"""Jobs for propensity models, scoring, validation, value models and segmentations."""

from __future__ import annotations

import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.common import exact_pct, lit_date, small_key_list, strip_blanks, with_totals
from bizlens.functions.ranges import has_match_in_range
from bizlens.functions.ranking import global_row_number
from bizlens.operators import baskets as bk
from bizlens.operators import clusters as cl
from bizlens.operators import features as feat
from bizlens.operators import identity as ident
from bizlens.operators import modelling as md
from bizlens.operators import regression as rg
from bizlens.operators import value as val
from bizlens.plans import propensity as prop
from bizlens.session import cut_lineage, run_folder
from bizlens.sources.sinks import overwrite_partition
from bizlens.sources.tables import Tables

FREEZE = prop.FREEZE
EVAL_END = prop.EVAL_END
FAMILY = prop.FAMILY
AS_OF = prop.AS_OF
SCORE_MODEL = "planner-v7"
SCORE_PRODUCT = "PLANNER-CORE-1"

LABEL = "is_converted"

#: The explainable model: legal form and size, sector, contact history and other products.
SPECIFICATION = rg.Specification(
    categorical=("legal_form_code", "employee_band"),
    numeric=("is_public_sector", "never_contacted", "ever_refused", "contact_count", "other_products_owned"))

#: The full model: industry and territory too, with size and territory apart for the public sector.
FULL_SPECIFICATION = rg.Specification(
    categorical=("legal_form_code", "employee_band", "territory_id", "industry_group"),
    numeric=("entity_age_years", "contact_count", "ever_refused", "other_products_owned"),
    interactions=(("employee_band", "is_public_sector"), ("territory_id", "is_public_sector")))


def _features(spark, data_dir, freeze=FREEZE):
    return prop.propensity_feature_build(spark, data_dir, freeze, FAMILY)


def full_model_features(features: DataFrame) -> DataFrame:
    """Features with rare industry groups merged, as the full specification takes them."""
    return feat.merge_rare_levels(features, "industry_group", LABEL)


def fit_propensity_model(spark: SparkSession, data_dir: str, freeze: str = FREEZE) -> rg.LogisticFit:
    """Fit the explainable logistic model on the feature snapshot at ``freeze``."""
    return rg.fit_logistic(_features(spark, data_dir, freeze), LABEL, SPECIFICATION)


def propensity_model_fit(spark: SparkSession, data_dir: str, freeze: str = FREEZE) -> DataFrame:
    """Coefficient table of the logistic propensity model, one row per term."""
    return fit_propensity_model(spark, data_dir, freeze).model.terms(spark)


def _stored_scores(t: Tables, freeze: str = FREEZE) -> DataFrame:
    return md.stored_scores(t.score_snapshot, SCORE_MODEL, SCORE_PRODUCT, freeze)


def _scoreable_holdout(spark, data_dir, freeze=FREEZE, eval_end=EVAL_END) -> DataFrame:
    labels = prop.out_of_time_labels(spark, data_dir, freeze, eval_end)
    return labels.filter(F.col("holdout_eligibility") == "scoreable")


def propensity_auc(spark: SparkSession, data_dir: str, freeze: str = FREEZE,
                   eval_end: str = EVAL_END) -> DataFrame:
    """Exact AUC of the stored scores against the out-of-time holdout labels."""
    t = Tables(spark, data_dir)
    scores = _stored_scores(t, freeze).filter(F.col("score").isNotNull())
    j = scores.join(_scoreable_holdout(spark, data_dir, freeze, eval_end), "entity_id")
    return md.exact_auc(j, "score", "y_holdout")


def holdout_calibration(spark: SparkSession, data_dir: str, freeze: str = FREEZE,
                        eval_end: str = EVAL_END) -> DataFrame:
    """Decile calibration of the stored scores on the scoreable holdout."""
    t = Tables(spark, data_dir)
    j = _stored_scores(t, freeze).join(_scoreable_holdout(spark, data_dir, freeze, eval_end),
                                       "entity_id")
    return md.calibration_table(j, "score", "y_holdout", "entity_id")


def cross_validated_auc(spark: SparkSession, data_dir: str, freeze: str = FREEZE,
                        k: int = 5) -> DataFrame:
    """K-fold cross-validated AUC of the model specification."""
    return md.cross_validated_auc(_features(spark, data_dir, freeze), "entity_id", LABEL, SPECIFICATION, k)


def validated_model(spark: SparkSession, features: DataFrame, labels: DataFrame, spec: rg.Specification,
                    root: str) -> tuple[rg.LogisticModel, DataFrame]:
    """Fit a specification and validate it in sample, by cross-validation and out of time.

    ``labels`` are the out-of-time labels of the same entities. The power check comes first, and
    its verdict stands on every row. The model with its terms is saved below ``root/model``. The
    scores of the scoreable holdout go to ``root/holdout_scores``, one partition per freeze
    date, and the out-of-time AUC is that of the written scores. Returns the model and one row
    per ``metric`` with ``n_rows``, ``n_positive``, ``auc`` and ``power_verdict``.
    """
    features, labels = cut_lineage(features), cut_lineage(labels)
    verdict = feat.holdout_power(labels).first()["power_verdict"]
    fit = md.fit_with_folds(features, "entity_id", LABEL, spec)
    fit.model.save(spark, f"{root}/model")
    holdout = labels.filter(F.col("holdout_eligibility") == "scoreable").select("entity_id", "y_holdout")
    scores = fit.model.score(features.join(holdout, "entity_id")).select("entity_id", "freeze_date", "score", "y_holdout")
    overwrite_partition(scores, f"{root}/holdout_scores", "freeze_date")
    freezes = features.select("freeze_date").distinct()
    written = spark.read.schema(scores.schema).parquet(f"{root}/holdout_scores").join(freezes, "freeze_date", "left_semi")
    out_of_time = md.exact_auc(written, "score", "y_holdout").select(
        F.lit("out_of_time").alias("metric"), F.col("n_scored").alias("n_rows"), "n_positive", "auc")
    aucs = md.validation_aucs(fit).unionByName(out_of_time)
    return fit.model, cut_lineage(aucs.withColumn("power_verdict", F.lit(verdict)))


def validation_row(spark: SparkSession, features: DataFrame, labels: DataFrame, spec: rg.Specification,
                   root: str) -> DataFrame:
    """`validated_model` as one row: size of the training set and the model, and its three AUCs.

    Without any term but the intercept all scores are equal, and every AUC is 0.5.
    """
    model, aucs = validated_model(spark, features, labels, spec, root)
    auc = {m: F.max(F.when(F.col("metric") == m, F.col("auc"))) for m in ("in_sample", "cross_validated", "out_of_time")}
    training = F.col("metric") == "in_sample"
    row = aucs.agg(F.max(F.when(training, F.col("n_rows"))).alias("n_rows"),
                   F.max(F.when(training, F.col("n_positive"))).alias("positives"),
                   F.lit(model.n_parameters).cast("long").alias("n_parameters"),
                   *[c.alias(f"auc_{m}") for m, c in auc.items()], F.max("power_verdict").alias("power_verdict"))
    return row.select("n_rows", "positives", "n_parameters",
                      exact_pct("positives", "n_parameters", 1, scale=1).alias("events_per_parameter"),
                      "auc_in_sample", "auc_cross_validated", "auc_out_of_time", "power_verdict")


def out_of_time_validation(spark: SparkSession, data_dir: str, freeze: str = FREEZE,
                           eval_end: str = EVAL_END, root: str | None = None) -> DataFrame:
    """In-sample, cross-validated and out-of-time AUC side by side, with the power verdict."""
    labels = prop.out_of_time_labels(spark, data_dir, freeze, eval_end)
    return validated_model(spark, _features(spark, data_dir, freeze), labels, SPECIFICATION,
                           root or run_folder(spark, "validation"))[1]


def full_model_validation(spark: SparkSession, data_dir: str, freeze: str = FREEZE, eval_end: str = EVAL_END,
                          root: str | None = None) -> DataFrame:
    """The full specification, interactions included, fitted and validated; one row."""
    labels = prop.out_of_time_labels(spark, data_dir, freeze, eval_end)
    return validation_row(spark, full_model_features(_features(spark, data_dir, freeze)), labels, FULL_SPECIFICATION,
                          root or run_folder(spark, "full_model"))


def holdout_scores(spark: SparkSession, data_dir: str, freeze: str = FREEZE, eval_end: str = EVAL_END,
                   root: str | None = None) -> DataFrame:
    """Model scores of the scoreable holdout, written keyed by entity and freeze date."""
    path = f"{root or run_folder(spark, 'scores')}/holdout_scores"
    features = _features(spark, data_dir, freeze)
    model = rg.fit_logistic(features, LABEL, SPECIFICATION).model
    holdout = _scoreable_holdout(spark, data_dir, freeze, eval_end).select("entity_id", "y_holdout")
    scores = model.score(features.join(holdout, "entity_id")).select("entity_id", "freeze_date", "score", "y_holdout")
    return written_partition(scores, path, freeze)


def written_partition(df: DataFrame, path: str, freeze: str) -> DataFrame:
    """``df`` written below ``path`` in place of its freeze date's earlier rows, and read back."""
    overwrite_partition(df, path, "freeze_date")
    return (df.sparkSession.read.schema(df.schema).parquet(path)
              .filter(F.col("freeze_date") == lit_date(freeze)).select(*df.columns))


def register_rescore(spark: SparkSession, data_dir: str, freeze: str = "2024-01-01", model_path: str | None = None,
                     root: str | None = None) -> DataFrame:
    """Score the whole register as of ``freeze`` with a saved propensity model.

    The model is loaded, never fitted again; only when no ``model_path`` is given, one is first
    fitted at the standard freeze date and saved. Entities with a legal form or size that the
    model has not seen count as the reference level. A rerun replaces the scores of its freeze.
    """
    if model_path is None:
        model_path = run_folder(spark, "model")
        fit_propensity_model(spark, data_dir).model.save(spark, model_path)
    scored = rg.load_model(spark, model_path).score(_features(spark, data_dir, freeze))
    return written_partition(scored.select("entity_id", "freeze_date", "score"),
                             f"{root or run_folder(spark, 'register_scores')}/scores", freeze)


# --- models of other products -----------------------------------------------------------

def catalogued_features(spark: SparkSession, data_dir: str, freeze: str, family: str) -> DataFrame:
    """Feature snapshot with every order line under the catalogue family of its item.

    A renamed product thus keeps its whole history, whatever family it was sold under.
    """
    t = Tables(spark, data_dir)
    lines = ident.with_catalogue_family(t.order_line, t.catalogue_item)
    return feat.propensity_features(t.register_entity, t.municipality, t.crm_activity, lines, freeze, family)


def renamed_product_model(spark: SparkSession, data_dir: str, family: str = "ARCHIVE", freeze: str = FREEZE,
                          eval_end: str = EVAL_END, root: str | None = None) -> DataFrame:
    """The explainable model for a renamed product, with its history recovered; one row.

    ``positives_as_stored`` is how many conversions the stored families alone would show.
    """
    stored = prop.propensity_feature_build(spark, data_dir, freeze, family).agg(
        F.coalesce(F.sum(LABEL), F.lit(0)).cast("long").alias("positives_as_stored"))
    row = validation_row(spark, catalogued_features(spark, data_dir, freeze, family),
                         prop.out_of_time_labels(spark, data_dir, freeze, eval_end, family), SPECIFICATION,
                         root or run_folder(spark, "renamed_product"))
    return with_totals(row, stored).select("n_rows", "positives_as_stored", *row.columns[1:])


#: Sizes in three tiers, for products with few customers.
SIZE_TIERS = {"0": "0-9", "1-4": "0-9", "5-9": "0-9", "10-19": "10-99", "20-49": "10-99", "50-99": "10-99",
              "100-249": "100+", "250+": "100+"}

#: Candidates of the reduced specification, all categorical.
SMALL_SAMPLE_CANDIDATES = ("legal_form_code", "industry_group", "size_tier", "territory_id", "is_public_sector",
                           "ever_refused", "never_contacted")


def small_sample_model(spark: SparkSession, data_dir: str, family: str = "CONNECT", freeze: str = "2024-01-01",
                       eval_end: str = "2024-07-01", root: str | None = None) -> DataFrame:
    """A reduced model for a product with few customers; one row.

    Conversions are counted first and allow one parameter per ten. Features are then taken by
    the strength of their association until that budget is spent, and only these are fitted.
    """
    tiers = F.create_map(*[F.lit(x) for pair in SIZE_TIERS.items() for x in pair])
    features = feat.merge_rare_levels(prop.propensity_feature_build(spark, data_dir, freeze, family), "industry_group", LABEL)
    features = cut_lineage(features.withColumn("size_tier", F.try_element_at(tiers, F.col("employee_band"))))
    budget = feat.parameter_budget(features)
    ranked = feat.select_within_budget(features, SMALL_SAMPLE_CANDIDATES, LABEL, budget)
    # One row per candidate column.
    chosen = [r["feature"] for r in ranked.filter("selected").orderBy("rank").collect()]
    labels = prop.out_of_time_labels(spark, data_dir, freeze, eval_end, family)
    row = validation_row(spark, features, labels, rg.Specification(categorical=tuple(chosen)),
                         root or run_folder(spark, "small_sample"))
    row = with_totals(row, budget.select(F.col("max_defensible_params").alias("parameter_budget")))
    return row.select("positives", "parameter_budget", F.lit(",".join(chosen)).alias("selected_features"),
                      *[c for c in row.columns if c not in ("n_rows", "positives", "parameter_budget")])


def product_profile_contrast(spark: SparkSession, data_dir: str, flagship: str = FAMILY,
                             siblings: tuple[str, ...] = ("ARCHIVE", "CONNECT"), freeze: str = "2024-01-01") -> DataFrame:
    """Coefficients of sibling products beside the flagship's, with a test of each difference."""
    def terms(family: str) -> DataFrame:
        fit = rg.fit_logistic(catalogued_features(spark, data_dir, freeze, family), LABEL, SPECIFICATION)
        return fit.model.terms(spark).select("term", "coefficient", "std_error")

    base = terms(flagship).select("term", F.col("coefficient").alias("flagship_coefficient"),
                                  F.col("std_error").alias("flagship_error"))
    rows = None
    for family in siblings:
        part = terms(family).withColumn("product_family", F.lit(family))
        rows = part if rows is None else rows.unionByName(part)
    z = (F.col("coefficient") - F.col("flagship_coefficient")) / F.sqrt(
        F.col("std_error") ** 2 + F.col("flagship_error") ** 2)
    both = F.col("coefficient").isNotNull() & F.col("flagship_coefficient").isNotNull()
    compared = rows.join(base, "term").select(
        "product_family", "term", *[F.when(both, F.col(c)).alias(c) for c in ("coefficient", "flagship_coefficient")],
        z.alias("z"))

    @F.pandas_udf("double")
    def tail(values: pd.Series) -> pd.Series:
        return values.map(md.two_sided_p, na_action="ignore")

    return compared.withColumn("p_value", tail("z"))


#: Numeric model features screened for variance inflation.
VIF_FEATURES = ("contact_count", "distinct_owners", "other_products_owned", "is_public_sector",
                "is_municipal", "is_education", "ever_refused", "never_contacted")


def variance_inflation(spark: SparkSession, data_dir: str, freeze: str = FREEZE) -> DataFrame:
    """Variance inflation factor of each numeric model feature."""
    return md.variance_inflation(_features(spark, data_dir, freeze), VIF_FEATURES)


def _base(t: Tables, family: str, as_of: str) -> DataFrame:
    lines = t.order_line.filter((F.col("product_family") == family)
                                & (F.col("order_status") == "confirmed")
                                & (F.col("order_date") <= lit_date(as_of)))
    return t.register_entity.select("entity_id").join(lines.select("entity_id"), "entity_id",
                                                     "left_semi")


def compare_customer_bases(spark: SparkSession, data_dir: str, family_a: str = "PLANNER",
                           family_b: str = "INSIGHT", segment: str = "MUNI",
                           as_of: str = AS_OF) -> DataFrame:
    """Overlap of two product customer bases and a test of one segment's share."""
    t = Tables(spark, data_dir)
    members = t.register_entity.filter(F.col("legal_form_code") == segment).select("entity_id")
    return md.compare_customer_bases(_base(t, family_a, as_of), _base(t, family_b, as_of), members)


def segment_win_profile(spark: SparkSession, data_dir: str, freeze: str = FREEZE,
                        eval_end: str = EVAL_END) -> DataFrame:
    """Holdout conversion rate and share of wins per legal form."""
    t = Tables(spark, data_dir)
    labels = prop.out_of_time_labels(spark, data_dir, freeze, eval_end)
    return md.segment_win_profile(labels, t.register_entity)


def call_list(spark: SparkSession, data_dir: str, freeze: str = FREEZE) -> DataFrame:
    """Every eligible non-customer ranked by stored propensity score."""
    t = Tables(spark, data_dir)
    population = _features(spark, data_dir, freeze).filter(F.col(LABEL) == 0).select(
        "entity_id", "territory_id")
    ranked = md.rank_call_list(population, _stored_scores(t, freeze))
    return ranked.select("call_rank", "entity_id", "score", "territory_id")


def ranking_experiment(spark: SparkSession, data_dir: str, path: str | None = None, salt: str = "ranking") -> DataFrame:
    """Every prospect on the call list in an arm of the test of the ranking, written as a table.

    Neighbours on a territory's list form pairs, and a coin that depends only on the better
    prospect's id and ``salt`` decides which of both is called in list order.
    """
    calls = call_list(spark, data_dir)
    # Territories are few and large, so places are numbered across partitions.
    territory = F.coalesce("territory_id", F.lit(-1))
    placed = global_row_number(calls.withColumn("territory", territory), [("call_rank", False)], "place",
                               partition_by=["territory"])
    pair = F.floor((F.col("place") + 1) / 2).cast("long")
    first = placed.filter("place % 2 = 1").select("territory", pair.alias("pair_number"), F.col("entity_id").alias("first"))
    heads = F.pmod(F.xxhash64(F.lit(salt), "first"), F.lit(2)) == 0
    arms = placed.withColumn("pair_number", pair).join(first, ["territory", "pair_number"]).select(
        "entity_id", "territory_id", "pair_number",
        F.when(heads == (F.col("place") % 2 == 1), "ranking").otherwise("practice").alias("arm"))
    path = path or run_folder(spark, "ranking_experiment")
    arms.write.mode("overwrite").parquet(path)
    return spark.read.schema(arms.schema).parquet(path)


def conversion_forecast(spark: SparkSession, data_dir: str, freeze: str = FREEZE, eval_end: str = EVAL_END) -> DataFrame:
    """Calibrated conversion probability of every scored entity that is still a prospect.

    The calibration is the non-decreasing function of the stored score that fits the holdout's
    outcomes best. It is fitted to one weighted row per distinct score.
    """
    scored = cut_lineage(_stored_scores(Tables(spark, data_dir), freeze).filter(F.col("score").isNotNull()).join(
        _scoreable_holdout(spark, data_dir, freeze, eval_end).select("entity_id", "y_holdout"), "entity_id"))
    rates = scored.groupBy("score").agg(F.avg(F.col("y_holdout").cast("double")).alias("rate"),
                                        F.count(F.lit(1)).cast("double").alias("n"))
    if rates.isEmpty():
        return scored.select("entity_id", "score", F.lit(None).cast("double").alias("conversion_probability"))
    curve = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="n",
                               predictionCol="conversion_probability").fit(rates)
    calibrated = curve.transform(rates).select("score", "conversion_probability")
    return scored.filter("y_holdout = 0").join(calibrated, "score").select("entity_id", "score", "conversion_probability")


def whitespace_prospects(spark: SparkSession, data_dir: str, top_n: int = 1000,
                         dormant_days: int = 365, as_of: str = AS_OF) -> DataFrame:
    """Top of the call list split into never contacted, dormant and active prospects."""
    t = Tables(spark, data_dir)
    return md.whitespace(call_list(spark, data_dir), t.crm_activity, top_n, dormant_days, as_of)


def score_sanity(spark: SparkSession, data_dir: str, freeze: str = FREEZE) -> DataFrame:
    """Score distribution of known customers against everyone else."""
    t = Tables(spark, data_dir)
    labels = prop.out_of_time_labels(spark, data_dir, freeze)
    return md.score_sanity(_stored_scores(t, freeze), labels)


OUTBOUND_KINDS = ("phone", "visit", "mail")


def contact_selection_bias(spark: SparkSession, data_dir: str, start: str = FREEZE,
                           end: str = EVAL_END, lookback_days: int = 365) -> DataFrame:
    """Share of holdout-window wins preceded by an outbound sales contact."""
    t = Tables(spark, data_dir)
    wins = prop.conversion_date_resolution(spark, data_dir).filter(
        (F.col("converted_on") >= lit_date(start)) & (F.col("converted_on") < lit_date(end)))
    outbound = t.crm_activity.filter(F.col("activity_kind").isin(*OUTBOUND_KINDS)).select(
        "entity_id", "activity_date")
    contacted = has_match_in_range(
        wins.select("entity_id", "converted_on"), outbound.withColumnRenamed("entity_id", "a_entity"),
        "entity_id", "entity_id", "a_entity", F.date_sub(F.col("converted_on"), lookback_days),
        F.col("converted_on"), "activity_date", bucket_days=lookback_days)
    agg = (wins.join(contacted.withColumn("__c", F.lit(1)), "entity_id", "left")
               .agg(F.count(F.lit(1)).alias("wins"),
                    F.count(F.col("__c")).alias("wins_with_contact")))
    return agg.withColumn("pct_with_contact", exact_pct("wins_with_contact", "wins"))


# --- value -----------------------------------------------------------------------------

VALUE_DIMS = ("legal_form_code", "employee_band")


def first_contract_values(spark: SparkSession, data_dir: str, family: str = FAMILY) -> DataFrame:
    """Each customer's first confirmed contract of the family with firmographics."""
    t = Tables(spark, data_dir)
    return val.first_contract_values(t.contract, t.register_entity, family)


def value_cell_profile(spark: SparkSession, data_dir: str, family: str = FAMILY) -> DataFrame:
    """Mean and spread of first contract value per sector and size cell."""
    return val.value_cell_profile(first_contract_values(spark, data_dir, family), VALUE_DIMS)


def explained_variance_ceiling(spark: SparkSession, data_dir: str,
                               family: str = FAMILY) -> DataFrame:
    """Most of the contract value variance any model on sector and size can explain."""
    return val.explained_variance_ceiling(first_contract_values(spark, data_dir, family),
                                          VALUE_DIMS)


def value_model_fit(spark: SparkSession, data_dir: str, family: str = FAMILY) -> DataFrame:
    """Least-squares fit of first contract value on sector and size, in levels and logs."""
    values = first_contract_values(spark, data_dir, family).filter(F.col("contract_value") > 0)
    values = values.withColumn("__level", F.col("contract_value").cast("double")) \
                   .withColumn("__log", F.log(F.col("contract_value").cast("double")))
    rows = []
    for spec, target in (("levels", "__level"), ("logs", "__log")):
        n, n_params, r2 = rg.fit_linear(values, target, VALUE_DIMS)
        rows.append((spec, n, n_params, r2))
    return spark.createDataFrame(rows, "spec string, n bigint, n_params bigint, r2 double")


def expected_value_comparison(spark: SparkSession, data_dir: str, freeze: str = FREEZE,
                              eval_end: str = EVAL_END, top_frac: float = 0.1) -> DataFrame:
    """Value captured in the holdout by ranking on P, P x V and V at equal call volume.

    P is the stored next-product score, V the mean first-contract value of the product in
    the customer's sector and size cell from contracts dated before the freeze, and the
    realised value the contracts of that product started in ``[freeze, eval_end)``.
    Candidates are scored customers not holding the product at the freeze.
    """
    t = Tables(spark, data_dir)
    scores = (t.score_snapshot.filter((F.col("model_version") == "nbp-v3")
                                      & (F.col("freeze_date") == lit_date(freeze)))
              .select("entity_id", "product_key", F.col("score").alias("p"))
              .dropDuplicates(["entity_id", "product_key"]))
    scores = scores.join(val.owned_products(t.contract, freeze), ["entity_id", "product_key"],
                         "left_anti")
    cells = t.register_entity.select("entity_id", *VALUE_DIMS)
    ev = val.expected_values(t.contract, t.register_entity, freeze, VALUE_DIMS)
    cand = scores.join(cells, "entity_id", "left")
    cond = [cand["product_key"] == ev["product_key"]] + [
        cand[d].eqNullSafe(ev[d]) for d in VALUE_DIMS]
    cand = cand.join(ev, cond, "left").select(cand["product_key"], cand["entity_id"], "p",
                                              F.col("v"))
    realised = val.realised_value(t.contract, freeze, eval_end)
    cand = cand.join(realised, ["entity_id", "product_key"], "left").withColumn(
        "realised", F.coalesce("realised", F.lit(0)))
    return val.compare_rankings(cand, top_frac)


# --- segmentations -------------------------------------------------------------------

def _core_products(t: Tables) -> list[str]:
    names = t.catalogue_item.filter(F.col("product_layer") == "core").select(
        F.upper(strip_blanks("product_name")).alias("product"))
    return small_key_list(names, "product")


def persona_model(spark: SparkSession, data_dir: str, as_of: str = AS_OF, k: int = 6,
                  seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Persona assignments and per-cluster profiles for current core customers."""
    t = Tables(spark, data_dir)
    held = bk.holdings(t.contract, t.catalogue_item, as_of)
    return cl.customer_personas(held, t.register_entity, _core_products(t), k, seed)


def customer_personas(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Persona cluster and distance to its centroid for each current customer."""
    return persona_model(spark, data_dir, as_of)[0]


def cluster_status_types(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Clusters of status types by how they are used."""
    t = Tables(spark, data_dir)
    return cl.cluster_status_types(t.account_status, "2019-01-01", AS_OF, k)
