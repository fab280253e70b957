"""Propensity modelling: exact AUC, cross-validation, calibration, ranking and profiles."""

from __future__ import annotations

import math
from typing import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.functions.common import exact_pct, lit_date, round_half_away, with_totals
from bizlens.functions.quantiles import exact_percentiles
from bizlens.functions.ranking import global_row_number, prefix_sums, tile_of
from bizlens.operators.regression import LogisticFit, Specification, fit_logistic
from bizlens.session import cut_lineage


def two_sided_p(z: float | None) -> float | None:
    """Two-sided normal tail probability ``erfc(|z| / sqrt(2))``."""
    return None if z is None else math.erfc(abs(z) / math.sqrt(2.0))


# --- exact AUC ---------------------------------------------------------------------------

def exact_auc(scored: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Mann-Whitney AUC with ties counting one half, per group of ``by``.

    NULL when a group has no positives or no negatives.
    """
    y = F.col(label).cast("int")
    return auc_of_counts(scored.filter(F.col(score).isNotNull() & y.isNotNull()).select(
        *by, F.col(score).alias("score"), y.alias("positives"), F.lit(1).alias("n")), by)


def auc_of_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """`exact_auc` of rows that are counted already: ``score``, its ``positives`` and rows ``n``.

    Counts are first added up per score; a distributed prefix sum over the distinct scores
    gives, for each score, the negatives ranked below it.
    """
    counts = counts.groupBy(*by, F.col("score").alias("__s")).agg(
        F.sum("positives").alias("__p"), F.sum(F.col("n") - F.col("positives")).alias("__n"))
    counts = prefix_sums(counts, [("__s", False)], "__n", "__below", partition_by=by)
    agg = (counts.groupBy(*by)
                 .agg(F.coalesce(F.sum("__p"), F.lit(0)).alias("n_positive"),
                      F.coalesce(F.sum("__n"), F.lit(0)).alias("n_negative"),
                      F.sum(F.col("__p") * (F.col("__below") + F.col("__n") * 0.5)).alias("__w")))
    auc = F.when((F.col("n_positive") == 0) | (F.col("n_negative") == 0), None).otherwise(
        F.col("__w") / (F.col("n_positive").cast("double") * F.col("n_negative")))
    return agg.select(*by, (F.col("n_positive") + F.col("n_negative")).cast("long").alias("n_scored"),
                      F.col("n_positive").cast("long"), F.col("n_negative").cast("long"),
                      auc.alias("auc"))


def fold_of(key: str, k: int) -> Column:
    """Deterministic fold 1..k from a hash of the key."""
    return (F.pmod(F.xxhash64(F.col(key)), F.lit(k)) + 1).cast("int")


def fit_with_folds(df: DataFrame, key: str, label: str, spec: Specification, k: int = 5) -> LogisticFit:
    """Fit a specification to all rows and, for cross-validation, without each of ``k`` folds."""
    return fit_logistic(df, label, spec, fold_of(key, k), k)


def validation_aucs(fit: LogisticFit) -> DataFrame:
    """AUC of the model on its own rows and the mean over folds of the AUC on the rows left out.

    Columns: ``metric`` (``in_sample``, ``cross_validated``), ``n_rows``, ``n_positive``, ``auc``.
    """
    folds = cut_lineage(auc_of_counts(fit.scored_counts(), ["fold"]))
    metric = F.when(F.col("fold") == 0, "in_sample").otherwise("cross_validated")
    return folds.groupBy(metric.alias("metric")).agg(
        F.sum("n_scored").cast("long").alias("n_rows"), F.sum("n_positive").cast("long").alias("n_positive"),
        F.avg("auc").alias("auc"))


def cross_validated_auc(df: DataFrame, key: str, label: str, spec: Specification, k: int = 5) -> DataFrame:
    """AUC of each held-out fold after fitting on the other folds, plus their mean (fold 0)."""
    counts = fit_with_folds(df, key, label, spec, k).scored_counts().filter("fold > 0")
    folds = cut_lineage(auc_of_counts(counts, ["fold"]).select(
        "fold", F.col("n_scored").alias("n_rows"), "n_positive", "auc"))
    mean = folds.agg(F.lit(0).alias("fold"), F.sum("n_rows").cast("long").alias("n_rows"),
                     F.sum("n_positive").cast("long").alias("n_positive"),
                     F.avg("auc").alias("auc"))
    return folds.unionByName(mean).select(F.col("fold").cast("int"), "n_rows", "n_positive", "auc")


# --- calibration, ranking, profiles -------------------------------------------------------

def stored_scores(scores: DataFrame, model_version: str, product_key: str,
                  freeze: str) -> DataFrame:
    """One stored score per entity for a model, product and freeze date (copies removed)."""
    return (scores.filter((F.col("model_version") == model_version)
                          & (F.col("product_key") == product_key)
                          & (F.col("freeze_date") == lit_date(freeze)))
                  .select("entity_id", "score")
                  .dropDuplicates(["entity_id"]))


def calibration_table(scored: DataFrame, score: str, label: str, key: str,
                      buckets: int = 10) -> DataFrame:
    """Decile table: decile 1 holds the highest scores; NTILE sizes without one partition."""
    data = scored.filter(F.col(score).isNotNull())
    ranked = global_row_number(data, [(score, True), (key, False)], "__r")
    ranked = with_totals(ranked, data.agg(F.count(F.lit(1)).alias("__total")))
    ranked = ranked.withColumn("score_decile", tile_of("__r", "__total", buckets))
    agg = (ranked.groupBy("score_decile")
                 .agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("__mp"),
                      F.avg(F.col(label).cast("double")).alias("__or"),
                      F.sum(F.col(label)).alias("__pos")))
    return agg.select("score_decile", "n", round_half_away("__mp", 4).alias("mean_predicted"),
                      round_half_away("__or", 4).alias("observed_rate"),
                      F.when(F.col("__pos") > 0, round_half_away(F.col("__mp") / F.col("__or"), 2))
                       .alias("over_prediction_factor"))


def rank_call_list(population: DataFrame, scores: DataFrame, key: str = "entity_id") -> DataFrame:
    """Number every prospect by score (NULL last), then key; a gap-free total order."""
    j = population.join(scores, key, "left")
    return global_row_number(j, [("score", True), (key, False)], "call_rank")


def whitespace(call_list: DataFrame, activity: DataFrame, top_n: int, dormant_days: int,
               as_of: str) -> DataFrame:
    """Top prospects split into never contacted, dormant and recently active."""
    top = call_list.filter(F.col("call_rank") <= top_n).select("call_rank", "entity_id")
    last = (activity.filter(F.col("activity_date") <= lit_date(as_of))
                    .join(top.select("entity_id"), "entity_id", "left_semi")
                    .groupBy("entity_id").agg(F.max("activity_date").alias("last_contact_date")))
    out = top.join(last, "entity_id", "left")
    cls = (F.when(F.col("last_contact_date").isNull(), "never_contacted")
            .when(F.col("last_contact_date") < F.date_sub(lit_date(as_of), dormant_days), "dormant")
            .otherwise("active"))
    return out.select("call_rank", "entity_id", "last_contact_date", cls.alias("whitespace_class"))


def score_sanity(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Score distribution of known customers against everyone else."""
    j = scores.filter(F.col("score").isNotNull()).join(labels.select("entity_id", "y_train"),
                                                       "entity_id")
    j = j.withColumn("group", F.when(F.col("y_train") == 1, "customer").otherwise("non_customer"))
    base = j.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"))
    pct = exact_percentiles(j, ["group"], "score", {"p10": 0.1, "p50": 0.5, "p90": 0.9})
    return base.join(pct, "group").select("group", "n", "mean_score", "p10", "p50", "p90")


def segment_win_profile(labels: DataFrame, entity: DataFrame,
                        segment: str = "legal_form_code") -> DataFrame:
    """Holdout conversion rate and share of all holdout wins per segment."""
    j = (labels.filter(F.col("holdout_eligibility") == "scoreable")
               .join(entity.select("entity_id", segment), "entity_id"))
    per = j.groupBy(segment).agg(F.count(F.lit(1)).alias("n_scoreable"),
                                 F.sum("y_holdout").cast("long").alias("wins"))
    total = per.agg(F.sum("wins").alias("__all"))
    return (with_totals(per, total)
            .select(segment, "n_scoreable", "wins",
                    exact_pct("wins", "n_scoreable").alias("conversion_rate_pct"),
                    exact_pct("wins", "__all").alias("share_of_wins_pct")))


def compare_customer_bases(base_a: DataFrame, base_b: DataFrame, members: DataFrame) -> DataFrame:
    """Overlap of two customer bases, a segment's share in each, pooled two-proportion z-test.

    ``base_a``/``base_b``: one ``entity_id`` per customer. ``members``: entity ids of the
    segment.
    """
    seg = members.select("entity_id").distinct().withColumn("__seg", F.lit(1))
    a = base_a.select("entity_id").distinct().withColumn("__a", F.lit(1))
    b = base_b.select("entity_id").distinct().withColumn("__b", F.lit(1))
    j = a.join(b, "entity_id", "full_outer").join(seg, "entity_id", "left")
    agg = j.agg(F.count(F.col("__a")).alias("n_a"), F.count(F.col("__b")).alias("n_b"),
                F.count(F.when(F.col("__a").isNotNull() & F.col("__b").isNotNull(), 1))
                 .alias("n_shared"),
                F.count(F.when(F.col("__a").isNotNull() & F.col("__seg").isNotNull(), 1))
                 .alias("seg_a"),
                F.count(F.when(F.col("__b").isNotNull() & F.col("__seg").isNotNull(), 1))
                 .alias("seg_b"))
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    sa = F.when(na > 0, F.col("seg_a") / na)
    sb = F.when(nb > 0, F.col("seg_b") / nb)
    p = (F.col("seg_a") + F.col("seg_b")) / (na + nb)
    z = F.when((na > 0) & (nb > 0) & (p > 0) & (p < 1),
               (sa - sb) / F.sqrt(p * (1 - p) * (1 / na + 1 / nb)))
    # One aggregated row: its p-value is computed on the driver from z.
    row = agg.select("n_a", "n_b", "n_shared", "seg_a", "seg_b", sa.alias("share_a"),
                     sb.alias("share_b"), z.alias("z")).first()
    spark = base_a.sparkSession
    return spark.createDataFrame(
        [(*row, two_sided_p(row["z"]))],
        "n_a bigint, n_b bigint, n_shared bigint, seg_a bigint, seg_b bigint, share_a double, "
        "share_b double, z double, p_value double")


def variance_inflation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """VIF per feature: diagonal of the inverse Pearson correlation matrix.

    The p x p covariances come from one distributed aggregate; only that small matrix is
    inverted on the driver. Constant features get NULL and leave the matrix; a singular
    matrix gives NULL for every feature.
    """
    spark = df.sparkSession
    names = list(features)
    exprs = [F.stddev_pop(F.col(c).cast("double")).alias(f"sd{i}") for i, c in enumerate(names)]
    exprs += [F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"c{i}_{j}")
              for i, a in enumerate(names) for j, b in enumerate(names) if i < j]
    row = df.agg(*exprs).first()
    sd = [row[f"sd{i}"] for i in range(len(names))]
    keep = [i for i, s in enumerate(sd) if s is not None and s > 0]
    vif = {c: None for c in names}
    if keep:
        m = np.eye(len(keep))
        for x, i in enumerate(keep):
            for y, j in enumerate(keep):
                if x < y:
                    a, b = min(i, j), max(i, j)
                    m[x, y] = m[y, x] = row[f"c{a}_{b}"] / (sd[i] * sd[j])
        if np.linalg.matrix_rank(m) == len(keep) and np.linalg.cond(m) < 1e12:
            inv = np.linalg.inv(m)
            for x, i in enumerate(keep):
                vif[names[i]] = float(inv[x, x])
    return spark.createDataFrame([(c, vif[c]) for c in names], "feature string, vif double")
