"""Jobs for the propensity workflow: features, conversions, labels and pre-fit checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.operators import features as feat
from bizlens.session import cut_lineage
from bizlens.sources.tables import Tables

FREEZE = "2023-01-01"
EVAL_END = "2024-01-01"
FAMILY = "PLANNER"
AS_OF = "2024-06-30"
MIN_EVIDENCE_DATE = "1995-01-01"


def propensity_feature_build(spark: SparkSession, data_dir: str, freeze: str = FREEZE,
                             family: str = FAMILY) -> DataFrame:
    """Feature and label snapshot per eligible register entity at ``freeze``."""
    t = Tables(spark, data_dir)
    return feat.propensity_features(t.register_entity, t.municipality, t.crm_activity,
                                    t.order_line, freeze, family)


def conversion_evidence(spark: SparkSession, data_dir: str, family: str = FAMILY,
                        min_date: str = MIN_EVIDENCE_DATE, as_of: str = AS_OF) -> DataFrame:
    """Credible conversion evidence rows (entity, channel, date) from the channel systems."""
    return feat.conversion_evidence(Tables(spark, data_dir).contract, family, min_date, as_of)


def conversion_date_resolution(spark: SparkSession, data_dir: str, family: str = FAMILY,
                               min_date: str = MIN_EVIDENCE_DATE,
                               as_of: str = AS_OF) -> DataFrame:
    """Earliest credible conversion date per entity across the four channel systems."""
    return feat.resolve_conversion_dates(
        conversion_evidence(spark, data_dir, family, min_date, as_of))


def single_channel_bias(spark: SparkSession, data_dir: str, family: str = FAMILY,
                        min_date: str = MIN_EVIDENCE_DATE, as_of: str = AS_OF) -> DataFrame:
    """How often each channel alone would date a conversion too late."""
    evidence = conversion_evidence(spark, data_dir, family, min_date, as_of)
    return feat.single_channel_bias(evidence, feat.resolve_conversion_dates(evidence))


def out_of_time_labels(spark: SparkSession, data_dir: str, freeze: str = FREEZE,
                       eval_end: str = EVAL_END, family: str = FAMILY,
                       as_of: str = AS_OF) -> DataFrame:
    """Training and holdout labels for the population at ``freeze``."""
    population = propensity_feature_build(spark, data_dir, freeze, family)
    conversions = conversion_date_resolution(spark, data_dir, family, MIN_EVIDENCE_DATE, as_of)
    return feat.out_of_time_labels(population, conversions, freeze, eval_end)


def holdout_power_check(spark: SparkSession, data_dir: str, freeze: str = FREEZE,
                        eval_end: str = EVAL_END, min_events: int = 50) -> DataFrame:
    """Whether the holdout has enough positive events for a meaningful AUC."""
    return feat.holdout_power(out_of_time_labels(spark, data_dir, freeze, eval_end), min_events)


def parameter_budget(spark: SparkSession, data_dir: str, freeze: str = FREEZE,
                     family: str = FAMILY, n_params: int = 22) -> DataFrame:
    """Parameters the positive events support at about ten events each."""
    return feat.parameter_budget(propensity_feature_build(spark, data_dir, freeze, family),
                                 "is_converted", n_params)


#: 0/1 indicators screened for near-duplicates before fitting.
SCREENED_INDICATORS = ("is_public_sector", "is_municipal", "is_education", "ever_refused",
                       "never_contacted", "public_admin")


def collinearity_screen(spark: SparkSession, data_dir: str, freeze: str = FREEZE) -> DataFrame:
    """Pearson r for every pair of candidate indicators (public administration is group 84)."""
    from pyspark.sql import functions as F
    df = propensity_feature_build(spark, data_dir, freeze).withColumn(
        "public_admin", F.when(F.col("industry_group") == "84", 1).otherwise(0))
    return feat.collinearity_screen(df, SCREENED_INDICATORS)


def collapse_rare_levels(spark: SparkSession, data_dir: str, freeze: str = FREEZE,
                         column: str = "industry_group", min_events: int = 10) -> DataFrame:
    """Class balance per industry group, merging groups with too few positives."""
    return feat.collapse_rare_levels(propensity_feature_build(spark, data_dir, freeze), column,
                                     "is_converted", min_events)


#: Candidate features for the reduced specification, each treated as categorical.
BUDGET_CANDIDATES = ("legal_form_code", "industry_group", "employee_band", "territory_id",
                     "is_public_sector", "is_municipal", "is_education", "ever_refused",
                     "never_contacted")


def select_within_budget(spark: SparkSession, data_dir: str, freeze: str = FREEZE) -> DataFrame:
    """Rank candidates by chi-square and spend the parameter budget top-down."""
    features = propensity_feature_build(spark, data_dir, freeze)
    budget = feat.parameter_budget(features)
    return feat.select_within_budget(features, BUDGET_CANDIDATES, "is_converted", budget)


def dedupe_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register entities with case and padding duplicates collapsed to the lowest id."""
    return feat.dedupe_entities(Tables(spark, data_dir).register_entity)


def stale_flag_audit(spark: SparkSession, data_dir: str, family: str = FAMILY,
                     as_of: str = AS_OF) -> DataFrame:
    """Stored CRM customer flag against the label rebuilt from confirmed orders."""
    t = Tables(spark, data_dir)
    return feat.stale_flag_audit(t.register_entity, t.order_line, family, as_of)


def territory_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities' region code against the territory resolved through municipalities."""
    t = Tables(spark, data_dir)
    return feat.territory_mismatch_audit(t.register_entity, t.municipality)


def leakage_audit(spark: SparkSession, data_dir: str, freeze: str = FREEZE,
                  eval_end: str = EVAL_END) -> DataFrame:
    """Findings of label leakage into the feature snapshot."""
    t = Tables(spark, data_dir)
    features = cut_lineage(propensity_feature_build(spark, data_dir, freeze))
    conversions = conversion_date_resolution(spark, data_dir)
    labels = feat.out_of_time_labels(features, conversions, freeze, eval_end)
    return feat.leakage_audit(features, labels, t.crm_activity, t.order_line, freeze, FAMILY)
