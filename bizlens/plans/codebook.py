"""Jobs profiling the account-status codebook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators import codebook as cb
from bizlens.session import run_folder
from bizlens.sources.sinks import publish_tables
from bizlens.sources.tables import Tables

WINDOW_START = "2019-01-01"
AS_OF = "2024-06-30"
CODEBOOK_SIZE = 74
SCHEME_DIMENSIONS = ("applied_by_role", "account_type", "sales_stage", "outcome")


def _durations(spark, data_dir, window_start=WINDOW_START, as_of=AS_OF):
    return cb.status_durations(Tables(spark, data_dir).account_status, window_start, as_of)


def status_durations(spark: SparkSession, data_dir: str, window_start: str = WINDOW_START,
                     as_of: str = AS_OF) -> DataFrame:
    """Duration of every status record, open records running to ``as_of``."""
    return _durations(spark, data_dir, window_start, as_of)


def codebook_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage profile and duration tier of each legacy status type."""
    return cb.codebook_profile(_durations(spark, data_dir))


def status_usage_gini(spark: SparkSession, data_dir: str, n_types: int = CODEBOOK_SIZE) -> DataFrame:
    """Gini coefficient of status-type usage, unused types included."""
    return cb.usage_gini(Tables(spark, data_dir).account_status, WINDOW_START, n_types)


def duration_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration tiers cut at the observed terciles."""
    return cb.duration_tiers(_durations(spark, data_dir))


def approx_status_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p90 duration per status type."""
    return cb.approx_duration_percentiles(_durations(spark, data_dir))


def classification_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of duration tiers between 2019-2021 and 2022-mid 2024, by adjusted Rand index."""
    status = Tables(spark, data_dir).account_status
    a = cb.window_tiers(status, "2019-01-01", "2022-01-01", AS_OF)
    b = cb.window_tiers(status, "2022-01-01", AS_OF, AS_OF, end_inclusive=True)
    return cb.adjusted_rand(a, b)


def review_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cramer's V between every pair of status-scheme dimensions."""
    status = Tables(spark, data_dir).account_status.filter(
        F.col("valid_from") >= F.lit(WINDOW_START).cast("date"))
    return cb.cramers_v(status, SCHEME_DIMENSIONS)


def remap_codebook(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every status record with its new class, published beside the types that get none."""
    t = Tables(spark, data_dir)
    root = root or run_folder(spark, "remapped_codebook")
    publish_tables({"records": cb.remap_codebook(t.account_status, t.status_class_map),
                    "issues": cb.mapping_issues(t.account_status, t.status_class_map)}, root)
    return spark.read.parquet(f"{root}/records")


def class_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the data can tell the new status classes apart, attribute by attribute."""
    t = Tables(spark, data_dir)
    classes = cb.remap_codebook(t.account_status, t.status_class_map).filter(F.col("class_code").isNotNull())
    records = classes.join(_durations(spark, data_dir).select("status_id", "duration_days"), "status_id")
    tier = F.lit("long_term_assignment")
    for days, name in reversed(cb.HOLD_TIERS):
        tier = F.when(F.col("duration_days") <= days, name).otherwise(tier)
    return cb.class_overlap(records.withColumn("duration_tier", tier), (*SCHEME_DIMENSIONS, "duration_tier"))
