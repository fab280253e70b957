"""Jobs for the contract lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.operators import lifecycle as lc
from bizlens.sources.tables import Tables

AS_OF = "2024-06-30"


def lifecycle_phase(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                    retention_days: int = 90, quiet_days: int = 180) -> DataFrame:
    """Lifecycle phase of every active, dated contract."""
    return lc.lifecycle_phase(Tables(spark, data_dir).contract, as_of, retention_days, quiet_days)


def phase_summary(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Counts, mean days to end and permitted action per phase."""
    return lc.phase_summary(lifecycle_phase(spark, data_dir, as_of))


def phase_coverage(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Active contracts per phase bucket plus the open-ended ones."""
    t = Tables(spark, data_dir)
    return lc.phase_coverage(t.contract, lifecycle_phase(spark, data_dir, as_of))


def contract_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract history per customer and product with the gap before each contract."""
    return lc.contract_timeline(Tables(spark, data_dir).contract)


def relative_clock_profile(spark: SparkSession, data_dir: str, bin_days: int = 30,
                           reach: int = 360) -> DataFrame:
    """Contact outcomes by offset from contract end, per family."""
    t = Tables(spark, data_dir)
    return lc.relative_clock_profile(t.contract, t.crm_activity, bin_days, reach)


def phase_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months before contract end at which customers' refusals break, per family and overall."""
    return lc.phase_boundaries(relative_clock_profile(spark, data_dir))


def transition_rates(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                     grace_days: int = 90) -> DataFrame:
    """Renewal, win-back, lapse and additional-purchase rates per family."""
    return lc.transition_rates(Tables(spark, data_dir).contract, as_of, grace_days)
