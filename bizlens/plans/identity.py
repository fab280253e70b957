"""Jobs for product identity across renames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.operators import identity as ident
from bizlens.sources.tables import Tables


def name_history(spark: SparkSession, data_dir: str,
                 product_class: str = "subscription") -> DataFrame:
    """Names each subscription item sold under, resolved through its stable id."""
    t = Tables(spark, data_dir)
    return ident.name_history(t.order_line, t.catalogue_item, product_class)


def detect_rebrands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed items across the whole catalogue."""
    t = Tables(spark, data_dir)
    return ident.detect_rebrands(ident.name_history(t.order_line, t.catalogue_item, None))


def case_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line product names that differ only by case or surrounding blanks."""
    return ident.case_duplicates(Tables(spark, data_dir).order_line)


def recovered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines found by current name against lines found by stable item id."""
    t = Tables(spark, data_dir)
    return ident.recovered_history(t.order_line, t.catalogue_item)
