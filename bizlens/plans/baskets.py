"""Jobs for holdings, basket analysis and next-product recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.operators import baskets as bk
from bizlens.sources.tables import Tables

AS_OF = "2024-06-30"
FREEZE = "2023-01-01"
EVAL_END = "2024-01-01"
DEAD_SINCE = "2023-01-01"


def holdings_snapshot(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                      layer: str = "core") -> DataFrame:
    """Products each customer holds on ``as_of`` in one catalogue layer."""
    t = Tables(spark, data_dir)
    return bk.holdings(t.contract, t.catalogue_item, as_of, layer)


def basket_association(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                       min_pair_count: int = 5) -> DataFrame:
    """Pairwise association rules among current core holdings."""
    return bk.association_rules(holdings_snapshot(spark, data_dir, as_of), min_pair_count)


def exact_baskets(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers per exact combination of current core products."""
    return bk.exact_baskets(holdings_snapshot(spark, data_dir, as_of))


def basket_size_profile(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers per number of current core products."""
    return bk.basket_size_profile(holdings_snapshot(spark, data_dir, as_of))


def layer_attachment(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Attach rate of add-ons and service contracts to each core item."""
    t = Tables(spark, data_dir)
    return bk.layer_attachment(t.contract, t.catalogue_item, as_of)


def dead_items(spark: SparkSession, data_dir: str, since: str = DEAD_SINCE) -> DataFrame:
    """Catalogue items without a confirmed sale since ``since``."""
    t = Tables(spark, data_dir)
    return bk.dead_items(t.catalogue_item, t.order_line, since)


def next_best_product(spark: SparkSession, data_dir: str, freeze: str = FREEZE) -> DataFrame:
    """Highest-scoring product each customer does not own at ``freeze``."""
    t = Tables(spark, data_dir)
    return bk.next_best_product(t.score_snapshot, t.register_entity, t.contract, freeze)


def recommend_by_rule(spark: SparkSession, data_dir: str, freeze: str = FREEZE) -> DataFrame:
    """Fixed-ladder and segment-ladder recommendations for current owners."""
    t = Tables(spark, data_dir)
    return bk.recommend_by_rule(t.contract, t.catalogue_item, t.register_entity, freeze)


def backtest_rules(spark: SparkSession, data_dir: str, freeze: str = FREEZE,
                   eval_end: str = EVAL_END) -> DataFrame:
    """Accuracy of each recommendation rule against the first new product bought."""
    t = Tables(spark, data_dir)
    recs = bk.recommend_by_rule(t.contract, t.catalogue_item, t.register_entity, freeze)
    first = bk.first_new_products(t.contract, t.catalogue_item, freeze, eval_end)
    return bk.backtest_rules(recs, first)


def ladder_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which family customers start first, overall and for the post-launch cohort."""
    t = Tables(spark, data_dir)
    return bk.ladder_test(t.contract, t.catalogue_item)
