"""Holdings, baskets, product associations and next-product recommendations.

Pair statistics (co-holding, which family came first) count customers with the same basket
or the same order of purchases together first, so pairs are formed per distinct basket or
order, however many customers share it.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.common import (bounded_broadcast, exact_pct, in_validity, lit_date,
                                      strip_blanks, with_totals)
from bizlens.session import cut_lineage
from bizlens.sources.tables import LOOKUP_ROW_BOUNDS

#: Most rungs (segment and product) that are sent to every task.
LADDER_ROWS = 100_000


def catalogue_lookup(catalogue: DataFrame) -> DataFrame:
    return bounded_broadcast(catalogue, LOOKUP_ROW_BOUNDS["catalogue_item"])


def holdings(contract: DataFrame, catalogue: DataFrame, as_of: str,
             layer: str = "core") -> DataFrame:
    """Distinct (customer, product) held at ``as_of`` in one catalogue layer.

    A contract is held when ``valid_from <= as_of < valid_to`` (NULL end: open); product
    names are folded to upper case without surrounding blanks.
    """
    items = catalogue_lookup(
        catalogue.filter(F.col("product_layer") == layer)
                 .select("item_id", F.upper(strip_blanks("product_name")).alias("product")))
    held = contract.filter(in_validity(lit_date(as_of), "valid_from", "valid_to"))
    return held.join(items, "item_id").select("customer_id", "product").distinct()


def _pairs(groups: DataFrame, items: str, keep: Sequence[str]) -> DataFrame:
    """Every pair ``a``, ``b`` of elements of a sorted array column, in array order."""
    first = groups.select(*keep, items, F.posexplode(items).alias("at", "a"))
    return first.select(*keep, "a", F.explode(
        F.slice(items, F.col("at") + 2, F.size(items))).alias("b"))


def association_rules(held: DataFrame, min_pair_count: int = 5) -> DataFrame:
    """Support, confidence both ways and lift for every product pair held together.

    N counts the customers with any holding; a pair needs at least ``min_pair_count``
    co-holders. Products with fewer holders than that are dropped and equal baskets counted
    together, so pairs arise per distinct basket, not per customer.
    """
    total = held.agg(F.countDistinct("customer_id").alias("N"))
    holders = (held.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
                   .filter(F.col("n") >= min_pair_count))
    baskets = (held.join(holders, "product")
                   .groupBy("customer_id").agg(F.array_sort(F.collect_set("product")).alias("items"))
                   .groupBy("items").agg(F.count(F.lit(1)).alias("customers")))
    pairs = (_pairs(baskets, "items", ["customers"])
             .groupBy(F.col("a").alias("product_a"), F.col("b").alias("product_b"))
             .agg(F.sum("customers").alias("n_both"))
             .filter(F.col("n_both") >= min_pair_count))
    for side in ("a", "b"):
        pairs = pairs.join(holders.select(F.col("product").alias(f"product_{side}"),
                                          F.col("n").alias(f"n_{side}")), f"product_{side}")
    return with_totals(pairs, total).select(
        F.lit("SUPPORT").alias("semantics"), "product_a", "product_b", "n_both",
        exact_pct("n_both", "N").alias("support_pct"),
        exact_pct("n_both", "n_a").alias("confidence_a_to_b_pct"),
        exact_pct("n_both", "n_b").alias("confidence_b_to_a_pct"),
        _exact_lift(F.col("n_both"), F.col("N"), F.col("n_a"), F.col("n_b")).alias("lift"))


def _exact_lift(n_both: Column, n: Column, n_a: Column, n_b: Column) -> Column:
    """``n_both * N / (n_a * n_b)`` rounded half away from zero to 2 places, in integers."""
    # Decimals, as products of two counts can exceed a long.
    wide = lambda c: c.cast("decimal(19,0)")
    num, den = wide(n_both) * wide(n), wide(n_a) * wide(n_b)
    return F.when(den == 0, None).otherwise(
        F.call_function("div", num * 200 + den, den * 2).cast("double") / F.lit(100.0))


def exact_baskets(held: DataFrame) -> DataFrame:
    """How many customers hold exactly each combination of products."""
    baskets = (held.groupBy("customer_id")
                   .agg(F.array_sort(F.collect_set("product")).alias("items"))
                   .select(F.size("items").cast("long").alias("basket_size"),
                           F.array_join("items", " + ").alias("exact_basket")))
    per = baskets.groupBy("basket_size", "exact_basket").agg(
        F.count(F.lit(1)).alias("n_customers"))
    total = held.agg(F.countDistinct("customer_id").alias("__all"))
    return (with_totals(per, total)
            .select(F.lit("EXACT_BASKET").alias("semantics"), "basket_size", "exact_basket",
                    "n_customers", exact_pct("n_customers", "__all").alias("pct_of_customers")))


def basket_size_profile(held: DataFrame) -> DataFrame:
    """Customers per basket size with their share and the cumulative share."""
    sizes = (held.groupBy("customer_id").agg(F.countDistinct("product").alias("basket_size"))
                 .groupBy(F.col("basket_size").cast("long").alias("basket_size"))
                 .agg(F.count(F.lit(1)).alias("n_customers")))
    # The size table has one row per distinct size (bounded by the catalogue), so a
    # single ordered window over it is cheap.
    running = F.sum("n_customers").over(Window.orderBy("basket_size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    sizes = sizes.withColumn("__cum", running).withColumn(
        "__all", F.sum("n_customers").over(Window.partitionBy()))
    return sizes.select("basket_size", "n_customers",
                        exact_pct("n_customers", "__all").alias("pct_of_customers"),
                        exact_pct("__cum", "__all").alias("cumulative_pct"))


def layer_attachment(contract: DataFrame, catalogue: DataFrame, as_of: str,
                     to_layers: Sequence[str] = ("add_on", "service_contract")) -> DataFrame:
    """Attach rate of add-on and service-contract items to their core item."""
    cat = catalogue_lookup(catalogue.select("item_id", "product_layer", "parent_item_id",
                                            "product_key"))
    held = (contract.filter(in_validity(lit_date(as_of), "valid_from", "valid_to"))
                    .select("customer_id", "item_id").distinct()
                    .join(cat, "item_id"))
    core = (held.filter(F.col("product_layer") == "core")
                .select("customer_id", F.col("item_id").alias("core_item_id")))
    attached = (held.filter(F.col("product_layer").isin(*to_layers))
                    .select("customer_id", F.col("parent_item_id").alias("core_item_id"),
                            F.col("product_layer").alias("to_layer"))
                    .distinct())
    counts = (core.join(attached, ["customer_id", "core_item_id"], "left")
                  .groupBy("core_item_id")
                  .agg(F.countDistinct("customer_id").alias("core_holders"),
                       *[F.countDistinct(F.when(F.col("to_layer") == lay, F.col("customer_id")))
                          .alias(f"att__{lay}") for lay in to_layers]))
    grid = (catalogue.filter(F.col("product_layer") == "core")
                     .select(F.col("item_id").alias("core_item_id"), "product_key")
                     .withColumn("to_layer", F.explode(F.array(*[F.lit(x) for x in to_layers]))))
    out = grid.join(counts, "core_item_id", "left")
    attached_col = F.lit(None).cast("long")
    for lay in to_layers:
        attached_col = F.when(F.col("to_layer") == lay, F.col(f"att__{lay}")).otherwise(attached_col)
    return out.select(
        F.col("core_item_id").cast("long"), "product_key", "to_layer",
        F.coalesce("core_holders", F.lit(0)).cast("long").alias("core_holders"),
        F.coalesce(attached_col, F.lit(0)).cast("long").alias("attached")
    ).withColumn("attach_rate_pct", exact_pct("attached", "core_holders"))


def dead_items(catalogue: DataFrame, order_line: DataFrame, since: str) -> DataFrame:
    """Catalogue items with no confirmed sale on or after ``since``, with their last sale."""
    last = (order_line.filter(F.col("order_status") == "confirmed")
                      .groupBy("item_id").agg(F.max("order_date").alias("last_sold")))
    return (catalogue.join(last, "item_id", "left")
                     .filter(F.col("last_sold").isNull() | (F.col("last_sold") < lit_date(since)))
                     .select("item_id", "product_key", "product_name", "retired_on", "last_sold"))


def owned_at(contract: DataFrame, as_of: str) -> DataFrame:
    """Distinct (customer_id, product_key) of contracts valid at ``as_of``."""
    return (contract.filter(in_validity(lit_date(as_of), "valid_from", "valid_to"))
                    .select("customer_id", "product_key").distinct())


def next_best_product(scores: DataFrame, entity: DataFrame, contract: DataFrame,
                      freeze: str, model_version: str = "nbp-v3") -> DataFrame:
    """Per customer, the highest-scoring product it does not own at ``freeze``.

    Ties go to the smaller product key; NULL scores rank last. Per-customer candidate
    lists are bounded by the number of scored products, and Spark plans the top-1 filter
    as a group limit before the window.
    """
    cand = (scores.filter((F.col("model_version") == model_version)
                          & (F.col("freeze_date") == lit_date(freeze)))
                  .select(F.col("entity_id").alias("customer_id"), "product_key", "score"))
    cand = cand.join(entity.select(F.col("entity_id").alias("customer_id"), "customer_segment"),
                     "customer_id")
    cand = cand.join(owned_at(contract, freeze), ["customer_id", "product_key"], "left_anti")
    w = Window.partitionBy("customer_id").orderBy(F.col("score").desc_nulls_last(),
                                                  F.col("product_key"))
    return (cand.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
                .select("customer_id", "customer_segment",
                        F.col("product_key").alias("next_best_product"), "score"))


#: The fixed product ladder recommended to every owner, most wanted first.
FIXED_LADDER = ("LEDGER-CORE-1", "PAYROLL-CORE-1", "PLANNER-CORE-1", "ARCHIVE-CORE-1",
                "INSIGHT-CORE-1", "CONNECT-CORE-1")


def core_holdings_by_key(contract: DataFrame, catalogue: DataFrame, as_of: str) -> DataFrame:
    """Distinct (customer_id, product_key) of core-item contracts valid at ``as_of``."""
    core = catalogue_lookup(catalogue.filter(F.col("product_layer") == "core")
                                     .select("item_id"))
    return (contract.filter(in_validity(lit_date(as_of), "valid_from", "valid_to"))
                    .join(core, "item_id")
                    .select("customer_id", "product_key").distinct())


def recommend_by_rule(contract: DataFrame, catalogue: DataFrame, entity: DataFrame,
                      freeze: str, fixed_ladder: Sequence[str] = FIXED_LADDER) -> DataFrame:
    """Next product per owner under a fixed ladder and under a per-segment ladder.

    Ladders are small tables (segments x core products); each owner is joined to its
    ladder, owned products are removed with an anti join, and the best remaining rung is
    kept with ``min`` over (priority, product).
    """
    held = core_holdings_by_key(contract, catalogue, freeze)
    owners = (held.select("customer_id").distinct()
                  .join(entity.select(F.col("entity_id").alias("customer_id"),
                                      "customer_segment"), "customer_id", "left"))
    products = catalogue.filter(F.col("product_layer") == "core").select("product_key").distinct()
    fixed_pos = F.create_map(*[x for i, k in enumerate(fixed_ladder)
                               for x in (F.lit(k), F.lit(i))])
    fixed = products.select(
        F.lit("fixed_ladder").alias("rule"), F.lit(None).cast("string").alias("segment"),
        "product_key",
        F.coalesce(fixed_pos[F.col("product_key")], F.lit(len(fixed_ladder))).alias("p1"),
        F.lit(0).cast("long").alias("p2"))
    seg_counts = (held.join(owners, "customer_id")
                      .groupBy(F.col("customer_segment").alias("segment"), "product_key")
                      .agg(F.count(F.lit(1)).alias("owners")))
    segments = owners.select(F.col("customer_segment").alias("segment")).distinct()
    grid, cnt = _segment_grid(segments, products).alias("g"), seg_counts.alias("c")
    seg_ladder = (grid.join(cnt, F.col("g.segment").eqNullSafe(F.col("c.segment"))
                            & (F.col("g.product_key") == F.col("c.product_key")), "left")
                  .select(F.col("g.segment").alias("segment"),
                          F.col("g.product_key").alias("product_key"), "owners")
                  .select(F.lit("segment_ladder").alias("rule"), "segment",
                          "product_key", F.lit(0).alias("p1"),
                          (-F.coalesce("owners", F.lit(0))).cast("long").alias("p2")))
    ladder = fixed.unionByName(seg_ladder)
    per_owner = owners.select(
        "customer_id", "customer_segment",
        F.explode(F.array(F.lit("fixed_ladder"), F.lit("segment_ladder"))).alias("rule"))
    per_owner = per_owner.withColumn(
        "lseg", F.when(F.col("rule") == "segment_ladder", F.col("customer_segment")))
    # Equi-join on (rule, segment) with NULL-safe segment equality: the fixed ladder has a
    # NULL segment on both sides, the segment ladder matches the owner's own segment.
    # Without the broadcast, all rows of the fixed ladder would meet in one task.
    o = per_owner.alias("o")
    lad = bounded_broadcast(cut_lineage(ladder), LADDER_ROWS).alias("l")
    cond = (F.col("o.rule") == F.col("l.rule")) & F.col("o.lseg").eqNullSafe(F.col("l.segment"))
    options = (o.join(lad, cond)
                .select(F.col("o.customer_id").alias("customer_id"),
                        F.col("o.customer_segment").alias("customer_segment"),
                        F.col("o.rule").alias("rule"),
                        F.col("l.product_key").alias("product_key"),
                        F.col("l.p1").alias("p1"), F.col("l.p2").alias("p2")))
    options = options.join(held, ["customer_id", "product_key"], "left_anti")
    best = (options.groupBy("customer_id", "customer_segment", "rule")
                   .agg(F.min(F.struct("p1", "p2", "product_key")).alias("b")))
    return best.select("customer_id", "customer_segment", "rule",
                       F.col("b.product_key").alias("recommended_product"))


def _segment_grid(segments: DataFrame, products: DataFrame) -> DataFrame:
    """Every (segment, core product) combination; both sides are small lookups."""
    k = "__grid"
    return (segments.withColumn(k, F.lit(0))
                    .join(catalogue_lookup(products.withColumn(k, F.lit(0))), k).drop(k))


def first_new_products(contract: DataFrame, catalogue: DataFrame, freeze: str,
                       eval_end: str) -> DataFrame:
    """Per customer, the first core product bought in ``[freeze, eval_end)`` not held at freeze."""
    core = catalogue_lookup(catalogue.filter(F.col("product_layer") == "core")
                                     .select("item_id"))
    held = core_holdings_by_key(contract, catalogue, freeze)
    later = (contract.filter((F.col("valid_from") >= lit_date(freeze))
                             & (F.col("valid_from") < lit_date(eval_end)))
                     .join(core, "item_id")
                     .select("customer_id", "product_key", "valid_from")
                     .join(held, ["customer_id", "product_key"], "left_anti"))
    return (later.groupBy("customer_id")
                 .agg(F.min(F.struct("valid_from", "product_key")).alias("f"))
                 .select("customer_id", F.col("f.product_key").alias("first_new_product")))


def backtest_rules(recommendations: DataFrame, first_new: DataFrame) -> DataFrame:
    """Accuracy of each rule: share of evaluated owners whose recommendation was bought first.

    A rule none of whose owners bought anything new has 0 evaluated and a NULL accuracy.
    """
    j = recommendations.join(first_new, "customer_id", "left")
    return (j.groupBy("rule")
             .agg(F.count("first_new_product").alias("evaluated"),
                  F.count(F.when(F.col("recommended_product") == F.col("first_new_product"), 1))
                   .alias("hits"))
             .withColumn("accuracy_pct", exact_pct("hits", "evaluated")))


def ladder_test(contract: DataFrame, catalogue: DataFrame) -> DataFrame:
    """How often family A starts before family B, for everyone and for a post-launch cohort.

    Each customer becomes the order in which it started its families, without the dates.
    Customers with the same order are counted together, and pairs arise per distinct order.
    """
    starts = (contract.filter(F.col("product_family").isNotNull())
                      .groupBy("customer_id", "product_family").agg(F.min("valid_from").alias("start"))
                      .filter(F.col("start").isNotNull()))
    customers = starts.groupBy("customer_id").agg(
        F.min("start").alias("first"), F.array_sort(F.collect_set("start")).alias("days"),
        F.array_sort(F.collect_list(F.struct("product_family", "start"))).alias("families"))
    last_launch = catalogue.agg(F.max("launch_date").alias("last_launch"))
    cohort = F.when(F.col("first") > F.col("last_launch"),
                    F.array(F.lit("all"), F.lit("post_launch"))).otherwise(F.array(F.lit("all")))
    order = F.transform("families", lambda x: F.named_struct(
        F.lit("family"), x["product_family"],
        F.lit("place"), F.array_position(F.col("days"), x["start"])))
    orders = (with_totals(customers, last_launch)
              .select(F.explode(cohort).alias("cohort"), order.alias("families"))
              .groupBy("cohort", "families").agg(F.count(F.lit(1)).alias("n")))
    a, b = F.col("a.place"), F.col("b.place")
    times = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    return (_pairs(orders, "families", ["cohort", "n"])
            .groupBy("cohort", F.col("a.family").alias("family_a"), F.col("b.family").alias("family_b"))
            .agg(F.sum("n").alias("customers"), times(a < b).alias("a_first"),
                 times(b < a).alias("b_first"), times(a == b).alias("same_day")))
