"""Customer lifecycle on a clock relative to each contract's end date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.common import days_between, exact_pct, in_validity, lit_date, round_half_away
from bizlens.functions.ranges import has_match_in_range, range_join
from bizlens.functions.sequences import running_before, with_next


def lifecycle_phase(contract: DataFrame, as_of: str, retention_days: int = 90,
                    quiet_days: int = 180, status: str = "active") -> DataFrame:
    """Phase of every active contract with an end date, by days from ``as_of`` to its end."""
    if not retention_days < quiet_days:
        raise ValueError("retention_days must be below quiet_days")
    days = days_between("valid_to", lit_date(as_of))
    phase = (F.when(F.col("days_to_end") < 0, "post_contract")
              .when(F.col("days_to_end") <= retention_days, "retention")
              .when(F.col("days_to_end") <= quiet_days, "quiet").otherwise("open"))
    return (contract.filter((F.col("contract_status") == status) & F.col("valid_to").isNotNull())
                    .select("contract_id", "customer_id", "product_key", days.alias("days_to_end"))
                    .withColumn("lifecycle_phase", phase))


def phase_summary(phased: DataFrame) -> DataFrame:
    """Contracts, distinct customers and mean days to end per phase, with the CRM action."""
    return (phased.groupBy("lifecycle_phase")
                  .agg(F.count(F.lit(1)).alias("customers"),
                       F.countDistinct("customer_id").alias("distinct_customers"),
                       round_half_away(F.avg("days_to_end"), 0).alias("avg_days_to_end"))
                  .withColumn("permitted_action",
                              F.when(F.col("lifecycle_phase") == "open", "upsell_allowed")
                               .otherwise("renewal_only")))


def phase_coverage(contract: DataFrame, phased: DataFrame, status: str = "active") -> DataFrame:
    """Active contracts per phase bucket, with open-ended ones in their own bucket."""
    open_ended = (contract.filter((F.col("contract_status") == status) & F.col("valid_to").isNull())
                          .select(F.lit("open_ended").alias("bucket")))
    return (phased.select(F.col("lifecycle_phase").alias("bucket")).unionByName(open_ended)
                  .groupBy("bucket").agg(F.count(F.lit(1)).alias("contracts")))


def contract_timeline(contract: DataFrame) -> DataFrame:
    """Contracts per customer and product in start order, with the gap before each one.

    ``covered_to`` is the latest end among earlier contracts (unbounded when any earlier
    one is open); ``gap_days`` is negative for an overlap and NULL when unbounded. The
    running values are computed per (customer, product, start year) and carried across
    years, so a customer with a very long history is not one task.
    """
    t = running_before(contract.select("customer_id", "product_key", "contract_id",
                                       "sales_channel", "valid_from", "valid_to"),
                       ["customer_id", "product_key"], ["valid_from", "contract_id"],
                       F.year("valid_from"), "seq", "valid_to", "__covered", "__open_before")
    gap = F.when((F.col("seq") == 1) | F.col("__open_before"), None).otherwise(
        days_between("valid_from", "__covered"))
    return t.select("customer_id", "product_key", "seq", "contract_id", "sales_channel",
                    "valid_from", "valid_to", gap.alias("gap_days"))


def relative_clock_profile(contract: DataFrame, activity: DataFrame, bin_days: int = 30,
                           reach: int = 360) -> DataFrame:
    """Sales-contact outcomes binned by days from each contract's end, per product family.

    Contracts and contacts meet on the customer key within ``[-reach, reach)`` days of
    the contract end; the join is bucketed by time so busy customers are split.
    """
    ended = contract.filter(F.col("valid_to").isNotNull()).select(
        "contract_id", "customer_id", "product_family", "valid_to")
    acts = activity.dropDuplicates(["activity_id"]).select(
        "activity_id", "entity_id", "activity_date", "outcome_code")
    pairs = range_join(ended, acts, "customer_id", "entity_id",
                       F.date_sub(F.col("valid_to"), reach), F.date_add(F.col("valid_to"), reach),
                       "activity_date", bucket_days=2 * reach)
    offset = F.datediff(F.col("r.activity_date"), F.col("l.valid_to"))
    binned = pairs.select(F.col("l.product_family").alias("product_family"),
                          F.floor(offset / bin_days).cast("int").alias("offset_bin"),
                          (F.col("r.outcome_code") == "refused").alias("__refused"))
    return (binned.groupBy("product_family", "offset_bin")
                  .agg(F.count(F.lit(1)).alias("activities"),
                       F.count(F.when(F.col("__refused"), 1)).alias("refusals"))
                  .withColumn("refusal_rate_pct", exact_pct("refusals", "activities")))


def phase_boundaries(profile: DataFrame, all_families: str = "ALL") -> DataFrame:
    """The two months before contract end at which the refusal rate breaks most, per family.

    ``profile`` is a `relative_clock_profile`; its 12 bins before the end count, for each family
    and for all together. A break lies between two neighbouring bins. Of the two largest (ties
    nearer the end), the farther one starts the quiet period and the nearer one the retention
    period; a single break starts retention.
    """
    before = profile.filter(F.col("offset_bin").between(-12, -1)).select(
        "product_family", "offset_bin", "activities", "refusals")
    together = before.groupBy(F.lit(all_families).alias("product_family"), "offset_bin").agg(
        F.sum("activities").alias("activities"), F.sum("refusals").alias("refusals"))
    # Rates in whole hundredths of a percent, so that equal breaks tie exactly.
    rates = before.unionByName(together).withColumn(
        "rate", F.round(exact_pct("refusals", "activities") * 100).cast("long"))
    clock = Window.partitionBy("product_family").orderBy("offset_bin")
    steps = (rates.withColumn("previous", F.lag("rate").over(clock))
                  .withColumn("previous_bin", F.lag("offset_bin").over(clock))
                  .filter(F.col("previous_bin") == F.col("offset_bin") - 1))
    largest = Window.partitionBy("product_family").orderBy(F.abs(F.col("rate") - F.col("previous")).desc(),
                                                           F.col("offset_bin").desc())
    chosen = steps.withColumn("place", F.row_number().over(largest)).filter("place <= 2")
    nearest = F.max("offset_bin").over(Window.partitionBy("product_family"))
    return chosen.select(
        "product_family", F.when(F.col("offset_bin") == nearest, "retention_start").otherwise("quiet_start").alias("boundary"),
        (-F.col("offset_bin")).cast("int").alias("months_before_end"),
        (F.col("previous") / 100).alias("rate_before"), (F.col("rate") / 100).alias("rate_after"))


#: Phases in the order in which they decide a customer's card.
CARD_PHASES = ("retention", "quiet", "open", "post_contract")


def card_feed(contract: DataFrame, phased: DataFrame, scores: DataFrame, as_of: str) -> DataFrame:
    """Per customer: the phase that counts, the action it permits and the product to offer.

    The strictest phase of any contract counts, so nothing is offered while one of them is in
    its quiet or retention period. The offer is the best-scored product that the customer does
    not hold on ``as_of``.
    """
    day = lit_date(as_of)
    order = F.array_position(F.array(*[F.lit(p) for p in CARD_PHASES]), F.col("lifecycle_phase"))
    cards = phased.groupBy("customer_id").agg(
        F.element_at(F.array(*[F.lit(p) for p in CARD_PHASES]), F.min(order).cast("int")).alias("card_phase"),
        F.date_add(day, F.min(F.when(F.col("days_to_end") >= 0, F.col("days_to_end")))).alias("next_end"))
    held = contract.filter(in_validity(day, "valid_from", "valid_to")).select(
        F.col("customer_id").alias("entity_id"), "product_key").distinct()
    free = scores.join(held, ["entity_id", "product_key"], "left_anti")
    best = free.groupBy(F.col("entity_id").alias("customer_id")).agg(F.min(F.struct(
        F.col("score").isNull().alias("unscored"), (-F.col("score")).alias("minus"), "product_key")).alias("best"))
    allowed = F.col("card_phase") == "open"
    return cards.join(best, "customer_id", "left").select(
        "customer_id", "card_phase", "next_end",
        F.when(allowed, "upsell_allowed").otherwise("renewal_only").alias("permitted_action"),
        F.when(allowed, F.col("best.product_key")).alias("offered_product"))


def transition_rates(contract: DataFrame, as_of: str, grace_days: int = 90) -> DataFrame:
    """Renewal, win-back, lapse and additional-purchase rates for contracts past their grace.

    The successor is the next contract of the same customer and product. ``additional``
    counts renewed contracts whose customer started another product within ``grace_days``
    of the end, found with a bucketed key-plus-range join.
    """
    c = contract.select("contract_id", "customer_id", "product_key", "product_family",
                        "valid_from", "valid_to")
    c = with_next(c, ["customer_id", "product_key"], ["valid_from", "contract_id"], "valid_from",
                  F.year("valid_from"), "__next_from")
    ended = c.filter(F.col("valid_to").isNotNull()
                     & (F.date_add(F.col("valid_to"), grace_days) <= lit_date(as_of)))
    limit = F.date_add(F.col("valid_to"), grace_days)
    outcome = (F.when(F.col("__next_from").isNull(), "lapsed")
                .when(F.col("__next_from") <= limit, "renewed").otherwise("won_back"))
    ended = ended.withColumn("outcome", outcome)
    others = contract.select(F.col("customer_id").alias("o_customer"),
                             F.col("product_key").alias("o_product"),
                             F.col("valid_from").alias("o_from"))
    renewed = ended.filter(F.col("outcome") == "renewed")
    extra = has_match_in_range(
        renewed, others, "contract_id", "customer_id", "o_customer",
        F.date_sub(F.col("valid_to"), grace_days), F.date_add(F.col("valid_to"), grace_days + 1),
        "o_from", bucket_days=4 * grace_days,
        extra=F.col("r.o_product") != F.col("l.product_key")).withColumn("__additional", F.lit(1))
    ended = ended.join(extra, "contract_id", "left")
    agg = (ended.groupBy("product_family")
                .agg(F.count(F.lit(1)).alias("ended"),
                     F.count(F.when(F.col("outcome") == "renewed", 1)).alias("renewed"),
                     F.count(F.when(F.col("outcome") == "won_back", 1)).alias("won_back"),
                     F.count(F.when(F.col("outcome") == "lapsed", 1)).alias("lapsed"),
                     F.count(F.when(F.col("__additional") == 1, 1)).alias("additional")))
    return agg.select(
        "product_family", "ended", "renewed", "won_back", "lapsed", "additional",
        exact_pct("renewed", "ended").alias("renewal_rate_pct"),
        exact_pct("won_back", F.col("lapsed") + F.col("won_back")).alias("win_back_rate_pct"),
        exact_pct("additional", "renewed").alias("additional_pct"))
