"""Point-in-time features, conversion dates and out-of-time labels for propensity models.

Every operator takes the freeze date as an argument; nothing reads the clock. Facts dated
on or after the freeze never reach a feature (registration is the one ``<=`` boundary).
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.common import (bounded_broadcast, days_between, exact_pct, fold_name,
                                      lit_date, with_totals)
from bizlens.sources.tables import LOOKUP_ROW_BOUNDS

#: Legal forms of the public sector, and the municipal and education forms.
PUBLIC_FORMS = ("MUNI", "EDU", "STATE", "HEALTH")
MUNICIPAL_FORM = "MUNI"
EDUCATION_FORM = "EDU"


def eligible_population(entity: DataFrame, freeze: str, status: str = "active") -> DataFrame:
    """Entities that could be prospects at ``freeze``.

    Status matches exactly, registration is on or before the freeze (a NULL date fails)
    and the entity is not on the exclusion list (``exclusion_code`` is NULL).
    """
    return entity.filter((F.col("status_code") == status)
                         & (F.col("registered_on") <= lit_date(freeze))
                         & F.col("exclusion_code").isNull())


def resolve_territory(entity: DataFrame, municipality: DataFrame,
                      keep_unmapped: bool = False) -> DataFrame:
    """Add ``territory_id``: the sales branch of the entity's municipality district.

    The entity's own region column is never used. Entities whose municipality is unknown
    or whose district has no branch are dropped unless ``keep_unmapped``.
    """
    lookup = bounded_broadcast(
        municipality.select("municipality_id", F.col("sales_branch_id").alias("territory_id"))
                    .filter(F.col("territory_id").isNotNull()),
        LOOKUP_ROW_BOUNDS["municipality"])
    return entity.join(lookup, "municipality_id", "left" if keep_unmapped else "inner")


def sector_flags(entity: DataFrame, public_forms: Sequence[str] = PUBLIC_FORMS,
                 municipal_form: str = MUNICIPAL_FORM,
                 education_form: str = EDUCATION_FORM) -> DataFrame:
    """0/1 sector indicators from the legal form and the two-character industry group."""
    form = F.col("legal_form_code")

    def flag(cond):
        return F.when(cond, 1).otherwise(0).cast("int")

    return (entity
            .withColumn("industry_group", F.substring("industry_code", 1, 2))
            .withColumn("is_public_sector", flag(form.isin(*public_forms)))
            .withColumn("is_municipal", flag(form == municipal_form))
            .withColumn("is_education", flag(form == education_form)))


def distinct_activities(activity: DataFrame) -> DataFrame:
    """One row per ``activity_id``: rows sharing an id are redelivered copies."""
    return activity.dropDuplicates(["activity_id"])


def relationship_history(activity: DataFrame, freeze: str) -> DataFrame:
    """Per entity, from contacts strictly before ``freeze`` (each activity once)."""
    acts = distinct_activities(
        activity.filter(F.col("activity_date") < lit_date(freeze))
                .select("activity_id", "entity_id", "activity_date", "outcome_code",
                        "owning_user_id"))
    return (acts.filter(F.col("entity_id").isNotNull())
                .groupBy("entity_id")
                .agg(F.min("activity_date").alias("first_contact_date"),
                     F.count(F.lit(1)).alias("contact_count"),
                     F.max(F.when(F.col("outcome_code") == "refused", 1).otherwise(0))
                      .cast("int").alias("ever_refused"),
                     F.countDistinct("owning_user_id").alias("distinct_owners")))


def order_history(order_line: DataFrame, family: str, freeze: str,
                  status: str = "confirmed") -> DataFrame:
    """Per entity, from confirmed order lines before ``freeze``: other families, conversion."""
    lines = order_line.filter((F.col("order_status") == status)
                              & (F.col("order_date") < lit_date(freeze)))
    fam = F.col("product_family")
    return (lines.groupBy("entity_id")
                 .agg(F.countDistinct(F.when(fam != family, fam)).alias("other_products_owned"),
                      F.max(F.when(fam == family, 1).otherwise(0)).cast("int")
                       .alias("is_converted")))


def propensity_features(entity: DataFrame, municipality: DataFrame, activity: DataFrame,
                        order_line: DataFrame, freeze: str, family: str,
                        public_forms: Sequence[str] = PUBLIC_FORMS,
                        municipal_form: str = MUNICIPAL_FORM,
                        education_form: str = EDUCATION_FORM) -> DataFrame:
    """One feature row per eligible entity as known at ``freeze``, with its label.

    Aggregates are computed per entity before the joins, so each side shuffles once on
    ``entity_id`` and the joins reuse that partitioning.
    """
    base = resolve_territory(eligible_population(entity, freeze), municipality)
    base = sector_flags(base, public_forms, municipal_form, education_form)
    history = relationship_history(activity, freeze)
    orders = order_history(order_line, family, freeze)
    freeze_d = lit_date(freeze)
    out = (base.join(history, "entity_id", "left").join(orders, "entity_id", "left"))

    def count0(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    def int0(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("int")

    return out.select(
        F.col("entity_id").cast("long"),
        freeze_d.alias("freeze_date"),
        "legal_form_code", "industry_group", "employee_band",
        (F.year(freeze_d) - F.col("founded_year")).cast("int").alias("entity_age_years"),
        "is_public_sector", "is_municipal", "is_education",
        F.col("territory_id").cast("long"),
        count0("contact_count").alias("contact_count"),
        int0("ever_refused").alias("ever_refused"),
        count0("distinct_owners").alias("distinct_owners"),
        F.when(F.coalesce(F.col("contact_count"), F.lit(0)) == 0, 1).otherwise(0)
         .cast("int").alias("never_contacted"),
        days_between(freeze_d, "first_contact_date").alias("days_since_first_contact"),
        count0("other_products_owned").alias("other_products_owned"),
        int0("is_converted").alias("is_converted"),
    )


def dedupe_entities(entity: DataFrame, name_col: str = "entity_name") -> DataFrame:
    """Collapse entities whose names differ only by case and surrounding blanks.

    Keeps the lowest ``entity_id`` of each name group with its stored name. ``min`` over a
    struct is a partial aggregate, so a very common name never gathers in one task.
    """
    key = fold_name(name_col)
    return (entity.withColumn("name_key", key)
                  .groupBy("name_key")
                  .agg(F.min(F.struct("entity_id", F.col(name_col).alias("n"))).alias("m"),
                       (F.count(F.lit(1)) - 1).alias("duplicates_dropped"))
                  .select(F.col("m.entity_id").alias("entity_id"),
                          F.col("m.n").alias("entity_name"), "name_key",
                          F.col("duplicates_dropped").cast("long")))


def stale_flag_audit(entity: DataFrame, order_line: DataFrame, family: str, as_of: str,
                     flag_col: str = "crm_customer_flag") -> DataFrame:
    """Stored customer flag against the label rebuilt from confirmed orders."""
    buyers = (order_line.filter((F.col("product_family") == family)
                                & (F.col("order_status") == "confirmed")
                                & (F.col("order_date") <= lit_date(as_of)))
                        .select("entity_id").distinct().withColumn("__bought", F.lit(1)))
    labelled = (entity.select("entity_id", F.col(flag_col).cast("int").alias("stored_flag"))
                      .join(buyers, "entity_id", "left")
                      .withColumn("order_label", F.coalesce("__bought", F.lit(0)).cast("int")))
    return (labelled.groupBy("stored_flag", "order_label")
                    .agg(F.count(F.lit(1)).alias("n_entities"))
                    .withColumn("agrees", F.when(F.col("stored_flag").isNull(), None)
                                .otherwise(F.col("stored_flag") == F.col("order_label"))))


#: Region codes and the sales branch each one names.
REGION_BRANCH = {"R-NORTH": 10, "R-MID": 11, "R-WEST": 12, "R-EAST": 13, "R-SOUTH": 14}


def territory_mismatch_audit(entity: DataFrame, municipality: DataFrame,
                             region_branch: dict[str, int] = REGION_BRANCH) -> DataFrame:
    """Entities' own region code against the territory resolved through the hierarchy."""
    resolved = entity.join(
        bounded_broadcast(municipality.select("municipality_id", "sales_branch_id"),
                          LOOKUP_ROW_BOUNDS["municipality"]),
        "municipality_id", "left")
    named = F.create_map(*[x for k, v in region_branch.items() for x in (F.lit(k), F.lit(v))])
    branch = F.col("sales_branch_id")
    return (resolved.groupBy("sales_branch_id", "region_code")
                    .agg(F.count(F.lit(1)).alias("entities"))
                    .withColumn("agrees",
                                F.when(branch.isNull(), None)
                                 .otherwise(F.coalesce(named[F.col("region_code")].cast("long")
                                                       == branch, F.lit(False))))
                    .select(branch.cast("long").alias("sales_branch_id"), "region_code",
                            "entities", "agrees"))


# --- conversion dates ------------------------------------------------------------------

#: Which contract rows count as conversion evidence, per sales channel. ``None`` means any
#: status; ``"not_cancelled"`` a non-null status other than cancelled.
CHANNEL_RULES = {"renewals": ("confirmed",), "contracts": "not_cancelled",
                 "selfservice": ("paid",), "partner": None}


def conversion_evidence(contract: DataFrame, family: str, min_date: str, as_of: str,
                        rules: dict = CHANNEL_RULES) -> DataFrame:
    """Credible conversion evidence rows: entity, channel and evidence date.

    One pass over the contract table; each channel's status rule is a branch of one
    predicate, so Catalyst pushes the family and date bounds into the scan.
    """
    status = F.col("contract_status")
    channel = F.col("sales_channel")
    cond = F.lit(False)
    for name, rule in rules.items():
        if rule is None:
            ok = F.lit(True)
        elif rule == "not_cancelled":
            ok = status.isNotNull() & (status != "cancelled")
        else:
            ok = status.isin(*rule)
        cond = cond | ((channel == name) & ok)
    d = F.col("contract_date")
    return (contract.filter((F.col("product_family") == family) & cond & d.isNotNull()
                            & (d >= lit_date(min_date)) & (d <= lit_date(as_of)))
                    .select(F.col("customer_id").alias("entity_id"),
                            channel.alias("channel"), d.alias("evidence_date")))


def resolve_conversion_dates(evidence: DataFrame, wide_days: int = 365) -> DataFrame:
    """Earliest credible date per entity and how well the channels agree."""
    spread = days_between(F.max("evidence_date"), F.min("evidence_date"))
    out = (evidence.groupBy("entity_id")
                   .agg(F.min("evidence_date").alias("converted_on"),
                        F.array_join(F.array_sort(F.collect_set("channel")), ",").alias("channels"),
                        F.countDistinct("channel").alias("channels_agreeing"),
                        spread.alias("evidence_spread_days")))
    quality = (F.when(F.col("channels_agreeing") == 1, "single_source")
                .when(F.col("evidence_spread_days") > wide_days, "REVIEW_wide_spread")
                .otherwise("consistent"))
    return out.withColumn("evidence_quality", quality).select(
        F.col("entity_id").cast("long"), "converted_on", "channels",
        F.col("channels_agreeing").cast("long"), "evidence_spread_days", "evidence_quality")


def single_channel_bias(evidence: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per channel, conversions that channel alone would date later than the resolved date."""
    per_channel = (evidence.groupBy("channel", "entity_id")
                           .agg(F.min("evidence_date").alias("channel_first")))
    joined = per_channel.join(resolved.select("entity_id", "converted_on"), "entity_id")
    late = F.col("converted_on") < F.col("channel_first")
    return (joined.groupBy(F.col("channel").alias("source_channel"))
                  .agg(F.count(F.lit(1)).alias("entities"),
                       F.count(F.when(late, 1)).alias("dated_too_late"))
                  .withColumn("pct_too_late", exact_pct("dated_too_late", "entities")))


def out_of_time_labels(population: DataFrame, conversions: DataFrame, freeze: str,
                       eval_end: str) -> DataFrame:
    """Training label before ``freeze``, holdout label in ``[freeze, eval_end)``."""
    fz, end = lit_date(freeze), lit_date(eval_end)
    conv = F.col("converted_on")
    y_train = F.when(conv < fz, 1).otherwise(0).cast("int")
    y_hold = F.when((conv >= fz) & (conv < end), 1).otherwise(0).cast("int")
    return (population.select("entity_id")
                      .join(conversions.select("entity_id", "converted_on"), "entity_id", "left")
                      .select(F.col("entity_id").cast("long"), fz.alias("freeze_date"), conv,
                              y_train.alias("y_train"), y_hold.alias("y_holdout"))
                      .withColumn("holdout_eligibility",
                                  F.when(F.col("y_train") == 1, "exclude_already_customer")
                                   .otherwise("scoreable")))


TOO_FEW = "TOO FEW HOLDOUT EVENTS - AUC WILL NOT BE MEANINGFUL"


def holdout_power(labels: DataFrame, min_events: int = 50) -> DataFrame:
    """One row: label counts, training base rate and whether the holdout has enough events."""
    agg = labels.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("y_train"), F.lit(0)).cast("long").alias("train_positives"),
        F.coalesce(F.sum(F.when(F.col("holdout_eligibility") == "scoreable", F.col("y_holdout"))),
                   F.lit(0)).cast("long").alias("holdout_positives"))
    return agg.select(
        "n_rows", "train_positives", "holdout_positives",
        exact_pct("train_positives", "n_rows", 3).alias("train_base_rate_pct"),
        F.when((F.col("n_rows") > 0) & (F.col("holdout_positives") < min_events), TOO_FEW)
         .otherwise("OK").alias("power_verdict"),
        (F.col("n_rows") > 0).alias("verifiable"))


def parameter_budget(features: DataFrame, label: str = "is_converted", n_params: int = 22,
                     events_per_param: int = 10) -> DataFrame:
    """How many parameters the positive events support at ``events_per_param`` each."""
    agg = features.agg(F.count(F.when(F.col(label) == 1, 1)).alias("positive_events"),
                       F.count(F.lit(1)).alias("total_rows"))
    return agg.select(
        "positive_events", "total_rows",
        exact_pct("positive_events", "total_rows", 3).alias("base_rate_pct"),
        F.floor(F.col("positive_events") / events_per_param).cast("long")
         .alias("max_defensible_params"),
        exact_pct("positive_events", F.lit(n_params), 1, scale=1).alias("events_per_parameter"))


def collinearity_screen(features: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Population Pearson r for every pair of 0/1 indicators, all pairs in one aggregate.

    NULL when an indicator is constant (its variance is zero).
    """
    names = sorted(indicators)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    exprs = [F.count(F.lit(1)).alias("n")]
    for a, b in pairs:
        xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
        exprs.append(F.covar_pop(xa, xb).alias(f"cov__{a}__{b}"))
    for a in names:
        exprs.append(F.stddev_pop(F.col(a).cast("double")).alias(f"sd__{a}"))
    wide = features.agg(*exprs)
    rows = [F.struct(F.lit(a).alias("indicator_a"), F.lit(b).alias("indicator_b"),
                     F.when((F.col(f"sd__{a}") > 0) & (F.col(f"sd__{b}") > 0),
                            F.col(f"cov__{a}__{b}") / (F.col(f"sd__{a}") * F.col(f"sd__{b}")))
                      .alias("pearson_r"))
            for a, b in pairs]
    return (wide.select(F.explode(F.array(*rows)).alias("p"), "n")
                .select("p.indicator_a", "p.indicator_b", "p.pearson_r",
                        F.col("n").cast("long")))


def collapse_rare_levels(features: DataFrame, column: str, label: str,
                         min_events: int = 10) -> DataFrame:
    """Class balance per level; levels with too few positives map to one residual level."""
    lvl = F.col(column).cast("string")
    per = (features.groupBy(lvl.alias("level"))
                   .agg(F.count(F.lit(1)).alias("n_rows"),
                        F.count(F.when(F.col(label) == 1, 1)).alias("positives")))
    return per.select(
        "level", "n_rows", "positives",
        exact_pct("positives", "n_rows").alias("positive_rate_pct"),
        F.when(F.col("level").isNull(), "__missing__")
         .when(F.col("positives") >= min_events, F.col("level"))
         .otherwise("__other__").alias("mapped_level"))


def merge_rare_levels(features: DataFrame, column: str, label: str, min_events: int = 10) -> DataFrame:
    """``features`` with the levels of ``column`` replaced as `collapse_rare_levels` maps them."""
    levels = collapse_rare_levels(features, column, label, min_events).select(
        F.col("level").alias("__level"), F.col("mapped_level").alias("__mapped"))
    joined = features.join(levels, F.col(column).cast("string").eqNullSafe(F.col("__level")), "left")
    return joined.withColumn(column, F.col("__mapped")).drop("__level", "__mapped")


def chi_square_by_feature(features: DataFrame, candidates: Sequence[str], label: str) -> DataFrame:
    """Pearson chi-square of each candidate's level-by-label table, in one pass.

    The candidates are unpivoted to (feature, level, label) counts, so the work is one
    aggregation however many candidates there are.
    """
    long = features.select(
        F.col(label).cast("int").alias("__y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"),
                                     F.col(c).cast("string").alias("level"))
                            for c in candidates])).alias("__f"))
    cells = (long.groupBy("__f.feature", "__f.level", "__y")
                 .agg(F.count(F.lit(1)).alias("o")))
    by_feature = Window.partitionBy("feature")
    cells = (cells.withColumn("row_n", F.sum("o").over(Window.partitionBy("feature", "level")))
                  .withColumn("col_n", F.sum("o").over(Window.partitionBy("feature", "__y")))
                  .withColumn("n", F.sum("o").over(by_feature)))
    # Include empty cells: chi2 = sum(o^2 / e) - n over observed cells equals the full sum.
    cells = cells.withColumn("e", F.col("row_n") * F.col("col_n") / F.col("n"))
    return (cells.groupBy("feature")
                 .agg((F.countDistinct("level")
                       + F.max(F.col("level").isNull().cast("int"))).alias("levels"),
                      F.countDistinct("__y").alias("label_levels"),
                      (F.sum(F.col("o") * F.col("o") / F.col("e")) - F.first("n"))
                       .alias("chi2"))
                 .withColumn("chi_square",
                             F.when((F.col("levels") < 2) | (F.col("label_levels") < 2), 0.0)
                              .otherwise(F.greatest(F.col("chi2"), F.lit(0.0))))
                 .select("feature", F.col("levels").cast("long"), "chi_square"))


def select_within_budget(features: DataFrame, candidates: Sequence[str], label: str,
                         budget: DataFrame) -> DataFrame:
    """Rank candidates by chi-square and spend the parameter budget from the top down.

    ``budget`` is a one-row DataFrame with ``max_defensible_params``. The walk over the
    ranked candidates is a greedy knapsack, which is sequential by nature; it runs on the
    one small table of candidates (one row per feature) inside a single grouped task.
    """
    scored = chi_square_by_feature(features, candidates, label)
    scored = with_totals(scored, budget.select(F.col("max_defensible_params").alias("budget")))
    scored = (scored.withColumn("cost", F.col("levels") - 1)
                    .withColumn("rank", F.row_number().over(
                        Window.orderBy(F.col("chi_square").desc(), F.col("feature"))).cast("int")))
    # Greedy walk as an array fold over the ordered candidate list (bounded by the number
    # of candidate columns, not by data volume).
    ordered = scored.groupBy().agg(
        F.array_sort(F.collect_list(F.struct("rank", "feature", "levels", "cost",
                                             "chi_square", "budget"))).alias("c"))
    walk = F.aggregate(
        F.col("c"),
        F.struct(F.lit(None).cast("bigint").alias("left"),
                 F.array().cast("array<struct<feature:string,selected:boolean,budget_left:bigint>>")
                  .alias("out")),
        lambda acc, x: F.struct(
            F.when(F.coalesce(acc["left"], x["budget"]) >= x["cost"],
                   F.coalesce(acc["left"], x["budget"]) - x["cost"])
             .otherwise(F.coalesce(acc["left"], x["budget"])).alias("left"),
            F.concat(acc["out"], F.array(F.struct(
                x["feature"].alias("feature"),
                (F.coalesce(acc["left"], x["budget"]) >= x["cost"]).alias("selected"),
                F.when(F.coalesce(acc["left"], x["budget"]) >= x["cost"],
                       F.coalesce(acc["left"], x["budget"]) - x["cost"])
                 .otherwise(F.coalesce(acc["left"], x["budget"])).cast("bigint")
                 .alias("budget_left")))).alias("out")))
    decisions = ordered.select(F.explode(walk["out"]).alias("d")).select("d.*")
    return (scored.join(decisions, "feature")
                  .select("feature", "levels", F.col("cost").cast("long"), "chi_square",
                          "rank", "selected", "budget_left"))


def leakage_audit(features: DataFrame, labels: DataFrame, activity: DataFrame,
                  order_line: DataFrame, freeze: str, family: str,
                  flag_cols: Iterable[str] = ("ever_refused", "never_contacted",
                                              "is_public_sector", "is_municipal",
                                              "is_education")) -> DataFrame:
    """Findings that would leak the label, or information not yet known, into a snapshot.

    One row per check: snapshot rows carrying another freeze date; entities for which the
    snapshot counts more contacts, or more products ordered, than the source tables date
    before the freeze; contacts dated before the freeze that arrived after it; contacts on or
    after the entity's own conversion; converters whose resolved conversion is on or after the
    freeze; entities that are in the training and the holdout window; and each flag set on
    converters only. ``count`` is the number of offending rows (or entities); ``verdict`` is
    LEAK when it is above zero.
    """
    fz, flag_cols = lit_date(freeze), list(flag_cols)
    before = activity.filter(F.col("activity_date") < fz)
    contacts = before.groupBy("entity_id").agg(F.countDistinct("activity_id").alias("__contacts"))
    fam = F.col("product_family")
    orders = (order_line.filter(F.col("order_date") < fz).groupBy("entity_id")
                        .agg(F.countDistinct(F.when(fam != family, fam)).alias("__products"),
                             F.max(F.when(fam == family, 1).otherwise(0)).alias("__bought")))
    joined = (features.join(labels.select("entity_id", "converted_on"), "entity_id", "left")
                      .join(contacts, "entity_id", "left").join(orders, "entity_id", "left"))
    known = lambda c: F.coalesce(F.col(c), F.lit(0))
    conv = F.col("is_converted") == 1
    checks = {
        "feature_rows_with_other_freeze":
            (F.col("freeze_date") != fz, "rows whose freeze_date is not the run's"),
        "contacts_dated_after_freeze":
            (F.col("contact_count") > known("__contacts"),
             "entities with more contacts than are dated before the freeze"),
        "orders_dated_after_freeze":
            ((F.col("other_products_owned") > known("__products"))
             | (F.col("is_converted") > known("__bought")),
             "entities with more products than were ordered before the freeze"),
        "converted_label_dated_after_freeze":
            (conv & (F.col("converted_on") >= fz),
             "order-based converters whose resolved conversion is on or after the freeze"),
    }
    flags = [x for i, c in enumerate(flag_cols) for x in (
        F.count_if((F.col(c) == 1) & conv).alias(f"pos_{i}"),
        F.count_if((F.col(c) == 1) & ~conv).alias(f"neg_{i}"))]
    wide = joined.agg(*[F.count_if(which).alias(name) for name, (which, _) in checks.items()], *flags)

    def finding(check: str, n_col, detail: str):
        return F.struct(F.lit(check).alias("check"), n_col.cast("long").alias("count"),
                        F.lit(detail).alias("detail"))

    found = [finding(name, F.col(name), detail) for name, (_, detail) in checks.items()]
    found += [finding(f"flag_only_on_converters:{c}",
                      F.when(F.col(f"neg_{i}") == 0, F.col(f"pos_{i}")).otherwise(0),
                      "flag set on converters and never on non-converters")
              for i, c in enumerate(flag_cols)]
    from_features = wide.select(F.explode(F.array(*found)).alias("f"))
    both = (F.col("y_train") == 1) & ((F.col("y_holdout") == 1)
                                      | (F.col("holdout_eligibility") == "scoreable"))
    from_labels = (labels.groupBy("entity_id").agg(
        F.max("y_train").alias("y_train"), F.max("y_holdout").alias("y_holdout"),
        F.max("holdout_eligibility").alias("holdout_eligibility"))
        .agg(F.count_if(both).alias("n")).select(finding(
            "train_holdout_window_overlap", F.col("n"),
            "entities that are training customers and in the holdout too").alias("f")))
    from_contacts = before.filter(F.col("loaded_at") >= fz.cast("timestamp_ntz")).agg(
        F.countDistinct("activity_id").alias("n")).select(finding(
            "contacts_loaded_after_freeze", F.col("n"),
            "contacts dated before the freeze that arrived after it").alias("f"))
    converted = labels.filter(F.col("converted_on") < fz).select("entity_id", "converted_on")
    from_conversions = (before.join(converted, "entity_id")
                              .filter(F.col("activity_date") >= F.col("converted_on"))
                              .agg(F.countDistinct("activity_id").alias("n")).select(finding(
        "contacts_after_conversion", F.col("n"),
        "contacts counted in features though dated on or after conversion").alias("f")))
    out = (from_features.unionByName(from_labels).unionByName(from_contacts)
                        .unionByName(from_conversions))
    return (out.select("f.*")
               .withColumn("verdict", F.when(F.col("count") > 0, "LEAK").otherwise("OK")))
