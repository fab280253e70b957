"""Account-status codebook profiling: durations, usage concentration, tiers, clustering inputs.

The codebook itself is small (tens of status types), so per-type tables are small; the
status records are not, and are reduced to per-type or per-(type, value) counts first.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.common import days_between, exact_pct, lit_date
from bizlens.functions.quantiles import exact_percentiles

#: Duration tiers of the codebook profile: (upper bound in days, tier), then the rest.
TIERS = ((30, "short_hold"), (365, "reservation"))
LONGEST_TIER = "long_term_assignment"


def status_durations(status: DataFrame, window_start: str, as_of: str) -> DataFrame:
    """Duration in days of each status record from ``window_start``; open ones run to ``as_of``."""
    eff = F.coalesce(F.col("valid_to"), lit_date(as_of))
    return (status.filter(F.col("valid_from") >= lit_date(window_start))
                  .select("status_id", "status_type_id", "status_type_name", "applied_by_role",
                          "valid_from", eff.alias("effective_to"),
                          days_between(eff, "valid_from").alias("duration_days")))


def tier_of(median: Column, tiers=TIERS, longest: str = LONGEST_TIER) -> Column:
    out = None
    for bound, name in tiers:
        out = F.when(median <= bound, name) if out is None else out.when(median <= bound, name)
    return out.otherwise(longest)


def most_frequent(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Most frequent non-null ``value`` per ``key``, ties to the smallest value."""
    counts = (df.filter(F.col(value).isNotNull()).groupBy(key, value)
                .agg(F.count(F.lit(1)).alias("__n")))
    return counts.groupBy(key).agg(
        F.min(F.struct((-F.col("__n")).alias("n"), F.col(value).alias("v"))).alias("__m")
    ).select(key, F.col("__m.v").alias(alias))


def codebook_profile(durations: DataFrame) -> DataFrame:
    """Per status type: volume, roles, duration percentiles, concentration and tier."""
    base = (durations.groupBy("status_type_id")
                     .agg(F.count(F.lit(1)).alias("record_count"),
                          F.countDistinct("applied_by_role").alias("distinct_roles")))
    names = most_frequent(durations, "status_type_id", "status_type_name", "status_type_name")
    roles = most_frequent(durations, "status_type_id", "applied_by_role", "dominant_role")
    pct = exact_percentiles(durations, ["status_type_id"], "duration_days",
                            {"median_days": 0.5, "p90_days": 0.9})
    prof = (base.join(names, "status_type_id", "left").join(roles, "status_type_id", "left")
                .join(pct, "status_type_id", "left"))
    # One row per status type: a single ordered window over the codebook is small.
    by_volume = Window.orderBy(F.col("record_count").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    prof = (prof.withColumn("__all", F.sum("record_count").over(Window.partitionBy()))
                .withColumn("__cum", F.sum("record_count").over(by_volume)))
    return prof.select(
        "status_type_id", "status_type_name", "record_count", "distinct_roles",
        "dominant_role", "median_days", "p90_days",
        exact_pct("record_count", "__all").alias("pct_of_all"),
        exact_pct("__cum", "__all").alias("cumulative_pct"),
        tier_of(F.col("median_days")).alias("duration_tier"))


def usage_gini(status: DataFrame, window_start: str, n_types: int = 74) -> DataFrame:
    """Gini of records per status type over the full codebook ``0 .. n_types - 1``.

    ``2 * sum(i * x_i) / (n * sum(x)) - (n + 1) / n`` with x ascending and i from 1;
    unused types count as 0.
    """
    spark = status.sparkSession
    counts = (status.filter(F.col("valid_from") >= lit_date(window_start))
                    .groupBy("status_type_id").agg(F.count(F.lit(1)).alias("x")))
    types = spark.range(n_types).select(F.col("id").cast("int").alias("status_type_id"))
    x = types.join(counts, "status_type_id", "left").select(
        F.coalesce("x", F.lit(0)).cast("long").alias("x"))
    ranked = x.withColumn("i", F.row_number().over(Window.orderBy("x")))
    agg = ranked.agg(F.count(F.lit(1)).alias("types"),
                     F.count(F.when(F.col("x") > 0, 1)).alias("used_types"),
                     F.sum("x").cast("long").alias("records"),
                     F.sum(F.col("i") * F.col("x")).alias("__ix"))
    n = F.col("types").cast("double")
    gini = F.when(F.col("records") == 0, None).otherwise(
        F.lit(2.0) * F.col("__ix") / (n * F.col("records")) - (n + 1) / n)
    return agg.select("types", "used_types", "records", gini.alias("gini"))


def duration_tiers(durations: DataFrame, probs: Sequence[float] = (1 / 3, 2 / 3),
                   names: Sequence[str] = ("short", "medium", "long")) -> DataFrame:
    """Tiers cut at observed duration quantiles instead of fixed day counts."""
    cut_cols = {f"cut_{i + 1}": p for i, p in enumerate(probs)}
    cuts = exact_percentiles(durations.withColumn("__all", F.lit(0)), ["__all"],
                             "duration_days", cut_cols)
    med = exact_percentiles(durations, ["status_type_id"], "duration_days",
                            {"median_days": 0.5}).withColumn("__all", F.lit(0))
    out = med.join(F.broadcast(cuts), "__all")
    tier = None
    for i, c in enumerate(cut_cols):
        cond = F.col("median_days") <= F.col(c)
        tier = F.when(cond, names[i]) if tier is None else tier.when(cond, names[i])
    return out.select("status_type_id", "median_days", *cut_cols,
                      tier.otherwise(names[-1]).alias("tier"))


def approx_duration_percentiles(durations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and p90 per type (rank error about 1/accuracy of the count)."""
    return (durations.groupBy("status_type_id")
                     .agg(F.count(F.lit(1)).alias("record_count"),
                          F.percentile_approx("duration_days", [0.5, 0.9], accuracy).alias("q"))
                     .select("status_type_id", "record_count",
                             F.col("q")[0].cast("int").alias("median_days"),
                             F.col("q")[1].cast("int").alias("p90_days")))


def window_tiers(status: DataFrame, start: str, end: str, as_of: str,
                 end_inclusive: bool = False) -> DataFrame:
    """Codebook tier of each type from the median duration of records starting in a window."""
    vf = F.col("valid_from")
    in_window = (vf >= lit_date(start)) & ((vf <= lit_date(end)) if end_inclusive
                                           else (vf < lit_date(end)))
    d = status_durations(status.filter(in_window), start, as_of)
    med = exact_percentiles(d, ["status_type_id"], "duration_days", {"median_days": 0.5})
    return med.select("status_type_id", tier_of(F.col("median_days")).alias("tier"))


def _comb2(c: Column) -> Column:
    return c * (c - 1) / 2


def adjusted_rand(labels_a: DataFrame, labels_b: DataFrame, key: str = "status_type_id",
                  label: str = "tier") -> DataFrame:
    """Agreement and adjusted Rand index (Hubert and Arabie) of two labelings of a key."""
    j = (labels_a.select(key, F.col(label).alias("a"))
                 .join(labels_b.select(key, F.col(label).alias("b")), key))
    cells = j.groupBy("a", "b").agg(F.count(F.lit(1)).alias("nij"))
    rows = j.groupBy("a").agg(F.count(F.lit(1)).alias("ai"))
    cols = j.groupBy("b").agg(F.count(F.lit(1)).alias("bj"))
    s_ij = cells.agg(F.sum(_comb2(F.col("nij"))).alias("s_ij"))
    s_a = rows.agg(F.sum(_comb2(F.col("ai"))).alias("s_a"))
    s_b = cols.agg(F.sum(_comb2(F.col("bj"))).alias("s_b"))
    tot = j.agg(F.count(F.lit(1)).alias("types_compared"),
                F.count(F.when(F.col("a") == F.col("b"), 1)).alias("agreeing"))
    k = "__k"
    one = [d.withColumn(k, F.lit(0)) for d in (tot, s_ij, s_a, s_b)]
    out = one[0]
    for d in one[1:]:
        out = out.join(F.broadcast(d), k, "left")
    n = F.col("types_compared").cast("double")
    expected = F.col("s_a") * F.col("s_b") / (n * (n - 1) / 2)
    maximum = (F.col("s_a") + F.col("s_b")) / 2
    ari = F.when((n < 2) | (maximum == expected), None).otherwise(
        (F.col("s_ij") - expected) / (maximum - expected))
    return out.select("types_compared", "agreeing", ari.alias("ari"))


def cramers_v(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Cramer's V for every pair of categorical dimensions, in one pass over the rows.

    Each row is unpivoted into one (pair, level_a, level_b) cell per pair of dimensions
    (a fixed number of pairs), counted, and the chi-square is taken per pair over its
    contingency table.
    """
    names = sorted(dims)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("dim_a"), F.lit(b).alias("dim_b"),
                 F.col(a).cast("string").alias("la"), F.col(b).cast("string").alias("lb"))
        for a, b in pairs])).alias("c")).select("c.*")
    cells = cells.filter(F.col("la").isNotNull() & F.col("lb").isNotNull())
    t = cells.groupBy("dim_a", "dim_b", "la", "lb").agg(F.count(F.lit(1)).alias("o"))
    pair = Window.partitionBy("dim_a", "dim_b")
    t = (t.withColumn("n", F.sum("o").over(pair))
          .withColumn("ra", F.sum("o").over(Window.partitionBy("dim_a", "dim_b", "la")))
          .withColumn("cb", F.sum("o").over(Window.partitionBy("dim_a", "dim_b", "lb"))))
    agg = (t.groupBy("dim_a", "dim_b")
            .agg(F.first("n").alias("n"), F.countDistinct("la").alias("levels_a"),
                 F.countDistinct("lb").alias("levels_b"),
                 (F.sum(F.col("o").cast("double") * F.col("o") * F.col("n") / (F.col("ra").cast("double") * F.col("cb")))
                  - F.first("n")).alias("chi2")))
    k = F.least(F.col("levels_a"), F.col("levels_b")) - 1
    grid = df.sparkSession.createDataFrame(pairs, "dim_a string, dim_b string")
    out = grid.join(agg, ["dim_a", "dim_b"], "left")
    return out.select(
        "dim_a", "dim_b", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("levels_a", F.lit(0)).cast("long").alias("levels_a"),
        F.coalesce("levels_b", F.lit(0)).cast("long").alias("levels_b"),
        F.when(k > 0, F.sqrt(F.greatest(F.col("chi2"), F.lit(0.0)) / F.col("n") / k))
         .alias("cramers_v"))


def remap_codebook(status: DataFrame, mapping: DataFrame) -> DataFrame:
    """Give every status record the new class of its legacy type.

    ``mapping`` has ``status_type_id`` and ``class_code`` and may hold mistakes. A record gets a
    ``class_code`` only when its type has exactly one; ``mapping_issue`` says what is wrong
    otherwise: ``missing`` (type not mapped), ``null_class`` or ``several``, with all
    ``classes`` listed.
    """
    classes = mapping.groupBy("status_type_id").agg(F.array_sort(F.collect_set("class_code")).alias("classes"))
    n = F.size("classes")
    issue = (F.when(F.col("classes").isNull(), "missing").when(n == 0, "null_class").when(n > 1, "several"))
    return status.join(classes, "status_type_id", "left").select(
        *[c for c in status.columns if c not in ("class_code", "mapping_issue", "classes")],
        F.when(n == 1, F.col("classes")[0]).alias("class_code"), issue.alias("mapping_issue"),
        F.coalesce("classes", F.array().cast("array<string>")).alias("classes"))


def mapping_issues(status: DataFrame, mapping: DataFrame) -> DataFrame:
    """Types whose records get no class, with their record count, and mapped types not in use."""
    used = remap_codebook(status, mapping).filter(F.col("mapping_issue").isNotNull()).groupBy(
        "status_type_id", "mapping_issue", "classes").agg(F.count(F.lit(1)).alias("records"))
    unused = mapping.join(status, "status_type_id", "left_anti").groupBy("status_type_id").agg(
        F.lit("not_in_use").alias("mapping_issue"), F.array_sort(F.collect_set("class_code")).alias("classes"),
        F.lit(0).cast("long").alias("records"))
    return used.unionByName(unused)


#: How long a record was held, as the new classes name it.
HOLD_TIERS = ((30, "short_hold"), (365, "reservation"))


def class_overlap(records: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """How alike two classes are in each attribute, for every pair of classes.

    ``overlap`` adds up, over the attribute's values, the smaller of both classes' shares: 1 when
    they use the values equally, 0 when they share none. ``same_values`` tells whether both use
    the same set of values. Null is a value. Only counts per class and value are joined.
    """
    cells = records.select("class_code", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes])).alias("c"))
    cells = cells.groupBy("class_code", "c.attribute", "c.value").agg(F.count(F.lit(1)).alias("n"))
    sizes = cells.groupBy("class_code", "attribute").agg(F.sum("n").cast("decimal(19,0)").alias("total"),
                                                         F.count(F.lit(1)).alias("values"))

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(*[F.col(c).alias(c if c == "attribute" else f"{c}_{tag}") for c in df.columns])

    pairs = side(sizes, "a").join(side(sizes, "b"), "attribute").filter("class_code_a < class_code_b")
    a, b = side(cells, "a"), side(cells, "b").withColumnRenamed("attribute", "attribute_b")
    shared = a.join(b, (F.col("attribute") == F.col("attribute_b")) & F.col("value_a").eqNullSafe(F.col("value_b"))
                    & (F.col("class_code_a") < F.col("class_code_b")))
    keys = ["attribute", "class_code_a", "class_code_b"]
    # Shares are compared over a common denominator, so equal ones add up to exactly 1.
    common = (shared.select(*keys, "n_a", "n_b").join(pairs, keys).groupBy(*keys).agg(
        F.sum(F.least(F.col("n_a") * F.col("total_b"), F.col("n_b") * F.col("total_a"))).alias("common"),
        F.count(F.lit(1)).alias("both")))
    return pairs.join(common, keys, "left").select(
        F.col("class_code_a").alias("class_a"), F.col("class_code_b").alias("class_b"), "attribute",
        F.coalesce(F.col("common").cast("double") / (F.col("total_a") * F.col("total_b")).cast("double"),
                   F.lit(0.0)).alias("overlap"),
        ((F.coalesce("both", F.lit(0)) == F.col("values_a")) & (F.col("values_a") == F.col("values_b"))).alias("same_values"))
