"""Contract value: first-contract inputs, cell profiles, the explainable-variance ceiling and
the comparison of probability, value and expected-value rankings."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.common import in_validity, lit_date, with_totals
from bizlens.functions.ranking import global_row_number


def first_contract_values(contract: DataFrame, entity: DataFrame, family: str,
                          status: str = "confirmed") -> DataFrame:
    """Each customer's first confirmed contract of ``family`` with firmographics.

    First by contract date (NULL dates last), then contract id; ``min`` over a struct is a
    partial aggregate, so renewals of a large customer never gather in one task.
    """
    c = contract.filter((F.col("product_family") == family) & (F.col("contract_status") == status))
    first = (c.groupBy("customer_id")
              .agg(F.min(F.struct(F.col("contract_date").isNull().alias("__nulldate"),
                                  "contract_date", "contract_id", "contract_value")).alias("f")))
    first = first.select("customer_id", "f.contract_id", "f.contract_date", "f.contract_value")
    firm = entity.select(F.col("entity_id").alias("customer_id"), "employee_band",
                         "legal_form_code")
    return first.join(firm, "customer_id")


def value_cell_profile(values: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Count, mean and population SD of contract value per cell (NULL a cell of its own)."""
    v = F.col("contract_value").cast("double")
    return (values.filter(F.col("contract_value").isNotNull())
                  .groupBy(*dims)
                  .agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean_value"),
                       F.stddev_pop(v).alias("sd_within_cell")))


def explained_variance_ceiling(values: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Size-weighted variance of cell means over total variance: the most any model on
    these attributes can explain. Computed from cell sums, so one pass plus a tiny join."""
    data = values.filter(F.col("contract_value").isNotNull()).withColumn(
        "__v", F.col("contract_value").cast("double"))
    cells = data.groupBy(*dims).agg(F.count(F.lit(1)).alias("__n"), F.avg("__v").alias("__m"))
    grand = data.agg(F.avg("__v").alias("__g"), F.count(F.lit(1)).alias("n"))
    between = with_totals(cells, grand).agg(
        F.sum(F.col("__n") * (F.col("__m") - F.col("__g")) ** 2).alias("__between"),
        F.count(F.lit(1)).alias("n_cells"))
    total = with_totals(data, grand).agg(F.sum((F.col("__v") - F.col("__g")) ** 2).alias("__total"))
    out = with_totals(with_totals(grand.select("n"), between), total)
    return out.select(F.col("n").cast("long"), F.col("n_cells").cast("long"),
                      F.when(F.col("__total") > 0, F.col("__between") / F.col("__total"))
                       .alias("ceiling"))


def compare_rankings(candidates: DataFrame, top_frac: float = 0.1) -> DataFrame:
    """Value captured at equal call volume when ranking by P, P x V and V, per product.

    ``candidates``: product_key, entity_id, p (probability), v (expected value),
    realised (value actually bought in the holdout, 0 when none). Each rule calls the top
    ``ceil(top_frac * n)`` candidates of the product; ranks are exact and distributed.
    """
    rules = {"probability": F.col("p"), "expected_value": F.col("p") * F.col("v"),
             "value_only": F.col("v")}
    stacked = candidates.select(
        "product_key", "entity_id", "realised",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), e.cast("double").alias("rule_score"))
                            for r, e in rules.items()])).alias("__r")
    ).select("product_key", "entity_id", "realised", "__r.rule", "__r.rule_score")
    ranked = global_row_number(
        stacked, [("rule_score", True), ("entity_id", False)], "__rank",
        partition_by=["product_key", "rule"])
    sizes = candidates.groupBy("product_key").agg(F.count(F.lit(1)).alias("candidates"))
    ranked = ranked.join(F.broadcast(sizes), "product_key")
    called = ranked.filter(F.col("__rank") <= F.ceil(F.col("candidates") * F.lit(top_frac)))
    per = (called.groupBy("product_key", "rule")
                 .agg(F.count(F.lit(1)).alias("called"),
                      F.count(F.when(F.col("realised") > 0, 1)).alias("buyers_reached"),
                      F.sum("realised").alias("captured_value")))
    base = (per.filter(F.col("rule") == "probability")
               .select("product_key", F.col("captured_value").alias("__p_value")))
    out = per.join(base, "product_key", "left").join(sizes, "product_key")
    uplift = F.when(F.col("__p_value") != 0,
                    F.lit(100.0) * (F.col("captured_value").cast("double")
                                    / F.col("__p_value").cast("double") - 1))
    return out.select("product_key", "rule", "candidates", "called", "buyers_reached",
                      "captured_value", uplift.alias("uplift_vs_probability_pct"))


def realised_value(contract: DataFrame, start: str, end: str,
                   status: str = "confirmed") -> DataFrame:
    """Value of confirmed contracts started in ``[start, end)`` per customer and product."""
    return (contract.filter((F.col("contract_status") == status)
                            & (F.col("valid_from") >= lit_date(start))
                            & (F.col("valid_from") < lit_date(end)))
                    .groupBy(F.col("customer_id").alias("entity_id"), "product_key")
                    .agg(F.coalesce(F.sum("contract_value"), F.lit(0)).alias("realised")))


def expected_values(contract: DataFrame, entity: DataFrame, before: str,
                    dims: Sequence[str] = ("legal_form_code", "employee_band")) -> DataFrame:
    """Expected first-contract value per (product, cell) from contracts dated before ``before``."""
    c = contract.filter((F.col("contract_status") == "confirmed")
                        & (F.col("contract_date") < lit_date(before))
                        & F.col("contract_value").isNotNull())
    first = (c.groupBy("customer_id", "product_key")
              .agg(F.min(F.struct("contract_date", "contract_id", "contract_value")).alias("f"))
              .select(F.col("customer_id").alias("entity_id"), "product_key",
                      F.col("f.contract_value").cast("double").alias("value")))
    j = first.join(entity.select("entity_id", *dims), "entity_id")
    return j.groupBy("product_key", *dims).agg(F.avg("value").alias("v"))


def owned_products(contract: DataFrame, as_of: str) -> DataFrame:
    return (contract.filter(in_validity(lit_date(as_of), "valid_from", "valid_to"))
                    .select(F.col("customer_id").alias("entity_id"), "product_key").distinct())
