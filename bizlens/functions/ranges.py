"""Key-plus-range joins spread over time buckets.

A join on a customer key with a date-range condition puts every pair of a busy customer's
rows in one task. Here the right side is keyed by (key, bucket of its date) and each left
row is repeated once per bucket its range touches, so the equi-join runs on (key, bucket)
and only pairs in overlapping buckets are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = "1970-01-01"


def _day(c: Column) -> Column:
    return F.datediff(c, F.lit(EPOCH).cast("date"))


def range_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
               left_lo: Column, left_hi: Column, right_date: str, bucket_days: int,
               extra: Column | None = None) -> DataFrame:
    """Pairs of ``left`` and ``right`` rows with equal keys and ``lo <= right_date < hi``.

    ``left_lo`` and ``left_hi`` are date expressions over ``left``; ``right_date`` is a
    date column of ``right``. ``extra`` is any further condition, written with columns
    qualified by the aliases ``l`` and ``r``. The result has the columns of both sides
    (qualify them as ``l.x`` / ``r.x`` when names clash).
    """
    lb, rb = "__lbucket", "__rbucket"
    lo_b = F.floor(_day(left_lo) / bucket_days).cast("long")
    hi_b = F.floor((_day(left_hi) - 1) / bucket_days).cast("long")
    l = (left.withColumn("__lo", left_lo).withColumn("__hi", left_hi)
             .withColumn(lb, F.explode(F.sequence(lo_b, F.greatest(lo_b, hi_b)))).alias("l"))
    r = right.withColumn(rb, F.floor(_day(F.col(right_date)) / bucket_days).cast("long")) \
             .alias("r")
    cond = ((F.col(f"l.{left_key}") == F.col(f"r.{right_key}"))
            & (F.col(f"l.{lb}") == F.col(f"r.{rb}"))
            & (F.col(f"r.{right_date}") >= F.col("l.__lo"))
            & (F.col(f"r.{right_date}") < F.col("l.__hi")))
    if extra is not None:
        cond = cond & extra
    # A pair matches only in the right row's own bucket, so no pair appears twice.
    return l.join(r, cond, "inner")


def has_match_in_range(left: DataFrame, right: DataFrame, left_id: str, left_key: str,
                       right_key: str, left_lo: Column, left_hi: Column, right_date: str,
                       bucket_days: int, extra: Column | None = None) -> DataFrame:
    """Distinct ``left_id`` values of left rows with at least one matching right row."""
    pairs = range_join(left, right, left_key, right_key, left_lo, left_hi, right_date,
                       bucket_days, extra)
    return pairs.select(F.col(f"l.{left_id}").alias(left_id)).distinct()
