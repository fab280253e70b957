"""Exact continuous percentiles from value counts.

``percentile`` buffers every value of a group in one task. For integer measures with few
distinct values (durations in days) the same exact answer comes from the histogram of
(group, value, count): a running count over the sorted histogram locates the order
statistics around ``p * (n - 1)`` and the result interpolates linearly between them. The
histogram, not the raw rows, is what a group's window holds.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      probs: dict[str, float]) -> DataFrame:
    """One row per key with a column per entry of ``probs`` (name -> p in [0, 1]).

    Equals ``percentile_cont`` (linear interpolation between order statistics at
    position ``p * (n - 1)``, 0-based). NULL values are ignored.
    """
    keys = list(keys)
    hist = (df.filter(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c")))
    w = Window.partitionBy(*keys).orderBy(value)
    hist = (hist.withColumn("__end", F.sum("__c").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .withColumn("__start", F.col("__end") - F.col("__c"))
                .withColumn("__n", F.sum("__c").over(Window.partitionBy(*keys))))
    aggs = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("__n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        # The value whose run of positions [start, end) holds index lo (and hi).
        at_lo = F.when((F.col("__start") <= lo) & (lo < F.col("__end")), F.col(value))
        at_hi = F.when((F.col("__start") <= hi) & (hi < F.col("__end")), F.col(value))
        aggs += [F.max(at_lo).alias(f"__lo_{name}"), F.max(at_hi).alias(f"__hi_{name}"),
                 F.max(pos - lo).alias(f"__f_{name}")]
    out = hist.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    for name in probs:
        lo_v = F.col(f"__lo_{name}").cast("double")
        hi_v = F.col(f"__hi_{name}").cast("double")
        cols.append((lo_v + (hi_v - lo_v) * F.col(f"__f_{name}")).alias(name))
    return out.select(*cols)
