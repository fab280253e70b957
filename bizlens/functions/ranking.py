"""Exact global ranks and running sums without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here each row
goes to a range of the whole sort key, so ranges hold similar numbers of rows even when a
third of the rows tie on the leading column. Each range counts its rows, a prefix over those
few counts gives its offset, and rows are numbered inside their range. The result equals the
single-window ``row_number`` for any total order.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.functions.common import wall_micros
from bizlens.session import cut_lineage

EPOCH = "1970-01-01"


def _key_parts(df: DataFrame, spec: Sequence[tuple[str, bool]]) -> list[Column]:
    """Columns whose ascending order is the requested order; NULLs sort last.

    ``spec`` lists (column, descending). Descending works for numbers, dates and
    timestamps; strings sort ascending only.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for name, descending in spec:
        c, t = F.col(name), types[name]
        if isinstance(t, T.DateType):
            v = F.datediff(c, F.lit(EPOCH).cast("date")).cast("long")
        elif isinstance(t, T.TimestampNTZType):
            v = wall_micros(c)
        elif isinstance(t, T.TimestampType):
            v = F.unix_micros(c)
        elif isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            v = c.cast("long")
        elif isinstance(t, (T.FloatType, T.DoubleType, T.DecimalType)):
            v = c.cast("double")
        elif isinstance(t, T.StringType):
            if descending:
                raise ValueError(f"descending order on string column {name} is not supported")
            v = c
        else:
            raise TypeError(f"cannot rank on {t.simpleString()} column {name}")
        if descending:
            v = -v
        parts += [c.isNull().cast("int"), v]
    return parts


def _with_bucket(df: DataFrame, key_parts: list[Column], buckets: int) -> DataFrame:
    """Rows laid out by range of ``__key``, with the number of their range in ``__bucket``.

    The layout is checkpointed, so the input is computed once and ranges never change between
    the passes over it.
    """
    keyed = df.withColumn("__key", F.struct(*[p.alias(f"k{i}") for i, p in enumerate(key_parts)]))
    return cut_lineage(keyed.repartitionByRange(buckets, "__key").withColumn("__bucket", F.spark_partition_id()))


def global_row_number(df: DataFrame, order: Sequence[tuple[str, bool]], name: str = "row_number",
                      partitions: int | None = None,
                      partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: 1-based position of each row in the order ``order``.

    ``order`` is a list of (column, descending) and must be a total order (end it with a
    unique key); NULLs sort last. With ``partition_by`` (non-null group keys), numbering
    restarts for each group; a group with very many rows still spans several buckets.
    """
    spark = df.sparkSession
    n_buckets = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = _key_parts(df, [(g, False) for g in partition_by] + list(order))
    data = _with_bucket(df, parts, n_buckets)
    counts = data.groupBy(*partition_by, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*partition_by).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    # At most groups x buckets rows: small enough to broadcast.
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))) \
                    .drop("__n")
    within = Window.partitionBy(*partition_by, "__bucket").orderBy("__key")
    # Without groups the offsets table has one row per bucket and is broadcast; with many
    # groups it is joined normally and AQE picks the strategy from its measured size.
    offsets = offsets if partition_by else F.broadcast(offsets)
    return (data.join(offsets, [*partition_by, "__bucket"])
                .withColumn(name, (F.col("__offset") + F.row_number().over(within)).cast("long"))
                .drop("__bucket", "__offset", "__key"))


def prefix_sums(df: DataFrame, order: Sequence[tuple[str, bool]], value: str, name: str,
                partitions: int | None = None, inclusive: bool = False,
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: sum of ``value`` over the rows before this one in ``order``.

    With ``partition_by`` (a few non-null group keys) the sum restarts for each group.
    """
    spark = df.sparkSession
    n_buckets = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = _key_parts(df, [(g, False) for g in partition_by] + list(order))
    data = _with_bucket(df, parts, n_buckets)
    totals = data.groupBy(*partition_by, "__bucket").agg(F.sum(value).alias("__t"))
    before = Window.partitionBy(*partition_by).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__t").over(before), F.lit(0))) \
                    .drop("__t")
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*partition_by, "__bucket").orderBy("__key").rowsBetween(
        Window.unboundedPreceding, end)
    return (data.join(F.broadcast(offsets), [*partition_by, "__bucket"])
                .withColumn(name, F.col("__offset") + F.coalesce(F.sum(value).over(within), F.lit(0)))
                .drop("__bucket", "__offset", "__key"))


def tile_of(row_number: str | Column, n_rows: str | Column, tiles: int) -> Column:
    """NTILE semantics from a row number: the first ``n mod tiles`` tiles get one extra row."""
    r = F.col(row_number) if isinstance(row_number, str) else row_number
    n = F.col(n_rows) if isinstance(n_rows, str) else n_rows
    q = F.floor(n / tiles)
    rem = n - q * tiles
    big = rem * (q + 1)
    return F.when(r <= big, F.floor((r - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((r - big - 1) / q) + 1).cast("int")
