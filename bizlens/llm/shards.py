"""Contiguous shards of near equal byte size, cut from a global prefix sum of sizes.

Only narrow rows (id, size, checksum) are ordered, never texts. Each range partition of
that order reports its total; the running sum of those totals, one row per partition, tells
every partition where it starts, and each finishes its own prefix sum locally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.common import table
from bizlens.session import cut_lineage


def text_size(text: str = "text") -> Column:
    """UTF-8 bytes of a text plus one for its separator; a null text has none of its own."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def balanced_shards(docs: DataFrame, n_shards: int = 16, text: str = "text",
                    id_column: str = "doc_id") -> DataFrame:
    """Assign every document to one of ``n_shards`` contiguous shards of near equal size.

    Documents are ordered by id (null first), then by checksum and place in the table. The
    shard is the equal share of all bytes in which a document's middle byte lies, so a shard
    misses its target by half a document at each end at most. Columns: the id, ``size``,
    ``text_crc32`` (0 for a null text), ``law`` (``bytes``), ``shard``, ``slot`` (position
    in the shard, from 0 without gaps) and ``grown_shard`` (always null: another number of
    shards moves the cuts). Repeated rows are placed one after the other; fewer documents
    than shards leave some shards empty.
    """
    rows = cut_lineage(docs.select(
        F.col(id_column).alias("id"), text_size(text).alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("crc"),
        F.monotonically_increasing_id().alias("place")))
    partitions = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order = ["id", "crc", "place"]
    ordered = cut_lineage(rows.repartitionByRange(partitions, *order)
                              .withColumn("part", F.spark_partition_id()))

    # One row per partition: small whatever the number of documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding,
                                                    Window.unboundedFollowing)
    parts = (ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
             .select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                     F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
                     F.sum("bytes").over(everything).alias("total")))

    within = Window.partitionBy("part").orderBy(*order)
    middle = (F.col("bytes_before") + F.sum("size").over(within)) * 2 - F.col("size")
    # A decimal quotient keeps the cut exact where bytes times shards exceed a long.
    share = F.floor(middle.cast("decimal(38,0)") * n_shards / (F.col("total") * 2))
    placed = ordered.join(F.broadcast(parts), "part").select(
        "id", "size", "crc", (F.col("rows_before") + F.row_number().over(within) - 1).alias("row"),
        F.least(share, F.lit(n_shards - 1)).cast("int").alias("shard"))
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_column), "size", F.col("crc").alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", (F.col("row") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of near equal size."""
    return balanced_shards(table(spark, data_dir, "documents"), 16)
