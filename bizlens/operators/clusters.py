"""k-means segmentations: customer personas and status-type clusters.

MLlib's k-means (k-means|| seeding) gives the starting centroids; Lloyd iterations then
run to a fixed point as DataFrame passes (assign to the nearest centroid, average each
cluster), so the final state satisfies the k-means laws exactly: every cluster is
non-empty, each centroid is the mean of its members and each row is nearest to its own
centroid, ties going to the lower cluster number. Only the k x d centroid table reaches
the driver between passes.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.functions.common import small_key_list, with_totals
from bizlens.functions.quantiles import exact_percentiles
from bizlens.session import cut_lineage


def _centers_literal(centers: list[list[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])


def _sq_dist(x: Column, c: Column) -> Column:
    return F.aggregate(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                       lambda acc, v: acc + v)


def assign(df: DataFrame, features: str, centers: list[list[float]]) -> DataFrame:
    """Add ``cluster`` (nearest centroid, lowest number on ties) and ``distance``."""
    lit_c = _centers_literal(centers)
    dists = F.transform(lit_c, lambda c: _sq_dist(F.col(features), c))
    # array_min over (distance, index) structs picks the smallest distance, then index.
    best = F.array_min(F.transform(dists, lambda d, i: F.struct(d.alias("d"), i.alias("i"))))
    return (df.withColumn("__best", best)
              .withColumn("cluster", F.col("__best.i").cast("int"))
              .withColumn("distance", F.sqrt(F.col("__best.d")))
              .drop("__best"))


def kmeans_fixed_point(df: DataFrame, features: str, k: int, seed: int = 7,
                       max_rounds: int = 1000) -> tuple[DataFrame, list[list[float]]]:
    """k-means on an ``array<double>`` column, iterated until assignments are stable.

    Returns the rows with ``cluster`` and ``distance`` and the final centroids; raises when
    they are not stable after ``max_rounds``.
    """
    # The rows are fixed once: the seeding, every Lloyd pass and the final assignment
    # all read the same checkpointed table.
    data = cut_lineage(df)
    dim = len(data.select(features).first()[0])
    cols = [F.col(features)[i].alias(f"__x{i}") for i in range(dim)]
    vec = VectorAssembler(inputCols=[f"__x{i}" for i in range(dim)], outputCol="__vec")
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="__vec").fit(
        vec.transform(data.select(*cols)))
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    previous = None
    for _ in range(max_rounds):
        assigned = assign(data, features, centers)
        stats = (assigned.groupBy("cluster")
                         .agg(F.count(F.lit(1)).alias("n"),
                              *[F.avg(F.col(features)[i]).alias(f"m{i}") for i in range(dim)])
                         .collect())
        by_cluster = {r["cluster"]: r for r in stats}
        new_centers = []
        for j in range(len(centers)):
            r = by_cluster.get(j)
            new_centers.append([float(r[f"m{i}"]) for i in range(dim)] if r else centers[j])
        empty = [j for j in range(len(centers)) if j not in by_cluster]
        if empty:
            # Reseed an empty cluster with the row farthest from its centroid.
            far = assigned.orderBy(F.col("distance").desc()).limit(len(empty)).collect()
            for j, row in zip(empty, far):
                new_centers[j] = list(map(float, row[features]))
        signature = sorted((r["cluster"], r["n"]) for r in stats)
        if new_centers == centers and not empty:
            break
        if signature == previous and not empty and _close(new_centers, centers):
            centers = new_centers
            break
        previous = signature
        centers = new_centers
    else:
        raise RuntimeError(f"k-means has not converged after {max_rounds} rounds")
    result = assign(data, features, centers)
    return result, centers


def _close(a: list[list[float]], b: list[list[float]], tol: float = 1e-12) -> bool:
    return all(abs(x - y) <= tol for ca, cb in zip(a, b) for x, y in zip(ca, cb))


#: Employee bands in size order; a band's position is its numeric size code.
EMPLOYEE_BANDS = ("0", "1-4", "5-9", "10-19", "20-49", "50-99", "100-249", "250+")
PUBLIC_FORMS = ("MUNI", "EDU", "STATE", "HEALTH")


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean 0, population SD 1 per column; a constant column becomes 0, NULL becomes 0."""
    stats = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
                   *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(columns)]).first()
    out = df
    for i, c in enumerate(columns):
        m, s = stats[f"m_{i}"], stats[f"s_{i}"]
        if m is None or s is None or s == 0:
            out = out.withColumn(f"z_{c}", F.lit(0.0))
        else:
            out = out.withColumn(f"z_{c}", F.coalesce((F.col(c) - F.lit(m)) / F.lit(s), F.lit(0.0)))
    return out


def persona_features(held: DataFrame, entity: DataFrame, products: Sequence[str]) -> DataFrame:
    """Raw persona features per customer: product ownership, size code, public sector."""
    cols = {p: f"own_{i}" for i, p in enumerate(products)}
    owned = held.groupBy("customer_id").pivot("product", list(products)).agg(F.lit(1))
    owned = owned.toDF("customer_id", *[cols[p] for p in products])
    owned = owned.select("customer_id", *[F.coalesce(F.col(cols[p]), F.lit(0)).cast("double")
                                          .alias(cols[p]) for p in products])
    band_pos = F.create_map(*[x for i, b in enumerate(EMPLOYEE_BANDS) for x in (F.lit(b), F.lit(i))])
    firm = entity.select(F.col("entity_id").alias("customer_id"),
                         band_pos[F.col("employee_band")].cast("double").alias("size_code"),
                         F.when(F.col("legal_form_code").isin(*PUBLIC_FORMS), 1.0).otherwise(0.0)
                          .alias("is_public"))
    return owned.join(firm, "customer_id", "left").withColumn(
        "is_public", F.coalesce("is_public", F.lit(0.0)))


def customer_personas(held: DataFrame, entity: DataFrame, products: Sequence[str], k: int = 6,
                      seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Personas by k-means on standardized ownership and firmographics.

    Returns (assignments: customer_id, cluster, distance; profiles: one row per cluster and
    feature with the cluster's members and the raw feature's mean, null bands left out).
    """
    raw = persona_features(held, entity, products)
    feats = [f"own_{i}" for i in range(len(products))] + ["size_code", "is_public"]
    z = standardize(raw, feats)
    z = z.withColumn("__f", F.array(*[F.col(f"z_{c}") for c in feats]))
    assigned, _ = kmeans_fixed_point(z, "__f", k, seed)
    names = {**{f"own_{i}": p for i, p in enumerate(products)}, "size_code": "employee_band"}
    means = assigned.select("cluster", F.explode(F.array(*[
        F.struct(F.lit(names.get(c, c)).alias("feature"), F.col(c).alias("value")) for c in feats])).alias("f"))
    profiles = means.groupBy("cluster", "f.feature").agg(F.count(F.lit(1)).alias("members"),
                                                         F.avg("f.value").alias("mean_value"))
    held_products = held.select(F.col("product").alias("feature")).distinct()
    firmographic = F.col("feature").isin("employee_band", "is_public")
    profiles = profiles.filter(firmographic).unionByName(
        profiles.filter(~firmographic).join(held_products, "feature", "left_semi"))
    return assigned.select("customer_id", "cluster", "distance"), profiles


def status_type_vectors(status: DataFrame, window_start: str, as_of: str,
                        dims: dict[str, bool]) -> tuple[DataFrame, list[str]]:
    """Usage share vector per status type (``dims``: column -> NULL counts as a category)."""
    data = status.filter(F.col("valid_from") >= F.lit(window_start).cast("date")).withColumn(
        "duration_days", F.datediff(F.coalesce("valid_to", F.lit(as_of).cast("date")),
                                    F.col("valid_from")))
    totals = data.groupBy("status_type_id").agg(F.count(F.lit(1)).alias("__n"))
    # All dimensions in one pass: each record is unpivoted into one (dimension, level)
    # category per dimension, counted per type, and pivoted on the category list.
    null_level = "\u0000null"
    stacked = data.select("status_type_id", F.explode(F.array(*[
        F.struct(F.lit(d).alias("d"),
                 (F.coalesce(F.col(d), F.lit(null_level)) if null_is_category else F.col(d))
                 .alias("v"))
        for d, null_is_category in dims.items()])).alias("x"))
    stacked = (stacked.filter(F.col("x.v").isNotNull())
                      .select("status_type_id", F.concat_ws("\u0001", "x.d", "x.v").alias("__cat")))
    cats = small_key_list(stacked, "__cat")
    names = [f"__c{i}" for i in range(len(cats))]
    counts = stacked.groupBy("status_type_id").pivot("__cat", cats).count()
    counts = counts.toDF("status_type_id", *names)
    vec = totals.join(counts, "status_type_id", "left")
    med = exact_percentiles(data, ["status_type_id"], "duration_days", {"__median": 0.5})
    vec = vec.join(med, "status_type_id", "left")
    vec = vec.withColumn("__logmed", F.log1p(F.greatest(F.col("__median"), F.lit(0.0))))
    mx = vec.agg(F.max("__logmed").alias("__mx"))
    vec = with_totals(vec, mx)
    share_cols = [F.coalesce(F.col(n), F.lit(0)).cast("double") / F.col("__n") for n in names]
    dur = F.when(F.col("__mx") > 0, F.col("__logmed") / F.col("__mx")).otherwise(F.lit(0.0))
    return vec.select("status_type_id", F.array(*share_cols, dur).alias("__f")), names


def cluster_status_types(status: DataFrame, window_start: str, as_of: str, k: int = 7,
                         seed: int = 7) -> DataFrame:
    """Cluster status types by how they are used, never by their names."""
    dims = {"applied_by_role": True, "account_type": False, "sales_stage": False, "outcome": True}
    vectors, _ = status_type_vectors(status, window_start, as_of, dims)
    n_types = vectors.count()
    assigned, _ = kmeans_fixed_point(vectors, "__f", min(k, n_types), seed)
    return assigned.select("status_type_id", "cluster", "distance")
