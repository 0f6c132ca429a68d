"""K-means clusters of vectors in exact integer arithmetic, by column expressions alone.

Components become fixed-point integers, so sums, means and distances are exact and a run gives
the same clusters for any layout of the rows. The centroids, a few small arrays, stand as literals
in each round's plan; a round is one pass that adds up every column per cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import saved

SIZE = 64
CLUSTERS = 8
ROUNDS = 10
SEED = 3
# Steps of the fixed-point components in 1.0.
SCALE = 1024
# Fixed-point components are held within this bound, so that a squared distance fits a bigint.
BOUND = 2**27


def fixed_point(vector: Column, size: int) -> Column:
    """floor(SCALE * x) of each component; null unless all ``size`` components are finite."""
    sound = (F.size(vector) == size) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.greatest(
        F.least(F.floor(x.cast("double") * SCALE), F.lit(BOUND)), F.lit(-BOUND)).cast("int"))
    return F.when(sound, whole)


def literal_arrays(centroids: list[list[int]]) -> Column:
    return F.expr("array({})".format(", ".join(
        "array({})".format(", ".join(f"{n}L" for n in c)) for c in centroids)))


def nearest(point: Column, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the centroid closest to ``point``; the first of equally close ones."""
    def distance(centroid: Column) -> Column:
        squares = F.zip_with(point, centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, s: total + s)

    return F.array_min(F.transform(literal_arrays(centroids), lambda c, n: F.struct(
        distance(c).alias("distance"), n.alias("cluster"))))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The points whose ids have the smallest hashes; points without an id come last."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(mark.asc_nulls_last(), "point").limit(clusters).select("point")
    return [list(r.point) for r in rows.collect()]


def moved_centroids(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Every centroid at the mean of its points, rounded down; those without points stay."""
    sums = [F.expr(f"sum(point[{n}])") for n in range(len(centroids[0]))]
    # One row per cluster.
    rows = points.groupBy(nearest(F.col("point"), centroids)["cluster"].alias("cluster")).agg(
        F.count("*").alias("n"), *sums).collect()
    moved = list(centroids)
    for cluster, n, *totals in rows:
        moved[cluster] = [total // n for total in totals]
    return moved


def cluster_vectors(vectors: DataFrame, size: int = SIZE, clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) for each usable vector.

    ``vectors`` holds vec_id and embedding. Vectors that are null, have other than ``size``
    components or a null or non-finite one get no row. ``distance`` is the squared Euclidean
    distance to the cluster's final ``centroid``; the inertias are its sums over the cluster and
    over all vectors, null beyond a bigint. Components beyond BOUND / SCALE count as that value.
    Repeated rows count as often as they come; with fewer vectors than ``clusters`` each is a
    centroid; an empty table gives an empty result. Other columns are ignored.
    """
    points = saved(
        vectors.select("vec_id", fixed_point(F.col("embedding"), size).alias("point"))
        .where("point is not null"), "points")
    centroids = first_centroids(points, clusters, seed)
    if not centroids:
        return points.select(
            "vec_id", F.lit(0).alias("cluster"), *[
                F.lit(0).cast("bigint").alias(c) for c in ("distance", "cluster_inertia",
                                                           "inertia")],
            F.col("point").cast("array<bigint>").alias("centroid"))
    for _ in range(rounds):
        moved = moved_centroids(points, centroids)
        if moved == centroids:  # further rounds would change nothing
            break
        centroids = moved
    placed = saved(points.select("vec_id", nearest(F.col("point"), centroids).alias("near"))
                   .select("vec_id", "near.cluster", "near.distance"), "clusters")
    sums = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = placed.agg(F.try_sum("distance").alias("inertia"))
    # One row per cluster, and one row.
    return placed.join(F.broadcast(sums), "cluster").crossJoin(F.broadcast(total)).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        literal_arrays(centroids)[F.col("cluster")].alias("centroid"))


def centroid_digest(centroid: Column) -> Column:
    """SHA-256 of the components as decimal integers joined by commas."""
    return F.sha2(F.array_join(centroid.cast("array<string>"), ","), 256)


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of all vectors of the folder ``root``."""
    found = cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        centroid_digest(F.col("centroid")).alias("centroid_sha256"))
