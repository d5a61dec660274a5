"""Peer clusters of schools by their normalised category spending.

Each school becomes a vector of its category ratios (0 where it has none of a
kept category, and for zero-mean categories) and Spark MLlib's k-means groups
the vectors, iterating until the centres move less than the tolerance or the
iteration limit is reached.  Vectors are assembled with array expressions,
with no Python per row; only the k centres travel to the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.attribution import bounded_broadcast
from ledgerlens.operators.ordering import with_position


def spending_profiles(normalized: DataFrame) -> tuple[DataFrame, int]:
    """One dense ratio vector per school, and the number of categories."""
    categories = normalized.select("account_desc").distinct()
    indexed = with_position(
        categories, [F.col("account_desc").asc_nulls_first()], name="idx", start=0
    )
    width = indexed.count()
    lookup = bounded_broadcast(indexed)
    cells = normalized.join(lookup, normalized["account_desc"].eqNullSafe(lookup["account_desc"])).select(
        "school", "idx", F.coalesce(F.col("ratio"), F.lit(0.0)).alias("ratio")
    )
    by_index = cells.groupBy("school").agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "ratio"))).alias("cells")
    )
    slots = F.sequence(F.lit(0), F.lit(max(width - 1, 0)))
    dense = F.transform(slots, lambda i: F.coalesce(F.element_at(F.col("cells"), i), F.lit(0.0)))
    return by_index.select("school", array_to_vector(dense).alias("features")), width


def spending_clusters(
    normalized: DataFrame,
    k: int = 4,
    max_iter: int = 50,
    tol: float = 1e-6,
    seed: int = 7,
) -> DataFrame:
    """Cluster id per school and its distance to the cluster centre.

    The profiles are checkpointed to the session's checkpoint folder first, so
    the k-means iterations and the final assignment read one small table
    instead of re-running the attribution pipeline behind ``normalized``.
    """
    profiles, width = spending_profiles(normalized.checkpoint())
    profiles = profiles.checkpoint()
    schools = profiles.count()
    if schools == 0 or width == 0:
        return profiles.select("school", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    model = KMeans(
        k=max(1, min(k, schools)), maxIter=max_iter, tol=tol, seed=seed, featuresCol="features"
    ).fit(profiles)
    centres = model.clusterCenters()
    assigned = model.transform(profiles)
    centre_table = profiles.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "prediction int, centre array<double>"
    )
    # k centre rows: small by construction.
    with_centre = assigned.join(F.broadcast(centre_table), "prediction")
    features = F.col("_f")
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(features, F.col("centre"), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return with_centre.withColumn("_f", vector_to_array("features")).select(
        "school", F.col("prediction").cast("int").alias("cluster"), distance.alias("distance")
    )
