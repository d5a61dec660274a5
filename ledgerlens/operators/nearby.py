"""Nearest neighbours on the globe, found through a grid that widens until they are certain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.tables import written

EARTH_KM = 6371.0
#: Cell sizes grow by this factor for places whose neighbours are not yet certain.
WIDENING = 4.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2.0))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cells(size: float) -> list[Column]:
    """A place's cell in a grid of cubes around the globe; there, no pole or date line needs care."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(axis * EARTH_KM / size).alias(f"cell{i}") for i, axis in enumerate(axes)]


def nearest_places(places: DataFrame, group: str, count: int = 3, first_km: float = 0.5) -> DataFrame:
    """(name, rank, neighbour, distance_km) of the ``count`` nearest others with an equal ``group``.

    ``places`` holds (name, latitude, longitude) and the group; names are
    unique.  Ties go by name.  A place within one cell size stands in the same
    or an adjoining cell, so as soon as that many are found within it, no
    nearer one can be missing; only the places still open look further, in
    larger cells.  Dense areas are thus settled while cells are small.
    """
    spark = places.sparkSession
    places = written(spark, places.select("name", group, "latitude", "longitude"), "nearby")
    sizes = places.groupBy(group).agg((F.count(F.lit(1)) - 1).alias("others"))
    left = places.join(sizes, group).withColumn("needed", F.least("others", F.lit(count))).where("needed > 0")
    left = written(spark, left, "nearby")
    found, size = None, first_km
    while not left.isEmpty():
        cells = ["cell0", "cell1", "cell2"]
        others = places.select(group, F.col("name").alias("neighbour"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), *_cells(size))
        around = left.select("*", *_cells(size))
        for cell in cells:
            around = around.withColumn(cell, F.explode(F.array(*(F.col(cell) + step for step in (-1, 0, 1)))))
        pairs = around.join(others, [group, *cells]).where("name <> neighbour")
        pairs = pairs.withColumn("distance_km", distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")))
        order = Window.partitionBy("name").orderBy("distance_km", "neighbour")
        near = pairs.where(F.col("distance_km") <= size).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        near = written(spark, near.select("name", "rank", "neighbour", "distance_km", "needed"), "nearby")
        done = near.where("rank = needed").select("name")
        settled = near.join(done, "name", "left_semi").select("name", "rank", "neighbour", "distance_km")
        found = settled if found is None else found.unionByName(settled)
        left = written(spark, left.join(done, "name", "left_anti"), "nearby")
        size *= WIDENING
    return found if found is not None else spark.createDataFrame([], "name string, rank int, neighbour string, distance_km double")


def nearby_spending(summary: DataFrame, roster: DataFrame, count: int = 3) -> DataFrame:
    """Each school's spending per student beside that of the nearest schools of its type.

    Schools without that figure or without coordinates take no part, nor do
    those east of Greenwich, where a sign is known to be wrong.
    """
    placed = roster.where("latitude is not null and longitude <= 0").select("school", "school_type", "latitude", "longitude")
    schools = written(summary.sparkSession, summary.where("per_student is not null").select("school", "per_student").join(placed, "school"), "nearby")
    near = nearest_places(schools.withColumnRenamed("school", "name"), "school_type", count)
    figures = schools.select("school", "per_student")
    return (
        near.withColumnRenamed("name", "school").join(figures, "school")
        .join(figures.select(F.col("school").alias("neighbour"), F.col("per_student").alias("neighbour_per_student")), "neighbour")
        .select("school", "rank", "neighbour", "distance_km", "per_student", "neighbour_per_student")
    )
