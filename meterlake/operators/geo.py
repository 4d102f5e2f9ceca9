"""Zone centroids from polygon vertices.

Each ring is a closed sequence of lon/lat vertices ordered by ``seq``. Edges
come from ``lead`` over a window partitioned by ring, so every ring is handled
by one task and the work spreads across rings. The shoelace sums give each
ring's area and centroid; shells (ring 0) add, holes subtract, and all parts
of a zone combine, weighted by area. Coordinates are taken relative to the
ring's first vertex before the products, which keeps precision for small
polygons far from the origin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ring_moments(vertices: DataFrame) -> DataFrame:
    """Per ring: signed-area-free moments (area >= 0, centroid) in absolute lon/lat."""
    ring = ["location_id", "part", "ring"]
    w = Window.partitionBy(*ring).orderBy("seq")
    first = Window.partitionBy(*ring).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    v = vertices.select(
        *ring,
        "seq",
        F.col("lon").alias("x"),
        F.col("lat").alias("y"),
    )
    v = v.withColumns({"x0": F.first("x").over(first), "y0": F.first("y").over(first)})
    v = v.withColumns({"x1": F.lead("x").over(w), "y1": F.lead("y").over(w)})
    e = v.filter(F.col("x1").isNotNull()).select(
        *ring,
        "x0",
        "y0",
        (F.col("x") - F.col("x0")).alias("ax"),
        (F.col("y") - F.col("y0")).alias("ay"),
        (F.col("x1") - F.col("x0")).alias("bx"),
        (F.col("y1") - F.col("y0")).alias("by"),
    )
    cross = F.col("ax") * F.col("by") - F.col("bx") * F.col("ay")
    m = e.groupBy(*ring).agg(
        F.first("x0").alias("x0"),
        F.first("y0").alias("y0"),
        F.sum(cross).alias("a2"),
        F.sum((F.col("ax") + F.col("bx")) * cross).alias("cx6"),
        F.sum((F.col("ay") + F.col("by")) * cross).alias("cy6"),
    )
    # Signed area is a2 / 2 and the centroid (cx6 / 3a2, cy6 / 3a2) is the same for either winding.
    return m.select(
        *ring,
        (F.abs(F.col("a2")) / 2).alias("area"),
        F.when(F.col("a2") != 0, F.col("x0") + F.col("cx6") / (3 * F.col("a2"))).alias("cx"),
        F.when(F.col("a2") != 0, F.col("y0") + F.col("cy6") / (3 * F.col("a2"))).alias("cy"),
    )


def zone_centroids(vertices: DataFrame) -> DataFrame:
    """One planar, area-weighted centroid per zone, as ``location_id, lat, lon``.

    Zones without vertices are absent. A vertex repeated twice in a row is a
    zero-length edge and changes nothing.
    """
    r = ring_moments(vertices).filter(F.col("area") > 0)
    sign = F.when(F.col("ring") == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    wa = sign * F.col("area")
    z = r.groupBy("location_id").agg(
        F.sum(wa).alias("a"),
        F.sum(wa * F.col("cx")).alias("ax"),
        F.sum(wa * F.col("cy")).alias("ay"),
    )
    return z.select(
        F.col("location_id").cast("int"),
        F.when(F.col("a") != 0, F.col("ay") / F.col("a")).alias("lat"),
        F.when(F.col("a") != 0, F.col("ax") / F.col("a")).alias("lon"),
    )
