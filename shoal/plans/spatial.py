"""Spatial jobs: polygon labels of fishing events, area reassignment,
occurrence shares, extent of occurrence, habitat area and cell clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.functions.columns import catch_kg
from shoal.operators import fishery as FX
from shoal.operators import spatial as SP
from shoal.operators.clean import exclude_zones
from shoal.plans.catch import DEFAULT_ZONES
from shoal.plans.common import TARGET_SPP, current_catch, tables
from shoal.session import stage


def _events(spark: SparkSession, sf_dir: str, spp: str, *more: Column) -> DataFrame:
    """Trawl events with a position, written once: jobs look up the polygons of
    the positions and join them to the events again."""
    events = FX.catch_effort(current_catch(tables(spark, sf_dir)), spp, more=more)
    unused = ("trip_id", "vessel", "date", "depth", "effort_min", "gear", "cpue")
    return stage(events.filter("x is not null and y is not null").drop(*unused), "trawl-events")


def assign_polygon_areas(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Label of the area polygon containing each trawl event position."""
    ev = _events(spark, sf_dir, spp)
    hits = SP.points_in_polygons(ev, tables(spark, sf_dir).area_polygons)
    out = ev.select("event_id", F.col("major").alias("reported_major")).join(hits, "event_id", "left")
    return out.select("event_id", "pid", "label", "reported_major", F.col("pid").isNotNull().alias("in_polygon"))


def reassign_area(spark: SparkSession, sf_dir: str, pid: int = 50,
                  localities: Sequence[tuple[int, int, int]] = ((5, 52, 1), (5, 52, 2)),
                  new_major: int = 10, spp: str = TARGET_SPP) -> DataFrame:
    """Move events inside a polygon or in listed localities to a new major."""
    ev = _events(spark, sf_dir, spp, F.mode(F.struct("major", "minor", "locality"), True).alias("loc"))
    inside = SP.points_in_polygons(ev, tables(spark, sf_dir).area_polygons, pids=[pid]) \
        .select("event_id", F.lit(True).alias("_in"))
    listed = F.lit(False)
    for a, b, c in localities:
        listed = listed | ((F.col("loc.major") == a) & (F.col("loc.minor") == b) & (F.col("loc.locality") == c))
    j = ev.select("event_id", "loc", F.col("major").alias("old_major")).join(inside, "event_id", "left")
    move = F.coalesce(F.col("_in"), F.lit(False)) | F.coalesce(listed, F.lit(False))
    j = j.withColumn("new_major", F.when(move, F.lit(new_major)).otherwise(F.col("old_major")))
    return j.select("event_id", "old_major", "new_major", (F.col("new_major") != F.col("old_major")).alias("moved"))


def percent_occurrence(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Catch-weighted percent of events per area polygon (no Land, Unknown)."""
    ev = _events(spark, sf_dir, spp)
    hits = SP.points_in_polygons(ev, tables(spark, sf_dir).area_polygons)
    j = ev.select("event_id", "catch_kg").join(hits, "event_id").filter(~F.col("label").isin("Land", "Unknown"))
    agg = j.groupBy("label").agg(F.count(F.lit(1)).alias("events"), F.sum("catch_kg").alias("_c"))
    tot = F.sum("_c").over(Window.partitionBy())
    return agg.select("label", "events", F.try_divide(F.col("_c") * 100.0, tot).alias("pct"))


def extent_of_occurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convex hull area (km^2) of the distinct positions where each species
    was caught."""
    cur = current_catch(tables(spark, sf_dir))
    pts = cur.filter(F.col("x").isNotNull() & F.col("y").isNotNull() & (catch_kg() > 0)) \
        .select("spp", "x", "y").distinct()
    stats = pts.groupBy("spp").agg(F.count(F.lit(1)).alias("points"), F.avg("y").alias("_lat0"))
    hulls = SP.convex_hulls(pts, "spp")
    areas = SP.hull_area(hulls, "spp")
    scale = F.lit(SP.KM_PER_DEG_LON) * F.cos(F.radians("_lat0")) * F.lit(SP.KM_PER_DEG_LAT)
    out = areas.join(stats, "spp").filter((F.col("hull_vertices") >= 3) & (F.col("area") > 0))
    return out.select("spp", "points", "hull_vertices", (F.col("area") * scale).alias("area_km2"))


FISHERIES = {1: "trawl", 2: "halibut", 3: "sablefish", 4: "dogfish_lingcod", 5: "rockfish_line"}


def extent_on_water(spark: SparkSession, sf_dir: str, zones: Sequence[tuple[int, int, int]] = DEFAULT_ZONES) -> DataFrame:
    """Convex hull of each species' catch positions, the sea area in it, and the fishing events behind it.

    Catch in the excluded ``zones`` does not count.  Sea area is that of the
    depth-grid cells whose centre lies in or on the hull.
    """
    tb = tables(spark, sf_dir)
    cur = exclude_zones(current_catch(tb).filter(F.col("x").isNotNull() & F.col("y").isNotNull() & (catch_kg() > 0)), zones)
    # one row per species, position and event, written once: hulls, latitudes and events read it
    caught = stage(cur.select("spp", "x", "y", "fid", "event_id").distinct(), "catch-positions")
    points = caught.select("spp", "x", "y").distinct()
    latitude = points.groupBy("spp").agg(F.avg("y").alias("_lat0"))
    hulls = stage(SP.convex_hulls(points, "spp"), "catch-hulls")
    scale = F.lit(SP.KM_PER_DEG_LON) * F.cos(F.radians("_lat0")) * F.lit(SP.KM_PER_DEG_LAT)
    extent = (SP.hull_area(hulls, "spp").filter((F.col("hull_vertices") >= 3) & (F.col("area") > 0)).join(latitude, "spp")
              .select("spp", (F.col("area") * scale).alias("area_km2")))
    side = F.col("step") * SP.KM_PER_DEG_LAT
    sea = tb.depth_grid.dropDuplicates(["cell_id"]).filter("depth >= 0").select(
        "x", "y", (side * F.col("step") * SP.KM_PER_DEG_LON * F.cos(F.radians("y"))).alias("area"))
    water = SP.area_in_hulls(hulls, sea, "spp").withColumnRenamed("area", "water_km2")
    events = caught.groupBy("spp", "fid").agg(F.count_distinct("event_id").alias("_n")).groupBy("spp").agg(
        *[F.coalesce(F.sum(F.when(F.col("fid") == fid, F.col("_n"))), F.lit(0)).alias(name) for fid, name in FISHERIES.items()])
    return (extent.join(water, "spp", "left").join(events, "spp")
            .select("spp", "area_km2", F.coalesce("water_km2", F.lit(0.0)).alias("water_km2"), *FISHERIES.values()))


def habitat_area(spark: SparkSession, sf_dir: str, depth: tuple[float, float] = (150.0, 435.0)) -> DataFrame:
    """Sea area (km^2) within a depth band, per sediment class and overall.

    Cells of the depth grid count whole, by the depth at their centre.  Cells
    without a sediment are in class ``unmapped``; the overall row is ``all``.
    """
    cells = tables(spark, sf_dir).depth_grid.dropDuplicates(["cell_id"]).filter(F.col("depth").between(*depth))
    side = F.col("step") * SP.KM_PER_DEG_LAT
    area = side * F.col("step") * SP.KM_PER_DEG_LON * F.cos(F.radians("y"))
    sediment = F.coalesce(F.lower(F.trim("sediment")), F.lit("unmapped"))
    return (cells.select(sediment.alias("sediment"), area.alias("area")).rollup("sediment")
            .agg(F.count(F.lit(1)).alias("cells"), F.sum("area").alias("area_km2"))
            .withColumn("sediment", F.coalesce("sediment", F.lit("all"))))


def species_cluster_map(spark: SparkSession, sf_dir: str, k: int = 8, dx: float = 0.1, dy: float = 0.075,
                        min_presence: float = 0.1, restarts: int = 5, sample_cells: int = 400,
                        seed: int = 42) -> DataFrame:
    """Cluster grid cells by species composition into k groups (k-medoids,
    Manhattan distance) and label each group by its leading species."""
    from shoal.operators.cluster import cluster_cells
    cur = current_catch(tables(spark, sf_dir)).filter(
        (F.col("source") != "survey") & F.col("x").isNotNull() & F.col("y").isNotNull())
    x0, y0 = SP.grid_cell("x", "y", dx, dy)
    cells = cur.select(x0, y0, "spp", catch_kg().alias("kg"))
    return cluster_cells(cells, k=k, min_presence=min_presence, restarts=restarts,
                         sample_cells=sample_cells, seed=seed)
