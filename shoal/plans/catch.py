"""Jobs over commercial and survey catch records: extracts, cross-tabs,
species rankings, ratios, shares and exports."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.functions.columns import (catch_kg, depth_known, fishing_year, kg0,
                                     settled, vessel_key, year_period)
from shoal.operators import fishery as FX
from shoal.operators.clean import current_records, exclude_zones, zone_match
from shoal.operators.relational import (cross_tab, cumulative_share, gather, monthly_series,
                                        moving_average, share_of_group)
from shoal.plans.common import (TARGET_SPP, current_catch, materialise, output_dir, species,
                                tables, write_parquet)
from shoal.sources.io import run_query

def _non_survey():
    return F.col("source") != "survey"


def _current(spark: SparkSession, sf_dir: str) -> DataFrame:
    return current_catch(tables(spark, sf_dir))


def catch_effort_per_tow(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """One row per commercial trawl event with position, depth, effort and
    catch of a species."""
    ev = FX.catch_effort(_current(spark, sf_dir), spp)
    return ev.select("event_id", "trip_id", "vessel", "date", "major", "x", "y", "depth",
                     "effort_min", "catch_kg", "cpue")


def catch_event_extract(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Per fishing event: target landed/discarded, other and total rockfish,
    and the modal area."""
    tb = tables(spark, sf_dir)
    ev = FX.catch_by_event(current_catch(tb), species(tb), spp)
    return ev.select("source", "trip_id", "event_id", "date", "fid", "major", "minor", "locality",
                     "landed", "discard", "orf", "trf")


def catch_cross_tab(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Dense year x major x fid table of landed tonnes (null fid as 999)."""
    d = _current(spark, sf_dir).filter(F.col("spp") == spp).select(
        F.year("date").alias("year"), "major", "fid", kg0("landed").alias("catch_t"))
    out = cross_tab(d, ["year", "major", "fid"], "catch_t", null_codes={"fid": 999})
    return out.select("year", "major", F.col("fid").cast("int"), "catch_t")


#: Which source is trusted for which fisheries and dates: (source, fids,
#: first date or None, end date (exclusive) or None).
DEFAULT_CUTOVERS = [
    ("trawl_log", (1,), None, None),
    ("harvest_log", (2, 3, 4, 5), "2006-04-01", None),
    ("dockside", (2, 3, 4, 5), None, "2006-04-01"),
]


def trusted_source(cutovers=DEFAULT_CUTOVERS) -> Column:
    """Whether a record's source is the one to use for its fishery and date."""
    trusted = F.lit(False)
    for source, fids, start, end in cutovers:
        rule = (F.col("source") == source) & F.col("fid").isin(list(fids))
        if start:
            rule &= F.col("date") >= F.lit(start).cast("date")
        if end:
            rule &= F.col("date") < F.lit(end).cast("date")
        trusted |= rule
    return F.coalesce(trusted, F.lit(False))


def merge_catch_sources(records: DataFrame, cutovers=DEFAULT_CUTOVERS) -> DataFrame:
    """Keep each source only for its fisheries and valid dates."""
    return records.filter(trusted_source(cutovers))


def merged_catch_tables(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP,
                        out_dir: str | None = None) -> DataFrame:
    """Tonnes by fishing year, fid and major with fid and year totals; writes
    the merged source table and one table per fid."""
    base = output_dir(spark, "merged_catch_tables", out_dir)
    d = _current(spark, sf_dir).filter(F.col("spp") == spp)
    merged = materialise(spark, merge_catch_sources(d), os.path.join(base, "merged"))
    m = merged.select(fishing_year("date").alias("fishing_year"), "fid", "major",
                      (catch_kg() / 1000.0).alias("catch_t"))
    out = (m.rollup("fishing_year", "fid", "major").agg(F.sum("catch_t").alias("catch_t"),
                                                        F.grouping_id().alias("_g"))
           .filter(F.col("fishing_year").isNotNull())
           .filter(F.col("_g").isin(0, 1, 3)).drop("_g"))
    out = materialise(spark, out, os.path.join(base, "by_fid"), ["fid"])
    return out.select("fishing_year", "fid", "major", "catch_t")


def concurrent_species(spark: SparkSession, sf_dir: str, depth: tuple[float, float] = (150, 435),
                       majors: Sequence[int] | None = None, gears: Sequence[int] | None = (1,),
                       years: Sequence[int] | None = None, top: int = 20) -> DataFrame:
    """Top species by landed + discarded weight within a depth, area, gear
    and year range, with percent of the total."""
    tb = tables(spark, sf_dir)
    d = current_catch(tb).filter(_non_survey() & F.col("depth").between(*depth))
    if majors is not None:
        d = d.filter(F.col("major").isin(list(majors)))
    if gears is not None:
        d = d.filter(F.col("gear").isin(list(gears)))
    if years is not None:
        d = d.filter(F.year("date").isin(list(years)))
    agg = d.groupBy("spp").agg((F.sum(kg0("landed")) / 1000.0).alias("landed_t"),
                               (F.sum(kg0("discard")) / 1000.0).alias("discard_t"))
    agg = agg.withColumn("_w", F.col("landed_t") + F.col("discard_t"))
    agg = agg.withColumn("pct", F.try_divide(F.col("_w") * 100.0, F.sum("_w").over(Window.partitionBy())))
    ranked = FX.species_rank(agg, "_w", top)
    names = F.broadcast(species(tb).select("spp", "name"))
    return ranked.join(names, "spp", "left").select("rank", "spp", "name", "landed_t", "discard_t", "pct")


def dominant_species(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Species with the largest catch per year, period, major and gear."""
    d = _current(spark, sf_dir).filter(_non_survey()).select(
        F.year("date").alias("year"), year_period("date").alias("period"), "major", "gear", "spp",
        catch_kg().alias("kg"))
    out = FX.dominant_species(d, ["year", "period", "major", "gear"], "kg")
    return out.select("year", "period", "major", "gear", "spp", (F.col("kg") / 1000.0).alias("catch_t"))


def cooccurring_catch(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Landed and discarded tonnes of every species in events that caught
    the given one."""
    tb = tables(spark, sf_dir)
    d = current_catch(tb).filter(F.col("event_id").isNotNull())
    events = d.filter((F.col("spp") == spp) & ((F.col("landed") > 0) | (F.col("discard") > 0))) \
        .select("event_id").distinct()
    q = d.join(events, "event_id", "left_semi")
    agg = q.groupBy("spp").agg(F.count_distinct("event_id").alias("events"),
                               (F.sum(kg0("landed")) / 1000.0).alias("landed_t"),
                               (F.sum(kg0("discard")) / 1000.0).alias("discard_t"))
    names = F.broadcast(species(tb).select("spp", "name"))
    return agg.join(names, "spp", "left").select("spp", "name", "events", "landed_t", "discard_t")


def bycatch_by_group(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP,
                     depth: tuple[float, float] = (0, 1200)) -> DataFrame:
    """Annual catch of fish groups in a depth range per source; commercial
    sources count only events that caught the target."""
    tb = tables(spark, sf_dir)
    d = current_catch(tb).filter(F.col("event_id").isNotNull() & F.col("depth").between(*depth))
    sp = F.broadcast(species(tb).select("spp", "fish", "rockfish", "flatfish"))
    grp = (F.when(F.col("spp") == spp, "target").when(F.col("rockfish"), "rockfish")
           .when(F.col("flatfish"), "flatfish").when(F.col("fish"), "other_fish")
           .otherwise("invertebrate"))
    d = d.join(sp, "spp").withColumn("spp_group", grp)
    hit = d.filter(F.col("spp") == spp).select("event_id").distinct()
    survey = d.filter(F.col("source") == "survey")
    commercial = d.filter(_non_survey()).join(hit, "event_id", "left_semi")
    both = survey.unionByName(commercial)
    return both.groupBy("source", F.year("date").alias("year"), "spp_group").agg(
        (F.sum(catch_kg()) / 1000.0).alias("catch_t"))


def mean_piece_weight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean weight of one piece per species."""
    return FX.mean_piece_weight(_current(spark, sf_dir)).select("spp", "n", "units", "mean_kg")


def species_catch_matrix(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """Locality x leading-species catch matrix with mean non-zero position
    and depth per locality."""
    d = _current(spark, sf_dir).filter(_non_survey()).select(
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("major", "minor", "locality")],
        "spp", "x", "y", "depth", catch_kg().alias("kg"))
    lead = d.groupBy("spp").agg(F.sum("kg").alias("_t"))
    lead = FX.species_rank(lead, "_t", k).select("spp")
    loc_keys = ["major", "minor", "locality"]
    pos = d.filter(F.col("kg") > 0).groupBy(*loc_keys).agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.avg(depth_known("depth")).alias("depth"))
    cells = d.join(F.broadcast(lead), "spp", "left_semi").groupBy(*loc_keys, "spp") \
        .agg((F.sum("kg") / 1000.0).alias("catch_t"))
    # the k leading codes (k is a parameter, so the list is bounded) are
    # exploded onto every locality
    codes = [r["spp"] for r in lead.collect()]
    grid = d.select(*loc_keys).distinct().withColumn(
        "spp", F.explode(F.array(*[F.lit(c) for c in codes]) if codes else F.array().cast("array<string>")))
    out = grid.join(cells, [*loc_keys, "spp"], "left").withColumn(
        "catch_t", F.coalesce(F.col("catch_t"), F.lit(0.0)))
    return out.join(pos, loc_keys, "left").select(*loc_keys, "spp", "catch_t", "x", "y", "depth")


def catch_ratio_by_area(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Mean per-event discard/landed ratio per fishing year and major, plus
    all majors.  Records without an event are left out."""
    d = _current(spark, sf_dir).filter((F.col("source") == "trawl_log") & F.col("event_id").isNotNull())
    is_s = F.col("spp") == spp
    ev = d.groupBy("event_id").agg(
        F.sum(F.when(is_s, kg0("discard")).otherwise(0.0)).alias("num"),
        F.sum(F.when(is_s, kg0("landed")).otherwise(0.0)).alias("den"),
        F.count_if(is_s).alias("_ns"), F.min("major").alias("major"),
        F.min("date").alias("_d"))
    ev = ev.filter(F.col("_ns") > 0).withColumn("fishing_year", fishing_year("_d"))
    out = FX.ratio_by_group(ev, "num", "den", ["fishing_year", "major"], "major")
    return out.select("fishing_year", "major", F.col("events").cast("bigint"), "ratio")


def monthly_catch_series(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Monthly catch per fid over a gap-free month range."""
    d = _current(spark, sf_dir).filter((F.col("spp") == spp) & F.col("fid").isNotNull()) \
        .select("fid", "date", (catch_kg() / 1000.0).alias("catch_t"))
    return monthly_series(d, ["fid"], "date", "catch_t").select("fid", "month", "catch_t")


def top_localities(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP,
                   pcat: float = 0.95) -> DataFrame:
    """Localities by catch, kept while the cumulative share is within pcat."""
    loc = ["major", "minor", "locality"]
    d = _current(spark, sf_dir).filter(_non_survey() & (F.col("spp") == spp)).select(
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in loc], catch_kg().alias("kg"))
    agg = d.groupBy(*loc).agg(F.sum("kg").alias("kg")).filter(F.col("kg") > 0)
    order = [settled("kg").desc(), *[F.col(c) for c in loc]]
    out = cumulative_share(agg, [], order, "kg", "cum_share")
    out = out.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return out.filter(F.col("cum_share") <= pcat).select(
        "rank", *loc, (F.col("kg") / 1000.0).alias("catch_t"), "cum_share")


def area_share_of_district(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Each minor area's share of its major area's annual catch."""
    d = _current(spark, sf_dir).filter(F.col("spp") == spp).select(
        F.year("date").alias("year"), "major", F.coalesce(F.col("minor"), F.lit(0)).alias("minor"),
        catch_kg().alias("kg"))
    agg = d.groupBy("year", "major", "minor").agg((F.sum("kg") / 1000.0).alias("catch_t"))
    out = share_of_group(agg, ["year", "major"], "catch_t", "share")
    return out.select("year", "major", "minor", "catch_t", "share")


def gear_ternary_shares(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Trawl, hook-and-line and trap shares of each major's catch with
    ternary coordinates."""
    d = _current(spark, sf_dir).filter(_non_survey() & (F.col("spp") == spp)).select(
        "major", FX.gear_class().alias("cls"), catch_kg().alias("kg"))
    return FX.ternary(d, ["major"], "cls", "kg").select("major", "p_trawl", "p_hook", "p_trap", "tx", "ty")


def assign_slip_fishery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fishery of each dockside landing from its gear and heaviest species."""
    tb = tables(spark, sf_dir)
    d = current_catch(tb).filter(F.col("source") == "dockside")
    per = d.groupBy("trip_id", "spp").agg(F.sum(kg0("landed")).alias("kg"),
                                          F.min("gear").alias("gear"))
    trip_gear = d.groupBy("trip_id").agg(F.max(F.col("gear").isin(1, 6)).alias("_trawl"))
    top = FX.dominant_species(per.select("trip_id", "spp", "kg"), ["trip_id"], "kg")
    sp = F.broadcast(species(tb).select("spp", "fish", "rockfish", "flatfish"))
    top = top.join(trip_gear, "trip_id").join(sp, "spp", "left")
    fishery = (F.when(F.col("_trawl"), 1).when(F.col("rockfish"), 5).when(F.col("flatfish"), 2)
               .when(F.col("fish"), 4).otherwise(0))
    return top.select("trip_id", F.col("spp").alias("top_spp"), fishery.cast("int").alias("fishery"))


def trip_sectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One fid and a combined sector name per trip."""
    tb = tables(spark, sf_dir)
    return FX.trip_sectors(tb.catch_records.select("trip_id", "fid", "sector")).select(
        "trip_id", "fid", "sectors")


DEFAULT_ZONES = [(5, 50, 1), (6, 60, 3)]


def exclude_seamount_zones(spark: SparkSession, sf_dir: str, zones=DEFAULT_ZONES,
                           mark_only: bool = False, spp: str = TARGET_SPP,
                           out_dir: str | None = None) -> DataFrame:
    """Remove (or flag) records in excluded zones; writes the kept records
    and returns removed records and tonnes per year."""
    d = _current(spark, sf_dir).filter(F.col("spp") == spp)
    base = output_dir(spark, "exclude_seamount_zones", out_dir)
    write_parquet(exclude_zones(d, zones, mark_only), os.path.join(base, "records"))
    removed = d.filter(zone_match(zones))
    return removed.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("removed"), (F.sum(catch_kg()) / 1000.0).alias("removed_t"))


def export_tables_by_group(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Annual landed tonnes by major for each fid, written one folder per
    fid (``fid=<n>``, overwritten on re-run)."""
    d = _current(spark, sf_dir).filter(_non_survey() & F.col("fid").isNotNull())
    out = d.groupBy("fid", F.year("date").alias("year"), "major").agg(
        (F.sum(kg0("landed")) / 1000.0).alias("landed_t"))
    base = output_dir(spark, "export_tables_by_group", out_dir)
    res = materialise(spark, out, base, ["fid"])
    return res.select(F.col("fid").cast("int"), "year", "major", "landed_t")


#: Total catch per species; a null list or group leaves its filter out.
TOTAL_CATCH_QUERY = """
WITH total AS (
  SELECT spp, sum(kg) / 1000 AS catch_t FROM {catch}
  WHERE depth BETWEEN :min_depth AND :max_depth
    AND CASE WHEN :spp IS NULL THEN spp IN (SELECT spp FROM {species} WHERE rockfish) ELSE array_contains(CAST(:spp AS ARRAY<STRING>), spp) END
    AND (:majors IS NULL OR array_contains(CAST(:majors AS ARRAY<INT>), major))
    AND (:gears IS NULL OR array_contains(CAST(:gears AS ARRAY<INT>), gear))
  GROUP BY spp HAVING sum(kg) > 0)
SELECT spp, catch_t FROM total
"""


def parameterised_catch_query(spark: SparkSession, sf_dir: str, group: Sequence[str] | None = None,
                              majors: Sequence[int] | None = None, gears: Sequence[int] | None = None,
                              depth: tuple[float, float] = (0, 1200), top: int = 20) -> DataFrame:
    """Total catch per species within bound filters, top species first.

    The group is a code list (default all rockfish), majors and gears are lists
    (default all), and ``top`` is the number of species to report.
    """
    tb = tables(spark, sf_dir)
    params = {"spp": group and list(group), "majors": majors and list(majors), "gears": gears and list(gears),
              "min_depth": float(depth[0]), "max_depth": float(depth[1])}
    total = run_query(spark, TOTAL_CATCH_QUERY, params, catch=current_catch(tb).withColumn("kg", catch_kg()), species=species(tb))
    return FX.species_rank(total, "catch_t", top).select("rank", "spp", "catch_t")


def catch_measures_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed, discard and piece columns of current records as measure rows."""
    cur = current_records(tables(spark, sf_dir).catch_records)
    return gather(cur, ["record_id"], ["landed", "discard", "landed_pcs", "discard_pcs"])


def approx_piece_weight_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of piece weight per species
    and year (rank error about 1/accuracy of n)."""
    d = _current(spark, sf_dir).filter((F.col("landed") > 0) & (F.col("landed_pcs") > 0))
    pw = kg0("landed") / F.col("landed_pcs")
    out = d.groupBy("spp", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(pw, [0.5, 0.9], accuracy).alias("_q"))
    return out.select("spp", "year", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"))


def approx_distinct_vessels(spark: SparkSession, sf_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct vessels (HyperLogLog++) per year and major."""
    d = tables(spark, sf_dir).catch_records.filter(_non_survey())
    return d.groupBy(F.year("date").alias("year"), "major").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(vessel_key("vessel"), rsd).cast("double").alias("vessels"))


STOCK_RULES = [
    ("major in (3, 4)", "S1"),
    ("major = 5 and minor between 50 and 54", "S2A"),
    ("major = 5", "S2B"),
    ("major in (6, 7)", "S3"),
    ("major in (8, 9)", "S4"),
]


def assign_stock_areas(spark: SparkSession, sf_dir: str, rules=STOCK_RULES) -> DataFrame:
    """Stock area of each distinct (major, minor, locality) from ordered rules."""
    from shoal.operators.clean import assign_areas
    d = tables(spark, sf_dir).catch_records.select("major", "minor", "locality").distinct()
    stock = assign_areas([(F.expr(c), lab) for c, lab in rules])
    return d.select("major", "minor", "locality", stock.alias("stock"))


def moving_average_catch(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP,
                         period: int = 270, every: int = 10) -> DataFrame:
    """Moving average of per-event catch over date windows per major."""
    ev = FX.catch_effort(_current(spark, sf_dir), spp).select("major", "date", "catch_kg")
    out = moving_average(ev, ["major"], "date", "catch_kg", period, every)
    return out.select("major", "end_date", "n", F.col("mean").alias("mean_kg"))


def fishing_depth_profile(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP,
                          width: float = 25.0) -> DataFrame:
    """Depth bins of trawl events with effort, catch and cumulative share."""
    ev = FX.catch_effort(_current(spark, sf_dir), spp)
    return FX.depth_profile(ev, width).select("bin", "events", "effort_h", "catch_t", "cum_share")


def apportion_unknown_area(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Relabel records with unknown minor so each known minor of the major
    receives its catch-weighted share of them."""
    d = _current(spark, sf_dir).filter((F.col("spp") == spp) & (F.col("major") != 0)) \
        .select("record_id", "major", "minor", kg0("landed").alias("w"))
    known = d.filter(F.col("minor").isNotNull()).groupBy("major", "minor").agg(F.sum("w").alias("w"))
    tot = known.groupBy("major").agg(F.sum("w").alias("_t")).filter(F.col("_t") > 0)
    known = known.join(tot, "major")
    wk = Window.partitionBy("major").orderBy("minor").rowsBetween(Window.unboundedPreceding, 0)
    known = known.withColumn("_c", F.sum("w").over(wk) / F.col("_t"))
    unknown = d.filter(F.col("minor").isNull())
    n = unknown.groupBy("major").agg(F.count(F.lit(1)).alias("_n"))
    known = known.join(n, "major")
    known = known.withColumn("_q", F.bround(F.col("_c") * F.col("_n"), 0).cast("long"))
    known = known.withColumn("_q0", F.coalesce(F.lag("_q").over(Window.partitionBy("major").orderBy("minor")),
                                               F.lit(0)))
    # rank within major from global positions, so a heavy major is not one task
    from shoal.operators.relational import global_positions
    ranked = global_positions(unknown, ["major", "record_id"], "_g")
    first = ranked.groupBy("major").agg(F.min("_g").alias("_g0"))
    ranked = ranked.join(first, "major").withColumn("_r", F.col("_g") - F.col("_g0") + 1)
    j = ranked.join(known.select("major", F.col("minor").alias("new_minor"), "_q0", "_q"),
                    (ranked["major"] == known["major"]) & (F.col("_r") > F.col("_q0")) & (F.col("_r") <= F.col("_q")))
    return j.select("record_id", ranked["major"], F.col("new_minor").cast("int").alias("minor"))


def sample_every_nth(spark: SparkSession, sf_dir: str, n: int = 10,
                     out_dir: str | None = None) -> DataFrame:
    """Every n-th row of catch_records in (entered_ts, record_id) order.

    Global positions come from per-partition counts of a range-partitioned
    sort (a small table of offsets), not from a single-partition window.
    The total row count is written as a side output.
    """
    from shoal.operators.relational import global_positions
    d = tables(spark, sf_dir).catch_records.select("record_id", "entered_ts")
    pos = global_positions(d, ["entered_ts", "record_id"])
    out = pos.filter(F.col("position") % n == 0).select("position", "record_id", "entered_ts")
    base = output_dir(spark, "sample_every_nth", out_dir)
    write_parquet(d.agg(F.count(F.lit(1)).alias("rows")), os.path.join(base, "row_count"))
    return out


_SPP = "CASE WHEN length(trim(spp)) >= 3 THEN trim(spp) ELSE lpad(trim(spp), 3, '0') END"
_KG = "CASE WHEN coalesce(lower(trim(unit)), 'kg') = 'lb' THEN {c} / 2.20459 ELSE {c} END"
#: Current catch records: the latest entered version of each record_id (DuckDB SQL).
CURRENT_RECORDS_SQL = """
SELECT * FROM catch_records
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY entered_ts DESC) = 1
"""

#: Mean kg per piece per species, averaged over units (DuckDB SQL).
MEAN_PIECE_WEIGHT_SQL = """
WITH cur AS (""" + CURRENT_RECORDS_SQL + """),
d AS (SELECT """ + _SPP + """ AS spp, coalesce(lower(trim(unit)), 'kg') AS u, landed / landed_pcs AS pw
      FROM cur WHERE landed > 0 AND landed_pcs > 1),
pu AS (SELECT spp, u, CASE WHEN u = 'lb' THEN avg(pw) / 2.20459 ELSE avg(pw) END AS m, count(*) AS n
       FROM d GROUP BY spp, u)
SELECT spp, sum(n)::BIGINT AS n, count(*)::BIGINT AS units, avg(m) AS mean_kg FROM pu GROUP BY spp
"""

#: Dense year x major x fid table of landed tonnes of species 417 (DuckDB SQL).
CATCH_CROSS_TAB_SQL = """
WITH cur AS (""" + CURRENT_RECORDS_SQL + """),
d AS (SELECT year(date) AS y, major, coalesce(fid, 999) AS fid,
             coalesce(""" + _KG.format(c="landed") + """, 0) AS kg
      FROM cur WHERE """ + _SPP + """ = '417'),
a AS (SELECT y, major, fid, sum(kg) / 1000 AS catch_t FROM d GROUP BY y, major, fid),
g AS (SELECT * FROM (SELECT DISTINCT y FROM d) CROSS JOIN (SELECT DISTINCT major FROM d)
      CROSS JOIN (SELECT DISTINCT fid FROM d))
SELECT g.y AS year, g.major, g.fid, coalesce(a.catch_t, 0) AS catch_t
FROM g LEFT JOIN a USING (y, major, fid)
"""
