"""Commercial catch extracts: per-event summaries, modal areas, species
rankings, ratios, shares and fleet summaries.

Inputs are current catch records with normalised species codes (see
``shoal.plans.common.current_catch``).  Small fixed lookups (species list,
rule tables) are broadcast; everything else is grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.functions.columns import (catch_kg, depth_known, ratio_zero_rule,
                                     right_closed_bin, settled, to_kg)
from shoal.operators.relational import top_by_group


#: Stands for a missing area code where codes are counted.
NO_AREA = 2**31 - 1


def modal_value(df: DataFrame, keys: Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """Most frequent value of ``column`` per key; ties go to the lowest value
    (nulls last)."""
    name = name or column
    counts = df.groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_n"))
    order = F.struct(-F.col("_n"), F.col(column).isNull(), F.col(column))
    return counts.groupBy(*keys).agg(F.min_by(F.col(column), order).alias(name))


def modal_area(df: DataFrame, keys: Sequence[str],
               levels: Sequence[str] = ("major", "minor", "locality")) -> DataFrame:
    """Most frequent first level per key, then the most frequent next level
    among records of the chosen value(s), and so on (highest count, then
    lowest code, null last).  Records are read and counted once."""
    counts = df.groupBy(*keys, *levels).agg(F.count(F.lit(1)).alias("_n")).repartition(*keys)
    order = []
    for i, level in enumerate(levels, 1):
        within = Window.partitionBy(*keys, *levels[:i])
        counts = counts.withColumn(f"_n{i}", F.sum("_n").over(within))
        order += [-F.col(f"_n{i}"), F.col(level).isNull(), F.col(level)]
    named = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    return (counts.groupBy(*keys).agg(F.min_by(F.struct(*levels), F.struct(*named)).alias("_m"))
            .select(*keys, *[F.col("_m")[c].alias(c) for c in levels]))


def catch_effort(current: DataFrame, spp: str, source: str | None = "trawl_log",
                 all_species: bool = False, more: Sequence[Column] = ()) -> DataFrame:
    """One row per fishing event with position, depth, effort and catch.

    vessel: trimmed, case-folded, lowest; date: earliest; major: most
    frequent (ties lowest); x, y, depth: means of known values (depth 0 and
    9999 unknown); effort_min: largest; catch_kg of ``spp`` (or of all
    species) with lb converted; cpue = catch_kg per hour of effort.  ``more``
    are further aggregates of an event's records.
    """
    d = current if source is None else current.filter(F.col("source") == source)
    d = d.filter(F.col("event_id").isNotNull())
    wt = catch_kg()
    is_spp = F.lit(True) if all_species else (F.col("spp") == spp)
    ev = d.groupBy("event_id").agg(
        F.min("trip_id").alias("trip_id"),
        F.min(F.lower(F.trim("vessel"))).alias("vessel"),
        F.min("date").alias("date"),
        F.avg("x").alias("x"), F.avg("y").alias("y"),
        F.avg(depth_known("depth")).alias("depth"),
        F.max("effort_min").alias("effort_min"),
        F.sum(F.when(is_spp, wt).otherwise(0.0)).alias("catch_kg"),
        F.first("gear").alias("gear"),
        # no value is a value too, and the last choice among equals
        F.nullif(F.mode(F.coalesce("major", F.lit(NO_AREA)), True), F.lit(NO_AREA)).alias("major"), *more)
    return ev.withColumn("cpue", F.when(F.col("effort_min") != 0,
                                        F.col("catch_kg") / (F.col("effort_min") / 60.0)))


def record_weights(current: DataFrame, species: DataFrame) -> DataFrame:
    """Landed and discarded kg per record: weight if positive, else pieces x
    mean piece weight (null as 1) if positive, else 0."""
    sp = F.broadcast(species.select("spp", "fish", "rockfish", "mean_weight"))
    d = current.join(sp, "spp", "inner")
    mw = F.coalesce(F.col("mean_weight"), F.lit(1.0))

    def weight(w: str, pcs: str) -> Column:
        kg = to_kg(w)
        est = F.col(pcs) * mw
        return F.when(kg > 0, kg).when(est > 0, est).otherwise(0.0)

    return d.withColumn("landed_kg", weight("landed", "landed_pcs")) \
            .withColumn("discard_kg", weight("discard", "discard_pcs"))


def catch_by_event(current: DataFrame, species: DataFrame, spp: str) -> DataFrame:
    """Per (source, trip, event): landed and discarded kg of the target,
    other-rockfish and all-rockfish landings, and the modal area."""
    d = record_weights(current.filter(F.col("event_id").isNotNull()), species) \
        .filter(F.col("fish"))
    d = d.withColumn("major", F.coalesce(F.col("major"), F.lit(0)))
    keys = ["source", "trip_id", "event_id"]
    is_t = F.col("spp") == spp
    rock = F.coalesce(F.col("rockfish"), F.lit(False))
    ev = d.groupBy(*keys).agg(
        F.min("date").alias("date"), F.min("fid").alias("fid"),
        F.sum(F.when(is_t, F.col("landed_kg")).otherwise(0.0)).alias("landed"),
        F.sum(F.when(is_t, F.col("discard_kg")).otherwise(0.0)).alias("discard"),
        F.sum(F.when(rock & ~is_t, F.col("landed_kg")).otherwise(0.0)).alias("orf"),
        F.sum(F.when(rock, F.col("landed_kg")).otherwise(0.0)).alias("trf"))
    return ev.join(modal_area(d, keys), keys)


def species_rank(df: DataFrame, value: str, top: int | None, order_key: str = "spp",
                 name: str = "rank") -> DataFrame:
    """Rank rows by ``value`` descending, ties by code; keep ranks up to top.

    The ranked frame is one row per species (bounded by the species list),
    so the global window runs on an aggregate, never on fact rows.
    """
    w = Window.orderBy(settled(value).desc(), F.col(order_key))
    out = df.withColumn(name, F.row_number().over(w).cast("int"))
    return out.filter(F.col(name) <= top) if top else out


def dominant_species(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Species with the largest ``value`` per group; lowest code wins ties."""
    agg = df.groupBy(*by, "spp").agg(F.sum(value).alias(value))
    return top_by_group(agg, by, [-settled(value), F.col("spp")])


def ratio_by_group(events: DataFrame, num: str, den: str, by: Sequence[str],
                   all_label_col: str) -> DataFrame:
    """Mean of per-row ratios (x/0 = 1, 0/0 = 0) per group, plus a row per
    remaining keys with ``all_label_col`` null over all groups."""
    e = events.withColumn("_ratio", ratio_zero_rule(F.col(num), F.col(den)))
    rest = [k for k in by if k != all_label_col]
    per = e.groupBy(*by).agg(F.count(F.lit(1)).alias("events"), F.avg("_ratio").alias("ratio"))
    tot = e.groupBy(*rest).agg(F.count(F.lit(1)).alias("events"), F.avg("_ratio").alias("ratio")) \
        .withColumn(all_label_col, F.lit(None).cast("int"))
    return per.unionByName(tot)


def gear_class(gear: str = "gear") -> Column:
    g = F.col(gear)
    return (F.when(g.isin(1, 6), "trawl").when(g.isin(4, 5, 8), "hook_line")
            .when(g == 2, "trap"))


def ternary(df: DataFrame, by: Sequence[str], cls: str, value: str,
            classes: Sequence[str] = ("trawl", "hook_line", "trap"),
            names: Sequence[str] = ("p_trawl", "p_hook", "p_trap")) -> DataFrame:
    """Shares of three classes per group and ternary coordinates
    x = p2 + p3/2, y = sqrt(3) p3 / 2."""
    aggs = [F.sum(F.when(F.col(cls) == c, F.col(value)).otherwise(0.0)).alias(n)
            for c, n in zip(classes, names)]
    out = df.groupBy(*by).agg(*aggs)
    tot = sum((F.col(n) for n in names), F.lit(0.0))
    out = out.withColumn("_t", tot).filter(F.col("_t") > 0)
    for n in names:
        out = out.withColumn(n, F.col(n) / F.col("_t"))
    return (out.withColumn("tx", F.col(names[1]) + F.col(names[2]) / 2)
            .withColumn("ty", F.sqrt(F.lit(3.0)) * F.col(names[2]) / 2).drop("_t"))


def trip_sectors(records: DataFrame) -> DataFrame:
    """One fishery id (lowest) and a combined, capitalised sector name per trip."""
    sec = F.initcap(F.lower(F.col("sector")))
    return records.groupBy("trip_id").agg(
        F.min("fid").alias("fid"),
        F.array_join(F.array_sort(F.collect_set(sec)), " + ").alias("sectors"))


def core_fleet(trips: DataFrame, vessel: Column, min_trips: int = 5, min_years: int = 3) -> DataFrame:
    """Vessels with at least ``min_trips`` distinct trips in at least
    ``min_years`` years."""
    t = trips.select(vessel.alias("vessel"), F.year("depart_ts").alias("year"), "trip_id").distinct()
    vy = t.groupBy("vessel", "year").agg(F.count(F.lit(1)).alias("trips")) \
        .filter(F.col("trips") >= min_trips)
    return vy.groupBy("vessel").agg(F.count(F.lit(1)).alias("years"), F.sum("trips").alias("trips")) \
        .filter(F.col("years") >= min_years)


def match_trips(targets: DataFrame, candidates: DataFrame, vessel: Column) -> DataFrame:
    """Link each target trip to a candidate with the same hail and vessel,
    departing on the same date, else in the same month, else 0."""
    t = targets.select("trip_id", "hail", vessel.alias("_v"), F.to_date("depart_ts").alias("_d"))
    c = candidates.filter(F.col("hail").isNotNull()).select(
        F.col("trip_id").alias("_cid"), F.col("hail").alias("_h"), vessel.alias("_cv"),
        F.to_date("depart_ts").alias("_cd"))
    j = t.join(c, (t["hail"] == c["_h"]) & (t["_v"] == c["_cv"])
               & (F.trunc(t["_d"], "month") == F.trunc(c["_cd"], "month")), "left")
    lvl = F.when(F.col("_cd") == F.col("_d"), 1).when(F.col("_cid").isNotNull(), 2).otherwise(3)
    j = j.withColumn("_lvl", lvl)
    best = j.groupBy("trip_id").agg(F.min_by(F.struct("_lvl", "_cid"), F.struct("_lvl", "_cid")).alias("_b"))
    return best.select(
        "trip_id",
        F.coalesce(F.col("_b._cid"), F.lit(0)).cast("bigint").alias("matched_trip_id"),
        F.when(F.col("_b._lvl") == 1, "date").when(F.col("_b._lvl") == 2, "month")
        .otherwise("none").alias("match_level"))


def depth_profile(events: DataFrame, width: float = 25.0) -> DataFrame:
    """Events, effort hours, catch tonnes and cumulative catch share per
    right-closed depth bin."""
    e = events.filter(F.col("depth").isNotNull()).withColumn(
        "bin", right_closed_bin("depth", width).cast("double"))
    agg = e.groupBy("bin").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.coalesce(F.col("effort_min"), F.lit(0.0)) / 60.0).alias("effort_h"),
        F.sum(F.col("catch_kg") / 1000.0).alias("catch_t"))
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy()
    return agg.withColumn("cum_share", F.try_divide(F.sum("catch_t").over(w), F.sum("catch_t").over(tot)))


def mean_piece_weight(current: DataFrame) -> DataFrame:
    """Mean kg per piece per species from records with weight and > 1 piece:
    mean per unit (lb converted), then the unweighted mean across units."""
    d = current.filter((F.col("landed") > 0) & (F.col("landed_pcs") > 1)).withColumn(
        "_unit", F.coalesce(F.lower(F.trim("unit")), F.lit("kg")))
    per_unit = d.groupBy("spp", "_unit").agg(
        F.avg(F.col("landed") / F.col("landed_pcs")).alias("_m"), F.count(F.lit(1)).alias("_n"))
    per_unit = per_unit.withColumn("_m", F.when(F.col("_unit") == "lb", F.col("_m") / 2.20459)
                                   .otherwise(F.col("_m")))
    return per_unit.groupBy("spp").agg(
        F.sum("_n").alias("n"), F.count(F.lit(1)).alias("units"), F.avg("_m").alias("mean_kg"))





def compare_landings(landings: DataFrame, link: DataFrame) -> DataFrame:
    """Logbook against dockside weight per trip and species.

    ``landings`` has ``trip_id``, ``spp``, ``kg`` and ``dock`` (weighed at the
    dock, not logged); ``link`` gives dockside trips their logbook trip (0:
    none).  Unlinked dockside landings stay under their own trip, so no weight
    is lost on either side.
    """
    sums = landings.groupBy("trip_id", "spp", "dock").agg(F.sum("kg").alias("kg"))
    dock = sums.filter("dock").join(link.select("trip_id", "matched_trip_id"), "trip_id", "left")
    dock = dock.withColumn("trip_id", F.when(F.col("matched_trip_id") != 0, F.col("matched_trip_id")).otherwise(F.col("trip_id")))
    both = sums.filter("not dock").unionByName(dock.drop("matched_trip_id")).groupBy("trip_id", "spp").agg(
        F.coalesce(F.sum(F.when(~F.col("dock"), F.col("kg"))), F.lit(0.0)).alias("log_kg"),
        F.coalesce(F.sum(F.when(F.col("dock"), F.col("kg"))), F.lit(0.0)).alias("dock_kg"),
        F.bool_or(~F.col("dock")).alias("_log"), F.bool_or("dock").alias("_dock"))
    status = F.when(F.col("_log") & F.col("_dock"), "both").when(F.col("_log"), "logbook only").otherwise("dockside only")
    return both.select("trip_id", "spp", "log_kg", "dock_kg", (F.col("dock_kg") - F.col("log_kg")).alias("diff_kg"),
                       status.alias("status"))
