"""Filters, de-duplication and cleaning rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.columns import col, minutes_between
from shoal.session import stage


def current_records(df: DataFrame, key: str = "record_id",
                    version: str = "entered_ts") -> DataFrame:
    """Latest version of each record.

    Exact repeats collapse and, per ``key``, only the row with the greatest
    ``version`` survives.  Rows equal in (key, version) are copies, so the
    pick is deterministic.  Each column is an aggregate of its own, combined
    before the one shuffle on the key, so Spark drops the columns that a query
    does not use from the aggregate, the shuffle and the scan.
    """
    return df.groupBy(key).agg(*[F.max_by(c, version).alias(c) for c in df.columns if c != key]).select(*df.columns)



def keep_values(df: DataFrame, **sets: Iterable | None) -> DataFrame:
    """Keep rows whose column value is in the given set.

    A ``None`` set, or a column the frame lacks, leaves the rows unfiltered.
    """
    for name, values in sets.items():
        if values is None or name not in df.columns:
            continue
        df = df.filter(F.col(name).isin(list(values)))
    return df


def drop_sparse_levels(df: DataFrame, column: str, nmin: int = 3) -> DataFrame:
    """Drop rows whose category has fewer than ``nmin`` rows, or is null/blank."""
    c = F.col(column)
    ok = df.filter(c.isNotNull() & (F.trim(c.cast("string")) != ""))
    levels = ok.groupBy(column).count().filter(F.col("count") >= nmin).select(column)
    return ok.join(levels, column, "left_semi")


def label_groups(df: DataFrame, column: str, groups: Mapping[str, Iterable],
                 out: str = "group", first_wins: bool = True,
                 prefix: str | None = None) -> DataFrame:
    """Label each row by the code set its value falls in (e.g. ``major-3+4``).

    ``groups`` maps a label to codes; with ``first_wins`` the first matching
    group labels the row, otherwise the last does.  Unmatched rows get null.
    """
    items = list(groups.items())
    if not first_wins:
        items = items[::-1]
    expr: Column | None = None
    for label, codes in items:
        name = f"{prefix}-{label}" if prefix else label
        cond = F.col(column).isin(list(codes))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(out, expr if expr is not None else F.lit(None).cast("string"))


def zone_match(zones: Sequence[tuple[int, int, int]], major: str = "major",
               minor: str = "minor", locality: str = "locality") -> Column:
    """True when (major, minor, locality) is one of the listed triples.

    Null minor or locality never matches.
    """
    cond = F.lit(False)
    for a, b, c in zones:
        cond = cond | ((F.col(major) == a) & (F.col(minor) == b) & (F.col(locality) == c))
    return F.coalesce(cond, F.lit(False))


def exclude_zones(df: DataFrame, zones: Sequence[tuple[int, int, int]],
                  mark_only: bool = False, flag: str = "in_zone") -> DataFrame:
    """Remove rows in the listed zones, or keep them with a boolean flag."""
    m = zone_match(zones)
    if mark_only:
        return df.withColumn(flag, m)
    return df.filter(~m)


def usable_tows(df: DataFrame, use: Sequence[int] = (0, 1, 2, 6),
                column: str = "usability") -> DataFrame:
    """Null usability becomes 0; keep tows whose code is listed."""
    u = F.coalesce(F.col(column), F.lit(0))
    return df.withColumn(column, u).filter(u.isin(list(use)))


def qualified_age(methods: Sequence[int] = (3, 17), surface: Sequence[int] = (1, 16),
                  surface_max: int = 3, age: str = "age", ameth: str = "ameth") -> Column:
    """True for ages read by a chosen method, or surface reads of young fish."""
    a, m = F.col(age), F.col(ameth)
    ok = (a > 0) & (m.isin(list(methods)) | (m.isin(list(surface)) & a.between(1, surface_max)))
    return F.coalesce(ok, F.lit(False))


def flag_bad_tows(tows: DataFrame, strata: DataFrame, long_minutes: int = 1440,
                  distance_range: tuple[float, float] = (0.9, 2.4)) -> DataFrame:
    """Tows with implausible duration, speed x time distance or start depth.

    ``tows`` needs event_id, year, stratum, start_ts, end_ts, speed and
    start_depth; ``strata`` the stratum depth bands.  A check that needs a
    null value is false.  Only failing tows are returned.
    """
    lo, hi = distance_range
    bands = F.broadcast(strata.select("stratum", "min_depth", "max_depth"))
    t = tows.join(bands, "stratum", "left")
    minutes = minutes_between("start_ts", "end_ts", truncate=True)
    t = t.withColumn("minutes", minutes)
    dist = F.col("speed") * F.col("minutes") / 60.0
    t = (t.withColumn("long_tow", F.coalesce(F.abs(F.col("minutes")) > long_minutes, F.lit(False)))
          .withColumn("bad_distance", F.coalesce((dist < lo) | (dist > hi), F.lit(False)))
          .withColumn("bad_depth", F.coalesce(
              (F.col("start_depth") < F.col("min_depth"))
              | (F.col("start_depth") >= F.col("max_depth")), F.lit(False))))
    return (t.filter(F.col("long_tow") | F.col("bad_distance") | F.col("bad_depth"))
            .select("event_id", "year", "minutes", "long_tow", "bad_distance", "bad_depth"))


def impute_cascade(df: DataFrame, column: str, levels: Sequence[Sequence[str]],
                   valid: Column | None = None) -> DataFrame:
    """Replace invalid values with the mean of valid ones at the first level
    (a list of grouping columns) that has any (means exclude the values being
    replaced).

    Each level is a small grouped aggregate of the rows as they came, joined
    back on its keys, so a heavy group is partially aggregated map-side instead
    of being gathered into one window partition.
    """
    c = F.col(column)
    ok = valid if valid is not None else (c > 0)
    rows = base = df.withColumn("_valid", F.when(ok, c))
    fills = []
    for i, keys in enumerate(levels):
        name = f"_lvl{i}"
        means = rows.groupBy(*keys).agg(F.avg("_valid").alias(name))
        base = base.join(means, list(keys), "left")
        fills.append(F.col(name))
    out = base.withColumn(column, F.coalesce(F.col("_valid"), *fills))
    return out.drop("_valid", *[f"_lvl{i}" for i in range(len(levels))])


def classify_samples(scat: str = "scat", ssrc: str = "ssrc") -> Column:
    """Sample category from the category and source codes, tested in order:
    unsorted (1), keeper (2), discard (3), else unknown."""
    a, b = F.col(scat), F.col(ssrc)

    def either(v):
        return F.coalesce((a == v) | (b == v), F.lit(False))

    return (F.when(either(1), "unsorted").when(either(2), "keeper")
            .when(either(3), "discard").otherwise("unknown"))


def assign_areas(rules: Sequence[tuple[Column, str]], default: str = "UNK") -> Column:
    """Ordered rules ``(condition, label)``; the first true one wins.

    A condition that is null (e.g. needs a null minor) does not match.
    """
    expr = None
    for cond, label in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, label) if expr is None else expr.when(c, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def correct_trip_category(trips: DataFrame, research_vessels: Iterable[str] = (),
                          vessel_norm=None) -> DataFrame:
    """Reclassify trip types from comments, a research-vessel list and gear.

    2 when the comment mentions research or charter or the vessel is listed;
    else 5 when it mentions experimental fishing; else 1 for trawl gear on a
    type-4 trip; else the recorded type.
    """
    from shoal.functions.columns import vessel_plain
    norm = vessel_norm or vessel_plain
    cm = F.lower(F.col("comment"))

    def has(s):
        return F.coalesce(cm.contains(s), F.lit(False))

    vessels = [v.strip().lower() for v in research_vessels]
    listed = (F.coalesce(norm("vessel").isin(vessels), F.lit(False))
              if vessels else F.lit(False))
    trawl4 = F.coalesce((F.col("trip_type") == 4) & F.col("gear").isin(1, 6), F.lit(False))
    new = (F.when(has("research") | has("charter") | listed, 2)
           .when(has("experimental") | has("exp."), 5)
           .when(trawl4, 1)
           .otherwise(F.col("trip_type")))
    return (trips.withColumn("new_type", new.cast("int"))
            .withColumn("changed", ~F.col("new_type").eqNullSafe(F.col("trip_type"))))


def dedupe(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "dedupe") -> tuple[DataFrame, DataFrame]:
    """First row per key in the given order, and a table of duplicated keys with their row counts (``count``).

    Both come from one grouping, written once; rows are combined before the
    shuffle, so a key with very many rows is no burden.
    """
    others = [c for c in df.columns if c not in keys]
    place = F.struct(*[c.alias(f"_{k}") for k, c in enumerate(order)])
    once = stage(df.groupBy(*keys).agg(F.min_by(F.struct(*others), place).alias("_row"), F.count(F.lit(1)).alias("count")), name)
    return once.select(*keys, "_row.*").select(*df.columns), once.filter("count > 1").select(*keys, "count")


def collapse_groups(df: DataFrame, keys: Sequence[str], order: str,
                    first_cols: Sequence[str], weight: str) -> DataFrame:
    """One row per key: fields of the row lowest in ``order``, the row count,
    and the weight - the shared value when all rows agree, else their sum."""
    return (df.groupBy(*keys).agg(
        F.min_by(F.struct(order, *first_cols), F.col(order)).alias("_f"),
        F.count(F.lit(1)).alias("tows"),
        F.count_distinct(F.col(weight)).alias("_nw"),
        F.min(weight).alias("_w1"),
        F.sum(weight).alias("_ws"))
        .select(*keys, *[F.col("_f")[c].alias(c) for c in [order, *first_cols]], "tows",
                F.when(F.col("_nw") <= 1, F.col("_w1")).otherwise(F.col("_ws")).alias(weight)))



#: Grams in a unit of mass; a litre is taken as a kilogram of water.
GRAMS = {"mcg": 1e-6, "mg": 1e-3, "g": 1.0, "kg": 1e3, "L": 1e3}
#: Parts of the whole in a unit that is a share already; pdw is a percentage of dry weight.
SHARES = {"pct": 1e-2, "pdw": 1e-2, "ppm": 1e-6, "ppt": 1e-3}


def dry_concentration(df: DataFrame) -> DataFrame:
    """Add ``concentration`` in dry tissue, in micrograms per gram.

    ``amount`` in ``unit`` was found in ``base`` of ``base_unit``, of which
    ``moisture`` is water.  Units that are no weight, such as fibres, stay as
    they are, per gram.  Null where the base, or the dry part of it, is
    missing or zero; ``unit`` then still names the result's unit.
    """
    def factor(name: str, table: dict[str, float]) -> Column:
        return F.try_element_at(F.create_map(*[F.lit(x) for pair in table.items() for x in pair]), F.col(name))

    share, weight = factor("unit", SHARES), factor("unit", GRAMS)
    dry = F.when(F.col("unit") == "pdw", 1.0).otherwise(1.0 - F.col("moisture"))
    base = F.when(share.isNotNull(), F.col("base")).otherwise(F.col("base") * factor("base_unit", GRAMS))
    known = share.isNotNull() | weight.isNotNull()
    scale = F.when(known, F.coalesce(share, weight) * 1e6).otherwise(1.0)
    return (df.withColumn("concentration", F.try_divide(F.col("amount") * scale, base * dry))
            .withColumn("unit", F.when(known, "mcg/g").otherwise(F.concat("unit", F.lit("/g")))))
