"""Generic aggregations, reshaping, windows, ranking and set operations."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cross_tab(df: DataFrame, by: Sequence[str], value: str,
              agg: Callable[[Column], Column] | None = None,
              null_codes: dict[str, object] | None = None, dense: bool = True,
              pivot: str | None = None) -> DataFrame:
    """N-way aggregate (default ``sum/1000``), long or wide.

    Null keys are replaced from ``null_codes``; with ``dense`` every
    combination of the key values seen gets a row, zero where absent.  The
    dense frame is the product of the distinct values of each key (small
    dimension tables, never the fact rows) left-joined to the aggregate.
    """
    agg = agg or (lambda c: F.sum(c) / 1000.0)
    d = df
    for k, code in (null_codes or {}).items():
        d = d.withColumn(k, F.coalesce(F.col(k), F.lit(code)))
    out = d.groupBy(*by).agg(agg(F.col(value)).alias(value))
    if dense:
        # one row holding each key's distinct levels (bounded by the key
        # cardinalities), exploded key by key into the full grid
        grid = d.agg(*[F.collect_set(k).alias(k) for k in by])
        for k in by:
            grid = grid.withColumn(k, F.explode(k))
        out = grid.join(out, list(by), "left").withColumn(
            value, F.coalesce(F.col(value), F.lit(0.0)))
    if pivot:
        rest = [k for k in by if k != pivot]
        out = out.groupBy(*rest).pivot(pivot).agg(F.first(value))
    return out


def gather(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
           key: str = "measure", value: str = "value", drop_nulls: bool = True) -> DataFrame:
    """Wide columns to key/value rows."""
    casted = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    out = casted.unpivot(list(ids), list(cols), key, value)
    return out.filter(F.col(value).isNotNull()) if drop_nulls else out


def count_positive(df: DataFrame, by: Sequence[str], *columns: str, positive_only: bool = True) -> DataFrame:
    """Per group, how many values of each column are above 0, or merely not null."""
    return df.groupBy(*by).agg(*[F.count_if(F.col(c) > 0 if positive_only else F.col(c).isNotNull()).alias(c) for c in columns])


def share_of_group(df: DataFrame, within: Sequence[str], value: str,
                   name: str = "share") -> DataFrame:
    """Each row's share of the total of its ``within`` group (null on zero)."""
    w = Window.partitionBy(*within)
    return df.withColumn(name, F.try_divide(F.col(value), F.sum(value).over(w)))


def cumulative_share(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                     value: str, name: str = "cum") -> DataFrame:
    """Running sum of ``value`` over the group total, in ``order``."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy(*by)
    return df.withColumn(name, F.try_divide(F.sum(value).over(w), F.sum(value).over(tot)))


def running_geomean(df: DataFrame, by: Sequence[str], order: str, value: str,
                    name: str = "geomean") -> DataFrame:
    """Expanding geometric mean exp(mean(ln x)) over this and earlier rows."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.exp(F.avg(F.log(F.col(value))).over(w)))


def rescale(df: DataFrame, by: Sequence[str], value: str, name: str = "scaled",
            lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Min-max scaling to [lo, hi] per group; all lo when max equals min."""
    w = Window.partitionBy(*by)
    mn, mx = F.min(value).over(w), F.max(value).over(w)
    return df.withColumn(name, F.when(mx == mn, F.lit(lo)).otherwise(
        F.lit(lo) + F.lit(hi - lo) * (F.col(value) - mn) / (mx - mn)))


def concat_per_group(df: DataFrame, by: Sequence[str], column: str, sep: str = ",",
                     name: str = "values") -> DataFrame:
    """Ordered, delimited list of the distinct values per key."""
    return df.filter(F.col(column).isNotNull()).groupBy(*by).agg(
        F.array_join(F.sort_array(F.collect_set(F.col(column))), sep).alias(name))


def top_by_group(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group in ``order`` (an ``argmax``).

    Done as ``min_by`` over a struct so it is a hash aggregate with partial
    aggregation, not a sort of each group.
    """
    cols = [c for c in df.columns if c not in by]
    key = F.struct(*order)
    return (df.groupBy(*by).agg(F.min_by(F.struct(*cols), key).alias("_t"))
            .select(*by, *[F.col("_t")[c].alias(c) for c in cols]))


def moving_average(df: DataFrame, by: Sequence[str], date: str, value: str,
                   period: int = 270, every: int = 10) -> DataFrame:
    """Mean of ``value`` over windows of ``period`` days stepping back from
    the last date by ``every`` days.

    Per group, K = max(1, ceil((last - first - period) / every)) windows;
    window k ends at last - k*every and covers [end - period + 1, end].
    Each row is exploded only into the windows that contain it (at most
    ceil(period / every) of them), so the work is linear in the rows.
    """
    rng = df.groupBy(*by).agg(F.min(date).alias("_first"), F.max(date).alias("_last"))
    rng = rng.withColumn("_K", F.greatest(F.lit(1), F.ceil(
        (F.datediff("_last", "_first") - F.lit(period)) / F.lit(every))).cast("int"))
    windows = (rng.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("_K") - 1)))
               .withColumn("end_date", F.date_sub(F.col("_last"), F.col("k") * every))
               .select(*by, "k", "end_date"))
    rows = df.join(rng, list(by))
    # windows containing a row: end in [d, d + period - 1] and end = last - k*every
    back = F.datediff("_last", date)
    kmin = F.greatest(F.lit(0), F.ceil((back - F.lit(period - 1)) / F.lit(every)))
    kmax = F.least(F.col("_K") - 1, F.floor(back / F.lit(every)))
    # sequence(a, b) counts down when a > b, so rows in no window get an
    # empty list explicitly
    ks = F.when(kmin <= kmax, F.sequence(kmin.cast("int"), kmax.cast("int"))).otherwise(
        F.array().cast("array<int>"))
    exploded = rows.withColumn("k", F.explode(ks))
    agg = exploded.groupBy(*by, "k").agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"))
    return (windows.join(agg, [*by, "k"], "left")
            .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
            .drop("k"))



def monthly_series(df: DataFrame, by: Sequence[str], date: str, value: str) -> DataFrame:
    """Monthly totals over a gap-free month range, zero for empty months."""
    agg = (df.withColumn("month_start", F.trunc(F.col(date), "month"))
           .groupBy(*by, "month_start").agg(F.sum(value).alias(value)))
    # the global month range attached to each key (a window over the small
    # per-key table), then exploded into months
    keys = agg.groupBy(*by).agg(F.min("month_start").alias("_a"), F.max("month_start").alias("_b"))
    allw = Window.partitionBy()
    keys = keys.select(*by, F.min("_a").over(allw).alias("_a"), F.max("_b").over(allw).alias("_b"))
    grid = keys.select(*by, F.explode(F.sequence("_a", "_b", F.expr("interval 1 month"))).alias("month_start"))
    return (grid.join(agg, [*by, "month_start"], "left")
            .withColumn(value, F.coalesce(F.col(value), F.lit(0.0)))
            .withColumn("month", F.date_format("month_start", "yyyy-MM"))
            .drop("month_start"))


def nearest_row(rows: DataFrame, candidates: DataFrame, by: Sequence[str], on: str, keep: Sequence[str],
                width: float, out: str = "nearest") -> DataFrame:
    """Add to each row the candidate with its ``by`` values whose ``on`` is nearest.

    ``out`` is a struct of the candidate's ``on`` and ``keep`` columns; ties go to
    the smaller ``on``, then to the smallest ``keep`` columns.  It is null where a
    row has a null key or no candidate shares its keys.  ``on`` is a number.

    Both sides are sorted together and each row takes the last candidate before
    it and the next one after it.  Sorting happens in blocks of ``width``, so a
    common key does not end up in one task; what lies beyond a block comes from a
    table of the first and last candidate of each block.
    """
    by, block = list(by), F.floor(F.col(on) / width).alias("_block")
    c = candidates.dropna(subset=[*by, on]).groupBy(*by, on).agg(F.min(F.struct(on, *keep)).alias("_c"))
    complete = F.lit(True)
    for k in (*by, on):
        complete &= F.col(k).isNotNull()
    placed = rows.filter(complete).select("*", block)
    both = placed.unionByName(c.select(*by, on, "_c", block), allowMissingColumns=True).withColumn("_row", F.col("_c").isNull())

    def passed(order, unit: Sequence[str], column: str, rows_only: bool = False):
        w = Window.partitionBy(*unit).orderBy(order)
        w = w.rowsBetween(Window.unboundedPreceding, -1) if rows_only else w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.last(column, ignorenulls=True).over(w)

    both = both.withColumn("_before", passed(F.asc(on), [*by, "_block"], "_c")).withColumn(
        "_after", passed(F.desc(on), [*by, "_block"], "_c"))
    edges = c.groupBy(*by, block).agg(F.min_by("_c", on).alias("_first"), F.max_by("_c", on).alias("_last"))
    blocks = placed.select(*by, "_block").distinct().join(edges, [*by, "_block"], "full")
    blocks = blocks.select(*by, "_block", passed(F.asc("_block"), by, "_last", True).alias("_earlier"),
                           passed(F.desc("_block"), by, "_first", True).alias("_later"))
    j = both.filter("_row").join(blocks, [*by, "_block"], "left")
    before, after = F.coalesce("_before", "_earlier"), F.coalesce("_after", "_later")
    nearer = F.when(after.isNull() | (F.col(on) - before[on] <= after[on] - F.col(on)), before).otherwise(after)
    found = j.select(*rows.columns, nearer.alias(out))
    return found.unionByName(rows.filter(~complete), allowMissingColumns=True)


def quantile_summary(df: DataFrame, by: Sequence[str], value: str,
                     probs: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95),
                     names: Sequence[str] = ("q05", "q25", "q50", "q75", "q95")) -> DataFrame:
    """Count, mean and exact interpolated quantiles per group."""
    out = df.groupBy(*by).agg(
        F.count(F.col(value)).alias("n"), F.avg(value).alias("mean"),
        F.percentile(F.col(value), list(probs)).alias("_q"))
    return out.select(*by, "n", "mean", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def species_groups(species: DataFrame, target: str) -> DataFrame:
    """Code sets from the species list by set difference and intersection.

    trf: rockfish; orf: rockfish except the target; flat: flatfish;
    other_fish: fish minus rockfish minus flatfish; invert: not fish.
    """
    sp = species.select("spp", "fish", "rockfish", "flatfish")

    def codes(cond: Column) -> DataFrame:
        return sp.filter(cond).select("spp")

    trf = codes(F.col("rockfish"))
    target_df = sp.filter(F.col("spp") == target).select("spp")
    orf = trf.subtract(target_df)
    flat = codes(F.col("flatfish"))
    fish = codes(F.col("fish"))
    other = fish.subtract(trf).subtract(flat)
    invert = sp.select("spp").subtract(fish)
    parts = [("trf", trf), ("orf", orf), ("flat", flat), ("other_fish", other), ("invert", invert)]
    out = None
    for name, d in parts:
        d = d.distinct().select(F.lit(name).alias("spp_group"), "spp")
        out = d if out is None else out.unionByName(d)
    return out


def global_positions(df: DataFrame, order: Sequence[str], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total order, computed distributed.

    Rows are range-partitioned and sorted on ``order``; each row gets its
    partition id and within-partition number (from
    ``monotonically_increasing_id``, whose low 33 bits count rows in a
    partition).  The frame is checkpointed so both stay fixed, per-partition
    counts (one row per partition) give offsets, and a broadcast join of that
    tiny offset table adds them.  No step gathers rows into one task.
    """
    from shoal.session import set_checkpoint_dir
    spark = df.sparkSession
    set_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).drop("_cnt")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
            .drop("_pid", "_mid", "_off"))
