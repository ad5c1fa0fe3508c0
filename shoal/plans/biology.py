"""Jobs over biological samples and otolith readings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.functions.columns import catch_kg, spp_code, year_period
from shoal.operators import biology as B
from shoal.operators.clean import classify_samples, dedupe
from shoal.operators.relational import concat_per_group, quantile_summary
from shoal.plans.common import (TARGET_SPP, current_catch, materialise, output_dir, tables,
                                write_parquet)
from shoal.session import work_dir
from shoal.sources.tables import schema_of, validate_schema


def _fish(spark: SparkSession, sf_dir: str) -> DataFrame:
    return B.distinct_specimens(tables(spark, sf_dir).fish_specimens)


def _growth_fish(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _fish(spark, sf_dir).filter(
        (F.col("age") > 0) & (F.col("len") > 0) & (F.col("len") <= 300) & F.col("sex").isin(1, 2))


def age_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean and 5/25/50/75/95% age quantiles per species, year, major."""
    f = _fish(spark, sf_dir).filter(F.col("age") > 0).withColumn("age", F.col("age").cast("double"))
    return quantile_summary(f, ["spp", "year", "major"], "age")


def ageing_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Otoliths collected, aged and still unaged per sample and sex."""
    f = _fish(spark, sf_dir).withColumn("sex", F.coalesce(F.col("sex"), F.lit(0)))
    sample = f.groupBy("sample_id").agg(F.min("spp").alias("spp"), F.min("year").alias("year"))
    oto = F.col("oto") == 1
    per = f.groupBy("sample_id", "sex").agg(
        F.count_if(oto).alias("collected"), F.count_if(oto & F.col("age").isNotNull()).alias("aged"))
    per = per.filter(F.col("collected") > 0).withColumn("free", F.col("collected") - F.col("aged"))
    return per.join(sample, "sample_id").select("sample_id", "sex", "spp", "year", "collected", "aged", "free")


def biosample_counts(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Specimens, samples, otoliths and ages per year and dimension level."""
    f = _fish(spark, sf_dir).filter(F.col("spp") == spp)
    return B.sample_counts(f).select("year", "dimension", "level", "specimens", "samples", "otoliths", "ages")


def max_age_by_method(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Largest age per species, overall and per ageing method."""
    f = tables(spark, sf_dir).fish_specimens.withColumn("spp", F.col("spp"))
    f = f.withColumn("spp", spp_code("spp")).filter(F.col("age") > 0)
    m = F.col("ameth")
    return f.groupBy("spp").agg(
        F.max("age").alias("max_age"),
        *[F.max(F.when(m == k, F.col("age"))).alias(f"max_m{k}") for k in (1, 3, 16, 17)],
        F.max(F.when(~F.coalesce(m.isin(1, 3, 16, 17), F.lit(False)), F.col("age"))).alias("max_other"))


def sample_age_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordered, comma-separated distinct ages per sample."""
    f = _fish(spark, sf_dir).filter(F.col("age").isNotNull())
    lists = concat_per_group(f, ["sample_id"], "age", ",", "ages")
    n = f.groupBy("sample_id").agg(F.count_distinct("specimen_id").alias("n_aged"))
    return lists.join(n, "sample_id").select("sample_id", "ages", "n_aged")


def cumulative_age_frequency(spark: SparkSession, sf_dir: str, plus: int = 60) -> DataFrame:
    """Cumulative proportion at age per species, year and sex, plus group."""
    f = _fish(spark, sf_dir).filter((F.col("age") > 0) & F.col("sex").isin(1, 2)) \
        .withColumn("age", F.least(F.col("age"), F.lit(plus)))
    agg = f.groupBy("spp", "year", "sex", "age").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("spp", "year", "sex").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy("spp", "year", "sex")
    return agg.withColumn("cum", F.sum("n").over(w) / F.sum("n").over(tot)).select(
        "spp", "year", "sex", "age", "n", "cum")


def proportions_at_age(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Proportions at age within each major, averaged over majors sampled
    each year (a major without fish of an age counts 0)."""
    f = _fish(spark, sf_dir).filter((F.col("spp") == spp) & (F.col("age") > 0) & F.col("major").isNotNull())
    c = f.groupBy("year", "major", "age").agg(F.count(F.lit(1)).alias("c"))
    c = c.withColumn("p", F.col("c") / F.sum("c").over(Window.partitionBy("year", "major")))
    nm = c.select("year", "major").distinct().groupBy("year").agg(F.count(F.lit(1)).alias("_m"))
    return (c.groupBy("year", "age").agg(F.sum("p").alias("_s")).join(nm, "year")
            .select("year", "age", (F.col("_s") / F.col("_m")).alias("proportion")))


def length_histograms(spark: SparkSession, sf_dir: str, width: float = 2.0, plus: float = 100.0,
                      min_n: int = 50) -> DataFrame:
    """Relative length frequencies per species, year and trip type."""
    f = _fish(spark, sf_dir).filter((F.col("len") > 0) & (F.col("len") <= 300))
    b = F.ceil(F.col("len") / width) * width
    f = f.withColumn("bin", F.when(b > plus, F.lit(plus)).otherwise(b).cast("double"))
    g = ["spp", "year", "ttype"]
    agg = f.groupBy(*g, "bin").agg(F.count(F.lit(1)).alias("n"))
    tot = F.sum("n").over(Window.partitionBy(*g))
    agg = agg.withColumn("_t", tot).filter(F.col("_t") >= min_n)
    return agg.select(*g, "bin", "n", (F.col("n") / F.col("_t")).alias("freq"))


def maturity_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each maturity stage within month per species and sex."""
    f = _fish(spark, sf_dir).filter(F.col("mat").between(1, 7) & F.col("sex").isin(1, 2)
                                    & F.col("date").isNotNull())
    agg = f.groupBy("spp", "sex", F.month("date").alias("month"), "mat").agg(F.count(F.lit(1)).alias("n"))
    return agg.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("spp", "sex", "month")))


def length_density_at_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gaussian kernel density of length at each age on a 1 cm grid."""
    f = _fish(spark, sf_dir).filter((F.col("age") > 0) & (F.col("len") > 0) & (F.col("len") <= 300))
    out = B.kernel_density(f, ["spp", "age"], "len", F.max("len"), ["spp"])
    return out.select("spp", "age", F.col("x").cast("int"), "density")


def specimen_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per fish with cleaned codes, category, commercial flag, stock
    and its survey tow."""
    tb = tables(spark, sf_dir)
    f = B.clean_measures(B.distinct_specimens(tb.fish_specimens))
    tows = tb.survey_sets.dropDuplicates(["event_id"]).select(
        "event_id", "survey_id", F.col("stratum").alias("_tstratum"), F.lit(True).alias("_tow"))
    f = f.join(tows, "event_id", "left")
    stock = (F.when(F.col("major").isin(7, 8, 9), "north").when(F.col("major").isin(3, 4, 5, 6), "south")
             .otherwise("UNK"))
    return f.select(
        "specimen_id", "sample_id", "spp", "year", "sex", "age", "len", "wt",
        classify_samples().alias("category"), F.col("ttype").isin(1, 4, 5).alias("commercial"),
        stock.alias("stock"), "survey_id",
        F.when(F.col("_tow"), F.col("_tstratum") == F.col("stratum")).alias("stratum_ok"))


def select_otoliths(spark: SparkSession, sf_dir: str, quota: int = 10, seed: int = 42) -> DataFrame:
    """Each sample's quota of unaged otoliths, drawn without replacement."""
    f = _fish(spark, sf_dir).filter((F.col("oto") == 1) & F.col("age").isNull())
    return B.seeded_pick(f, ["sample_id"], "specimen_id", quota, seed).select("sample_id", "specimen_id")


def otolith_request(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP, total: int = 500,
                    min_sample: int = 10, seed: int = 42) -> DataFrame:
    """Share a yearly otolith budget over periods, trips and samples by
    catch, capped by unaged otoliths, then pick the otoliths.

    Per year: periods (90-day) get the budget in proportion to fleet catch
    of the species, where catch of a period without samples counts for the
    nearest sampled ones; a period's share goes to its trips by sampled catch and
    to samples by catch.  Samples with fewer than ``min_sample`` free
    otoliths are dropped.  Quotas stop at the free otoliths, and what a sample
    can't take goes to the year's others; they are rounded half to even.  The
    picks use ``select_otoliths``' seeded draw.
    """
    tb = tables(spark, sf_dir)
    f = _fish(spark, sf_dir).filter((F.col("spp") == spp) & F.col("ttype").isin(1, 4, 5)
                                    & F.col("date").isNotNull())
    free = f.filter((F.col("oto") == 1) & F.col("age").isNull())
    samples = free.groupBy("sample_id").agg(
        F.first("trip_id").alias("trip_id"), F.year(F.min("date")).alias("year"),
        year_period(F.min("date")).alias("period"), F.count(F.lit(1)).alias("free"),
        F.avg(F.coalesce(F.col("catch_kg"), F.lit(1.0))).alias("skg"))
    samples = samples.filter(F.col("free") >= min_sample)
    fleet = (current_catch(tb).filter((F.col("spp") == spp) & (F.col("source") != "survey"))
             .groupBy(F.year("date").alias("year"), year_period("date").alias("period"))
             .agg(F.sum(catch_kg()).alias("fleet_kg")))
    sampled_periods = B.to_sampled_periods(fleet, samples, "fleet_kg").withColumn(
        "_ps", F.try_divide(F.col("fleet_kg"), F.sum("fleet_kg").over(Window.partitionBy("year"))))
    trips = samples.groupBy("year", "period", "trip_id").agg(F.sum("skg").alias("_tkg"))
    trips = trips.withColumn("_ts", F.col("_tkg") / F.sum("_tkg").over(Window.partitionBy("year", "period")))
    s = (samples.join(sampled_periods, ["year", "period"], "left").join(trips, ["year", "period", "trip_id"])
         .withColumn("_ss", F.col("skg") / F.sum("skg").over(Window.partitionBy("year", "period", "trip_id"))))
    s = s.withColumn("_w", F.coalesce(F.col("_ps"), F.lit(0.0)) * F.col("_ts") * F.col("_ss"))
    s = B.share_budget(s, ["year"], "_w", "free", total).withColumn("quota", F.bround("quota", 0).cast("long"))
    picks = B.seeded_pick(free.join(s.select("sample_id", "quota"), "sample_id"),
                          ["sample_id"], "specimen_id", F.col("quota"), seed)
    return picks.select("sample_id", "specimen_id", "year", "quota")


def weighted_mean_weight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Annual mean commercial fish weight predicted from length, weighted
    through samples, trips and quarters."""
    f = _fish(spark, sf_dir)
    ok_len = (F.col("len") > 0) & (F.col("len") <= 300)
    lw = f.filter((F.col("wt") > 0) & ok_len).groupBy("spp").agg(
        F.regr_intercept(F.log("wt"), F.log("len")).alias("_a"),
        F.regr_slope(F.log("wt"), F.log("len")).alias("_b"))
    c = f.filter(F.col("ttype").isin(1, 4, 5) & ok_len & F.col("date").isNotNull()).join(lw, "spp")
    c = c.withColumn("pred", F.exp(F.col("_a") + F.col("_b") * F.log("len")))
    sw = F.when((F.col("catch_kg").isNull()) | (F.col("catch_kg") == 0), 1.0).otherwise(F.col("catch_kg"))
    smp = c.groupBy("spp", "year", "trip_id", "sample_id").agg(
        F.avg("pred").alias("_m"), F.avg(sw).alias("_w"), F.quarter(F.min("date")).alias("_q"))
    # a trip over two quarters counts in each with the samples taken there
    trip = smp.groupBy("spp", "year", "_q", "trip_id").agg(
        (F.sum(F.col("_m") * F.col("_w")) / F.sum("_w")).alias("_m"), F.sum("_w").alias("_w"))
    qtr = trip.groupBy("spp", "year", "_q").agg((F.sum(F.col("_m") * F.col("_w")) / F.sum("_w")).alias("_m"))
    return qtr.filter(F.col("_m").isNotNull()).groupBy("spp", "year").agg(F.avg("_m").alias("mean_wt"))


def _age_comp_fish(spark: SparkSession, sf_dir: str, spp: str, ttypes) -> DataFrame:
    f = _fish(spark, sf_dir).filter((F.col("spp") == spp) & F.col("ttype").isin(list(ttypes))
                                    & F.col("sex").isin(1, 2))
    return B.sample_weight(B.qualified(f))


def survey_age_composition(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Survey proportions at age by sex and year: samples weighted by catch
    within strata, strata by area."""
    tb = tables(spark, sf_dir)
    f = _age_comp_fish(spark, sf_dir, spp, (2, 3))
    area = F.broadcast(tb.strata_areas.select("stratum", F.col("area").alias("lw")))
    f = f.join(area.select("stratum"), "stratum", "left_semi")
    lw = f.select("year", "stratum").distinct().join(area, "stratum")
    out = B.two_stage_composition(f, "sample_id", ["year", "stratum"], "year", ["sex", "age"], "_sw", lw)
    return out.select("year", "sex", "age", "n", "proportion")


def commercial_age_composition(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Commercial proportions at age by sex and year: samples weighted by
    catch within quarters, quarters by fleet catch."""
    tb = tables(spark, sf_dir)
    f = _age_comp_fish(spark, sf_dir, spp, (1, 4, 5)).filter(F.col("date").isNotNull())
    f = f.withColumn("year", F.year("date")).withColumn("period", year_period("date"))
    fleet = (current_catch(tb).filter((F.col("spp") == spp) & (F.col("source") != "survey"))
             .select(F.year("date").alias("year"), year_period("date").alias("period"), catch_kg().alias("kg")))
    per = fleet.groupBy("year", "period").agg(F.sum("kg").alias("_k"))
    per = per.withColumn("lw", F.try_divide(F.col("_k"), F.sum("_k").over(Window.partitionBy("year"))))
    out = B.two_stage_composition(f, "sample_id", ["year", "period"], "year", ["sex", "age"], "_sw",
                                  per.select("year", "period", "lw"))
    return out.select("year", "sex", "age", "n", "proportion")


def stratified_length_composition(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP,
                                  width: float = 1.0) -> DataFrame:
    """Survey length composition weighted by tow density and stratum area."""
    from shoal.plans.survey import tow_densities
    dens, _ = tow_densities(spark, sf_dir, spp)
    tows = dens.filter(F.col("density") > 0).select(
        "event_id", "survey_id", F.col("year").alias("year_t"), F.col("stratum").alias("stratum_t"),
        "area", "density")
    f = _fish(spark, sf_dir).filter((F.col("spp") == spp) & F.col("ttype").isin(2, 3)
                                    & (F.col("len") > 0) & (F.col("len") <= 300))
    return B.stratified_length(f.drop("survey_id"), tows, width)


def length_weight_fits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-log length-weight regression per species and sex (0 = all)."""
    f = _fish(spark, sf_dir).filter((F.col("wt") > 0) & (F.col("len") > 0) & (F.col("len") <= 300))
    f = f.withColumn("sex", F.explode(F.array_compact(F.array(
        F.when(F.col("sex").isin(1, 2), F.col("sex")), F.lit(0)))))
    return B.length_weight(f, ["spp", "sex"]).select("spp", "sex", "n", "a", "b", "se_a", "se_b", "wt_mean")


def von_bertalanffy_fits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bounded von Bertalanffy growth fit per species and sex."""
    return B.von_bertalanffy(_growth_fish(spark, sf_dir))


def general_growth_fits(spark: SparkSession, sf_dir: str, tau: tuple[float, float] = (5.0, 80.0)) -> DataFrame:
    """Four-parameter general growth fit per species and sex."""
    return B.general_growth(_growth_fish(spark, sf_dir), tau)


def growth_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Studentised length residuals from each group's growth fit."""
    fish = _growth_fish(spark, sf_dir)
    fits = B.von_bertalanffy(fish)
    return B.growth_residuals(fish, fits).select("specimen_id", "spp", "sex", "residual", "studentised")


def _maturity_fish(spark: SparkSession, sf_dir: str) -> DataFrame:
    f = _fish(spark, sf_dir).filter((F.col("age") > 0) & F.col("mat").between(1, 7) & F.col("sex").isin(1, 2))
    return f.withColumn("mature", F.col("mat").between(3, 7))


def maturity_ogive_fits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Proportion mature at age with a fitted logistic ogive."""
    return B.maturity_ogive(_maturity_fish(spark, sf_dir))


def double_normal_maturity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maturity that rises to full along half a normal curve, per species and sex."""
    return B.double_normal_maturity(_maturity_fish(spark, sf_dir))


def trimmed_growth_fits(spark: SparkSession, sf_dir: str, m: float = 3.0, out_dir: str | None = None) -> DataFrame:
    """Length-weight and growth curves, fitted again without outlying fish.

    Fish whose studentised residual from the first fit lies beyond ``m`` are
    left out of the second; they are written to ``removed_fish``.
    """
    by = ["spp", "sex"]
    weighed = _fish(spark, sf_dir).filter((F.col("wt") > 0) & (F.col("len") > 0) & (F.col("len") <= 300) & F.col("sex").isin(1, 2))
    judged = {}
    for fit, fish, value in (("weight", weighed, "wt"), ("growth", _growth_fish(spark, sf_dir), "age")):
        fish = fish.select("specimen_id", *by, "len", value)
        if fit == "weight":
            judged[fit] = B.weight_residuals(fish, B.length_weight(fish, by), by)
        else:
            first = materialise(spark, B.von_bertalanffy(fish), work_dir(spark, "first_growth", unique=True))
            residuals = B.growth_residuals(fish, first).select("specimen_id", "studentised")
            judged[fit] = fish.join(F.broadcast(first.select(*by)), by).join(residuals, "specimen_id", "left")
        t = F.abs("studentised")
        judged[fit] = materialise(spark, judged[fit].withColumn("removed", F.coalesce((t > m) & ~F.isnan(t), F.lit(False))),
                                  work_dir(spark, f"{fit}_residuals", unique=True))
    removed = [d.filter("removed").select(F.lit(fit).alias("fit"), "specimen_id", *by, "studentised") for fit, d in judged.items()]
    write_parquet(removed[0].unionByName(removed[1]), os.path.join(output_dir(spark, "trimmed_growth_fits", out_dir), "removed_fish"))

    def counts(fit: str, name: str) -> DataFrame:
        return judged[fit].groupBy(*by).agg(F.count_if(~F.col("removed")).alias(f"{name}_n"), F.count_if("removed").alias(f"{name}_removed"))

    weight = counts("weight", "wt").join(B.length_weight(judged["weight"].filter("not removed"), by).select(*by, "a", "b"), by, "left")
    growth = counts("growth", "len").join(B.von_bertalanffy(judged["growth"].filter("not removed"))
                                          .select(*by, "linf", "k", "t0", "converged"), by, "left")
    growth = growth.withColumn("converged", F.coalesce("converged", F.lit(False)))
    return weight.join(growth, by, "full").select(*by, "wt_n", "wt_removed", "a", "b", "len_n", "len_removed", "linf", "k", "t0", "converged")


def maturity_logit_a50(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Binomial logit of maturity on age with age at 50% maturity."""
    return B.maturity_logit(_maturity_fish(spark, sf_dir))


def ageing_precision_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Primary and precision readings by different readers."""
    p = B.precision_pairs(tables(spark, sf_dir).age_reads)
    return p.select("specimen_id", "spp", "year", "ameth", "primary_reader", "precision_reader",
                    "primary_age", "precision_age", "diff")


def ageing_cv_by_age(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP, amax: int = 50) -> DataFrame:
    """CV of precision re-reads per primary age, floored and gap-filled."""
    p = B.precision_pairs(tables(spark, sf_dir).age_reads).filter(F.col("spp") == spp)
    return B.ageing_cv(p, amax)


def ageing_error_matrix(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP, amax: int = 50) -> DataFrame:
    """Ageing-error matrix P(read age | true age) from per-age CVs."""
    return B.ageing_error_matrix(ageing_cv_by_age(spark, sf_dir, spp, amax), amax)


def ageing_error_from_ranges(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP, amax: int = 45) -> DataFrame:
    """Ageing-error matrix from the lowest and highest age readers thought possible."""
    reads = tables(spark, sf_dir).age_reads.dropDuplicates().filter(
        (spp_code("spp") == spp) & F.col("reading_type").isin(2, 3) & (F.col("age_max") < 1000)
        & F.col("age").isNotNull() & F.col("age_min").isNotNull())
    return B.error_from_ranges(reads, amax)


def prey_counts(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """What fish of a species had eaten: stomachs and pieces per prey."""
    tb = tables(spark, sf_dir)
    return B.prey_counts(tb.fish_specimens.filter(spp_code("spp") == spp), tb.stomach_contents)


def load_bio_samples(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, de-duplicate and write specimens (partitioned by year) with
    read counts and primary age; repeated specimens and orphan readings are
    written aside."""
    tb = tables(spark, sf_dir)
    spec, reads = tb.fish_specimens, tb.age_reads
    validate_schema(spec, schema_of("fish_specimens"), "fish_specimens")
    validate_schema(reads, schema_of("age_reads"), "age_reads")
    base = output_dir(spark, "load_bio_samples", out_dir)
    specimens, repeated = dedupe(spec, ["specimen_id"], [F.col("sample_id")], "specimens")
    write_parquet(repeated, os.path.join(base, "repeated_specimens"))
    f = B.clean_measures(specimens.withColumn("spp", spp_code("spp")))
    r = reads.dropDuplicates()
    per = r.groupBy("specimen_id").agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.min_by(F.col("age"), F.when(F.col("reading_type") == 2, F.struct(F.col("reader_id").isNull(), "reader_id")))
        .alias("primary_age"),
        F.count_if(F.col("reading_type") == 2).alias("_np"))
    per = per.withColumn("primary_age", F.when(F.col("_np") > 0, F.col("primary_age"))).drop("_np")
    out = f.join(per, "specimen_id", "left").select(
        "specimen_id", "sample_id", "spp", "year", "sex", "age", "len", "wt",
        F.coalesce(F.col("n_reads"), F.lit(0)).cast("bigint").alias("n_reads"), "primary_age")
    write_parquet(r.join(f.select("specimen_id"), "specimen_id", "left_anti"), os.path.join(base, "orphan_reads"))
    res = materialise(spark, out, os.path.join(base, "specimens"), ["year"])
    return res.select("specimen_id", "sample_id", "spp", "year", "sex", "age", "len", "wt", "n_reads", "primary_age")


_SPP = "CASE WHEN length(trim(spp)) >= 3 THEN trim(spp) ELSE lpad(trim(spp), 3, '0') END"

#: Ageing-error matrix of species 417 from possible ages (DuckDB SQL).
AGEING_ERROR_FROM_RANGES_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM age_reads
  WHERE """ + _SPP + """ = '417' AND reading_type IN (2, 3) AND age BETWEEN 1 AND 45
        AND age_min IS NOT NULL AND age_max < 1000),
e AS (SELECT age, unnest(range(least(age_min, age_max), greatest(age_min, age_max) + 1)) AS p FROM r),
c AS (SELECT age, least(p, 45) AS possible_age, count(*) AS n FROM e WHERE p >= 1 GROUP BY ALL),
g AS (SELECT a.range AS age, p.range AS possible_age FROM range(1, 46) a, range(1, 46) p)
SELECT age, possible_age,
       coalesce(n / sum(n) OVER (PARTITION BY age),
                CASE WHEN sum(n) OVER (PARTITION BY age) IS NULL AND age = possible_age THEN 1 ELSE 0 END) AS prob
FROM g LEFT JOIN c USING (age, possible_age)
"""

#: Largest age per species overall and per ageing method (DuckDB SQL).
MAX_AGE_BY_METHOD_SQL = """
SELECT spp, max(age) AS max_age,
       max(age) FILTER (WHERE ameth = 1) AS max_m1, max(age) FILTER (WHERE ameth = 3) AS max_m3,
       max(age) FILTER (WHERE ameth = 16) AS max_m16, max(age) FILTER (WHERE ameth = 17) AS max_m17,
       max(age) FILTER (WHERE ameth IS NULL OR ameth NOT IN (1, 3, 16, 17)) AS max_other
FROM (SELECT """ + _SPP + """ AS spp, age, ameth FROM fish_specimens WHERE age > 0) f
GROUP BY spp
"""

#: Otoliths collected, aged and unaged per sample and sex (DuckDB SQL).
AGEING_BACKLOG_SQL = """
WITH f AS (
  SELECT DISTINCT ON (specimen_id) specimen_id, sample_id, """ + _SPP + """ AS spp, year,
         coalesce(sex, 0) AS sex, oto, age
  FROM fish_specimens),
s AS (SELECT sample_id, min(spp) AS spp, min(year) AS year FROM f GROUP BY sample_id),
p AS (SELECT sample_id, sex, count(*) FILTER (WHERE oto = 1) AS collected,
             count(*) FILTER (WHERE oto = 1 AND age IS NOT NULL) AS aged
      FROM f GROUP BY sample_id, sex)
SELECT p.sample_id, p.sex, s.spp, s.year, collected, aged, collected - aged AS free
FROM p JOIN s USING (sample_id) WHERE collected > 0
"""
