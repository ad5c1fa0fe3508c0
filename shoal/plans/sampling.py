"""How well the samples taken from commercial catch cover that catch."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.columns import catch_kg
from shoal.operators.biology import clean_measures, distinct_specimens
from shoal.operators.clean import drop_sparse_levels, keep_values, label_groups
from shoal.operators.relational import count_positive
from shoal.plans.catch import trusted_source
from shoal.plans.catch_sql import WEIGHED
from shoal.plans.common import current_catch, tables
from shoal.plans.sample_sql import FISH
from shoal.plans.yearbook_sql import TRUSTED
from shoal.session import stage

COMMERCIAL_TRIPS = (1, 4, 5)
#: Major areas that assessments take together.
AREA_GROUPS = {"3+4": (3, 4), "5": (5,), "6+7": (6, 7), "8+9": (8, 9)}


def sampling_coverage(spark: SparkSession, sf_dir: str, spp: Iterable[str] | None = None, min_samples: int = 3,
                      areas: Mapping[str, Iterable[int]] = AREA_GROUPS) -> DataFrame:
    """Catch, samples and fish measured per species, year and group of areas.

    Shows where catch went unsampled before its ages or lengths are used for a
    stock: such rows have catch and no samples.  ``lengths``, ``weights`` and
    ``ages`` count fish with a usable value, and ``t_per_sample`` is null
    without samples.  Areas in no group are ``other``.  Species with fewer than
    ``min_samples`` samples are left out.
    """
    cell = ["spp", "year", "area"]

    def located(df: DataFrame) -> DataFrame:
        return label_groups(keep_values(df, spp=spp), "major", areas, "area", prefix="major").fillna("other", ["area"])

    tb = tables(spark, sf_dir)
    fish = located(keep_values(clean_measures(distinct_specimens(tb.fish_specimens)), ttype=COMMERCIAL_TRIPS))
    # one row per sample first: it is read twice, and no distinct count is needed
    samples = drop_sparse_levels(stage(count_positive(fish, [*cell, "sample_id"], "len", "wt", "age"), "samples"), "spp", min_samples)
    sampled = samples.groupBy(cell).agg(F.count("*").alias("samples"), F.sum("len").alias("lengths"), F.sum("wt").alias("weights"), F.sum("age").alias("ages"))
    catch = (located(current_catch(tb).filter(trusted_source())).groupBy("spp", F.year("date").alias("year"), "area")
             .agg((F.sum(catch_kg()) / 1000.0).alias("catch_t")).join(sampled.select("spp").distinct(), "spp", "left_semi"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("samples", "lengths", "weights", "ages")]
    return catch.join(sampled, cell, "full").select(
        *cell, F.coalesce("catch_t", F.lit(0.0)).alias("catch_t"), *counts, F.try_divide("catch_t", "samples").alias("t_per_sample"))


_AREA = """CASE WHEN major IN (3, 4) THEN 'major-3+4' WHEN major = 5 THEN 'major-5' WHEN major IN (6, 7) THEN 'major-6+7'
                WHEN major IN (8, 9) THEN 'major-8+9' ELSE 'other' END AS area"""

#: DuckDB statement of the same result, over views named after the tables.
SAMPLING_COVERAGE_SQL = f"""
WITH {WEIGHED}, {FISH},
f AS (SELECT *, {_AREA} FROM fish WHERE ttype IN (1, 4, 5)),
often AS (SELECT spp FROM (SELECT DISTINCT spp, year, area, sample_id FROM f) GROUP BY spp HAVING count(*) >= 3),
sampled AS (SELECT spp, year, area, count(DISTINCT sample_id) AS samples, count(*) FILTER (len > 0 AND len <= 300) AS lengths,
                   count(*) FILTER (wt > 0) AS weights, count(*) FILTER (age > 0) AS ages FROM f WHERE spp IN (FROM often) GROUP BY ALL),
caught AS (SELECT s AS spp, year(date)::INT AS year, area, sum(c) / 1000 AS catch_t FROM (SELECT *, {_AREA} FROM cur WHERE {TRUSTED})
           WHERE s IN (FROM often) GROUP BY ALL)
SELECT spp, year, area, coalesce(catch_t, 0) AS catch_t, coalesce(samples, 0) AS samples, coalesce(lengths, 0) AS lengths,
       coalesce(weights, 0) AS weights, coalesce(ages, 0) AS ages, catch_t / samples AS t_per_sample
FROM caught FULL JOIN sampled USING (spp, year, area)"""
