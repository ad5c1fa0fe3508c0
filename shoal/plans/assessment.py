"""What a stock model reads, gathered in one table."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.plans.biology import commercial_age_composition, survey_age_composition
from shoal.plans.common import TARGET_SPP, materialise, output_dir
from shoal.plans.history import catch_reconstruction
from shoal.plans.survey import survey_biomass_index

COLUMNS = {"input": "string", "survey_id": "int", "year": "int", "major": "int", "sex": "int", "age": "int",
           "value": "double", "cv": "double"}


def gapless_catch(catch: DataFrame) -> DataFrame:
    """Catch (year, major, catch_t) summed, with a row for every area in every
    year between the first and the last with catch; 0 where there was none."""
    total = catch.groupBy("year", "major").agg(F.sum("catch_t").alias("value")).filter("value > 0")
    years = total.agg(F.min("year").alias("_a"), F.max("year").alias("_b")).filter("_a is not null").select(
        F.explode(F.sequence("_a", "_b")).alias("year"))
    grid = total.select("major").distinct().crossJoin(F.broadcast(years))  # areas times years, both few
    return grid.join(total, ["year", "major"], "left").select("year", "major", F.coalesce("value", F.lit(0.0)).alias("value"))


def check_proportions(ages: DataFrame, kind: str) -> None:
    """Raise if the proportions of a year do not add up to 1."""
    off = ages.groupBy("year").agg(F.sum("value").alias("total")).filter("abs(total - 1) > 1e-6").orderBy("year").first()
    if off:
        raise ValueError(f"{kind}: proportions of {off['year']} add up to {off['total']}")


def stock_assessment_inputs(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP, out_dir: str | None = None) -> DataFrame:
    """Catch history, survey indices with CV and proportions at age of one species.

    Each kind of input is written as a table of its own under ``out_dir``, next
    to a ``report`` with the rows of each kind.  A kind without data is logged
    and has no rows.
    """
    base = output_dir(spark, "stock_assessment_inputs", out_dir)
    inputs = {
        "catch": gapless_catch(catch_reconstruction(spark, sf_dir, spp)),
        "index": survey_biomass_index(spark, sf_dir, spp, os.path.join(base, "survey")).withColumnRenamed("biomass_t", "value"),
        "survey_age": survey_age_composition(spark, sf_dir, spp).withColumnRenamed("proportion", "value"),
        "commercial_age": commercial_age_composition(spark, sf_dir, spp).withColumnRenamed("proportion", "value"),
    }
    written = []
    for kind, df in inputs.items():
        df = df.withColumn("input", F.lit(kind)).select(
            *[(F.col(c) if c in (*df.columns, "input") else F.lit(None)).cast(t).alias(c) for c, t in COLUMNS.items()])
        written.append(materialise(spark, df, os.path.join(base, kind)))
        if kind.endswith("_age"):
            check_proportions(written[-1], kind)
    sizes = [(kind, df.count()) for kind, df in zip(inputs, written, strict=True)]
    materialise(spark, spark.createDataFrame(sizes, "input string, n_rows long"), os.path.join(base, "report"))
    for kind, n in sizes:
        if not n:
            logging.getLogger(__name__).warning("no data for %s of species %s", kind, spp)
    out = written[0]
    for df in written[1:]:
        out = out.unionByName(df)
    return out
