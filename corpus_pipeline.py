"""From crawled documents to a training mix, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps
itself, with the same columns; the last returns each document as often as the
mix takes it.  Tables are read from ``<base_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoal.llm.common import documents
from shoal.llm.decontamination import mark_contamination
from shoal.llm.exact_dedup import mark_exact_duplicates
from shoal.llm.mixing import mix_sources
from shoal.llm.quality import fit, score_quality
from shoal.llm.simhash import drop_near_duplicates
from shoal.session import release, stage


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are more likely poor or toxic than good."""
    model = fit(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_quality(docs, model).filter("quality_score >= 0.5").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return mark_exact_duplicates(docs).filter("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHashes link."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    marked = mark_contamination(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return marked.filter("not contaminated").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights."""
    mixed = mix_sources(docs).filter("copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in turn; what a stage kept is deleted once the next has read it."""
    docs = documents(spark, base_dir)
    *first, (_, last) = STAGES
    for _, apply in first:
        before, docs = docs, stage(apply(spark, docs, base_dir), "corpus-pipeline")
        release(before)
    return last(spark, docs, base_dir)
