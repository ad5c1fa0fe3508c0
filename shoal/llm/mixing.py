"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoal.llm.common import WORD, documents, without
from shoal.operators.relational import global_positions
from shoal.session import stage

RESULTS = ("size", "source_size", "target", "copies", "taken")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   max_repeat: float = 2.0) -> DataFrame:
    """Words each source should give to the mix.

    ``sizes`` has ``source`` and ``size`` per document.  Sources in order of
    their names (null last) take the weights in turn and divide ``share``
    times all words.  A target stops at ``max_repeat`` times its source's
    words; what is above goes to the other sources by weight until none is
    above.  Each turn of that filling reads three sums from Spark.
    """
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    table = stage(
        global_positions(table, [F.col("source").asc_nulls_last()], "_rank")
        .withColumn("_weight", F.get(cycle, F.pmod(F.col("_rank") - 1, F.lit(len(weights))).cast("int"))),
        "mix-sources")
    most = max_repeat * F.col("source_size")
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        above = (most <= level * F.col("_weight")) if full >= 0 else F.lit(False)
        n, held, free = table.agg(F.count_if(above), F.sum(F.when(above, most)),
                                  F.sum(F.when(~above, F.col("_weight")))).first()
        if n == full or not free:
            break
        full, level = n, (share * total - (held or 0.0)) / free
    if not free:  # every source is at its limit
        level = float("inf")
    return table.withColumn("target", F.when(F.col("source_size") == 0, 0.0)
                            .otherwise(F.least(most, level * F.col("_weight"))))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_repeat: float = 2.0, seed: int = 7, block_rows: int = 1000) -> DataFrame:
    """Add to each document how often the mix takes it (``copies``).

    Also adds ``size`` (words; null text has none), its source's
    ``source_size`` and ``target``, and ``taken`` (words taken, repeats
    counted).  A document's expected copies are target / source size.  They
    are summed along its source, one random offset is added, and the document
    is taken once per whole number crossed, so none is taken more than
    ``max_repeat`` times (rounded up) and reruns agree.

    A source is dealt by id into blocks of about ``block_rows`` rows, sorted by
    size in turn up and down, so that both long and short documents are taken
    in proportion; block counts carry the sum from one block to the next, and
    no source has to fit in one task.  Rows that agree in id and size are
    interchangeable.  Null sources form one source.  Input columns named like
    a result are replaced.
    """
    docs = without(docs, *RESULTS).withColumn("size", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long"))
    targets = source_targets(docs, weights, share, max_repeat).withColumnRenamed("source", "_source")
    rows = (docs.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_block", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("_rows") / block_rows))))
    before = Window.partitionBy("_rank").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stage(rows.groupBy("_rank", "_block").count()
                   .select("_rank", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")), "mix-blocks")
    up_down = F.when(F.col("_block") % 2 == 0, F.col("size")).otherwise(-F.col("size"))
    offset = random.Random(seed).randrange(1 << 20) / (1 << 20)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (
        rows.join(blocks, ["_rank", "_block"])
        .withColumn("_up_down", up_down)
        .withColumn("_at", F.col("_before") + F.row_number().over(
            Window.partitionBy("_rank", "_block").orderBy("_up_down", "doc_id")))
        .withColumn("copies", F.floor(rate * F.col("_at") + offset) - F.floor(rate * (F.col("_at") - 1) + offset))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("_source", "_rows", "_rank", "_weight", "_block", "_before", "_up_down", "_at")
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the mix takes of each document."""
    return mix_sources(documents(spark, base_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
