"""Removal of lines that many documents share (menus, licences, footers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoal.llm.common import BLANKS, ascii_lower, documents, without
from shoal.session import stage


def drop_common_lines(docs: DataFrame, min_documents: int = 5, min_chars: int = 40) -> DataFrame:
    """Drop lines found in ``min_documents`` or more documents.

    Lines are explode into normalised keys (blanks stripped at both ends, A-Z
    lower-cased), hashed to 128 bits, and counted over distinct documents.  A
    common line stays only in the largest ``doc_id`` that holds it; keys under
    ``min_chars`` characters never count.  The other lines are put together
    again by position.

    Replaces ``text`` and adds ``n_lines`` (before dropping) and
    ``n_dropped``.  A null or empty text is one empty line and comes back
    empty.  Rows that repeat an id and text count as one document; rows with a
    null id keep all their lines.
    """
    docs = without(docs, "n_lines", "n_dropped", "_text_hash").withColumns({
        "text": F.coalesce("text", F.lit("")), "_text_hash": F.xxhash64("text")})
    key = F.btrim("line", F.lit(BLANKS))
    lines = (
        docs.filter(F.col("doc_id").isNotNull())
        .select("doc_id", "_text_hash", F.posexplode(F.split(ascii_lower(F.col("text")), "\n", -1)).alias("pos", "line"))
        .withColumn("key", key).filter(F.char_length("key") >= min_chars)
        .select("doc_id", "_text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.reverse("key")).alias("h2"))
    )
    common = stage(
        lines.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("last_id"))
        .filter(F.col("n") >= min_documents).drop("n"), "line-dedup")
    drops = (
        lines.join(common, ["h1", "h2"]).filter(F.col("doc_id") != F.col("last_id"))
        .groupBy("doc_id", "_text_hash").agg(F.sort_array(F.collect_set("pos")).alias("_drops"))
    )
    split = F.split("text", "\n", -1)
    # runs of lines between dropped positions, sliced and joined in order
    edges = F.concat(F.array(F.lit(-1)), F.col("_drops"), F.array(F.size("_lines")))
    runs = F.transform(F.sequence(F.lit(1), F.size("_drops") + 1), lambda i: F.slice(
        F.col("_lines"), F.get("_edges", i - 1) + 2, F.get("_edges", i) - F.get("_edges", i - 1) - 1))
    return (
        docs.join(drops, ["doc_id", "_text_hash"], "left")
        .withColumn("n_lines", F.size(split).cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("_drops"), F.lit(0)).cast("long"))
        .withColumn("_lines", F.when(F.col("_drops").isNotNull(), split))
        .withColumn("_edges", F.when(F.col("_drops").isNotNull(), edges))
        .withColumn("text", F.when(F.col("_drops").isNull(), F.col("text"))
                    .otherwise(F.array_join(F.flatten(runs), "\n")))
        .drop("_text_hash", "_drops", "_lines", "_edges")
    )


def common_lines_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and digest of what is left of each document."""
    return drop_common_lines(documents(spark, base_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: DuckDB statement of the same result.
COMMON_LINES_DROPPED_SQL = r"""
WITH l AS (
  SELECT doc_id, generate_subscripts(parts, 1) AS pos, unnest(parts) AS line
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
k AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l),
c AS (
  SELECT key, max(doc_id) AS last_id FROM k WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
f AS (SELECT k.*, c.key IS NOT NULL AND doc_id <> last_id AS dropped FROM k LEFT JOIN c USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM f GROUP BY doc_id
"""
