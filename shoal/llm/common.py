"""Text rules and helpers that the document operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  Spark's fast ``lower`` agrees on pure ASCII
    text; other text goes through ``translate``."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def without(docs: DataFrame, *names: str) -> DataFrame:
    """Drop input columns that carry the name of a column about to be
    computed, so extra columns never clash."""
    return docs.drop(*names)


def documents(spark, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")
