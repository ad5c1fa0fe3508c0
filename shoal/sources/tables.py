"""Declared schemas of the standard extract tables, and their readers.

Species codes are text (``'417'``, ``'94D'``) and must never be inferred as
numbers, so every table is read with its declared schema.  Reading with a
schema also lets Spark skip the footer-merging pass and push column pruning
and filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "fishing_trips": (
        "trip_id bigint, source string, vessel string, hail bigint, "
        "depart_ts timestamp_ntz, return_ts timestamp_ntz, trip_type int, "
        "gear int, fid int, sector string, observer boolean, comment string"),
    "catch_records": (
        "record_id bigint, source string, trip_id bigint, event_id bigint, "
        "vessel string, spp string, fid int, gear int, sector string, date date, "
        "major int, minor int, locality int, depth double, x double, y double, "
        "effort_min double, landed double, discard double, landed_pcs bigint, "
        "discard_pcs bigint, unit string, entered_ts timestamp_ntz"),
    "survey_sets": (
        "event_id bigint, trip_id bigint, survey_id int, year int, date date, "
        "set int, vessel string, stratum int, usability int, major int, minor int, "
        "locality int, x double, y double, start_depth double, end_depth double, "
        "speed double, distance double, door double, start_ts timestamp_ntz, "
        "end_ts timestamp_ntz"),
    "strata_areas": (
        "stratum int, survey_id int, min_depth double, max_depth double, area double"),
    "species_list": (
        "spp string, name string, fish boolean, rockfish boolean, flatfish boolean, "
        "taxon int, mean_weight double"),
    "fish_specimens": (
        "specimen_id bigint, sample_id bigint, event_id bigint, trip_id bigint, "
        "spp string, date date, year int, sex int, mat int, age int, ameth int, "
        "oto int, len double, len_type int, wt double, ttype int, stype int, "
        "scat int, ssrc int, gear int, major int, stratum int, catch_kg double"),
    "age_reads": (
        "specimen_id bigint, spp string, year int, reading_type int, reader_id int, "
        "ameth int, age int, age_min int, age_max int"),
    "hook_records": (
        "trip_id bigint, set int, skate_id bigint, hook int, yield_code int, "
        "condition_code int, spp string, year int, station string"),
    "sensor_log": (
        "event_id bigint, file string, ts timestamp_ntz, attribute int, value double"),
    "area_polygons": (
        "pid int, sid int, pos int, x double, y double, label string"),
    "catch_history": (
        "year int, major int, spp string, source string, nation string, "
        "action string, gear string, catch double"),
    "model_draws": (
        "run string, draw int, quantity string, year int, value double"),
    "depth_grid": (
        "cell_id bigint, x double, y double, step double, depth double, sediment string"),
    "survey_catalogue": (
        "catalogue_id bigint, series int, title string, year int"),
    "stomach_contents": (
        "specimen_id bigint, prey string, count bigint"),
    "contaminant_samples": (
        "assay_id bigint, chemical string, amount double, unit string, base double, "
        "base_unit string, moisture double"),
}


def schema_of(name: str) -> StructType:
    """The declared schema of a standard table as a ``StructType``."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def validate_schema(df: DataFrame, expected: StructType, name: str = "table") -> None:
    """Raise if a column of ``expected`` is missing or has another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, base_dir: str, name: str,
               validate: bool = True) -> DataFrame:
    """Read one standard table from ``base_dir/<name>.parquet``.

    The file's own schema is checked against the declared one before any job
    runs (a cheap footer read), then the scan uses the declared schema.
    """
    path = table_path(base_dir, name)
    declared = schema_of(name)
    if validate and path not in _VALIDATED:
        validate_schema(spark.read.parquet(path), declared, name)
        _VALIDATED.add(path)
    return spark.read.schema(declared).parquet(path)


# Paths whose footers were already checked in this process.
_VALIDATED: set[str] = set()


class Tables:
    """Lazy accessor: ``Tables(spark, dir).catch_records`` reads on demand."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def stream_path(base_dir: str, name: str) -> str:
    """Path for ``readStream``: the table folder itself, or, for a
    single-file table, a glob matching exactly that file (a file stream
    source needs a folder or a pattern)."""
    path = table_path(base_dir, name)
    if os.path.isdir(path):
        return path
    return path[:-1] + "[" + path[-1] + "]"
