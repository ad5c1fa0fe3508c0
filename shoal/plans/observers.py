"""Loading observers' logs: positions, depth zones and trips out of raw text."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.plans.common import materialise, output_dir
from shoal.sources.io import read_delimited

METRES_PER_FATHOM = 1.8288
#: Degrees and minutes north and west of the start and the end of a tow, a depth label and a comment.
RAW_LOG = ("log_id long, date date, " + ", ".join(f"{end}_{axis}_{unit} double" for end in ("start", "end") for axis in ("lat", "lon") for unit in ("deg", "min"))
           + ", label string, comment string")
#: ``name:lo-hi m`` or ``fm``, with blanks anywhere between.
LABEL = r"^\s*([^:]*?)\s*:\s*(\d+(?:\.\d+)?)\s*-\s*(\d+(?:\.\d+)?)\s*(?i:(m|fm))\s*$"
TRIP = r"(?i)logbook\s+trip\s+(\d+)"


def decimal_degrees(degrees: str, minutes: str) -> Column:
    return F.col(degrees) + F.col(minutes) / 60.0


def middle(first: Column, second: Column) -> Column:
    """Mean of two values, or the only one known."""
    return F.coalesce((first + second) / 2, first, second)


def depth_label(label: str) -> dict[str, Column]:
    """Zone name and depth range in metres of a label such as ``Shelf:100-200m``; null where a part is missing."""
    part = [F.regexp_extract(label, LABEL, k) for k in range(1, 5)]
    complete = F.col(label).rlike(LABEL) & (part[0] != "")
    metres = F.when(F.lower(part[3]) == "fm", METRES_PER_FATHOM).otherwise(1.0)
    low, high = (F.when(complete, p.try_cast("double") * metres) for p in part[1:3])
    return {"zone": F.when(complete, part[0]), "min_depth": low, "max_depth": high}


def clean_observer_log(log: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per line of a raw log, with decimal position, depth zone and logbook trip.

    The position is the middle of start and end, or the only one given;
    longitudes are west.  ``known_trip`` tells whether ``trips`` has the trip
    from a logbook.
    """
    known = trips.filter((F.col("source") == "harvest_log") & F.col("trip_id").isNotNull()).select("trip_id").distinct().withColumn("_known", F.lit(True))
    y, x = (middle(*(decimal_degrees(f"{end}_{axis}_deg", f"{end}_{axis}_min") for end in ("start", "end"))) for axis in ("lat", "lon"))
    return (
        log.withColumns(depth_label("label") | {"x": -x, "y": y, "trip_id": F.regexp_extract("comment", TRIP, 1).try_cast("long")})
        .join(known, "trip_id", "left")
        .select("log_id", "date", "x", "y", "zone", "min_depth", "max_depth", "trip_id", F.coalesce("_known", F.lit(False)).alias("known_trip")))


def load_observer_log(spark: SparkSession, path: str, trips: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Read a delimited raw log and write the clean event table."""
    clean = clean_observer_log(read_delimited(spark, path, RAW_LOG), trips)
    return materialise(spark, clean, os.path.join(output_dir(spark, "load_observer_log", out_dir), "events"))
