"""Column expressions shared by the operators.

Everything here builds a JVM-side ``Column`` (no Python UDFs), so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pounds per kilogram, as used by the catch extracts.
LB_PER_KG = 2.20459

#: Accented Latin letters (lower case) and the plain letters they fold to.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyy"

NBSP = "\u00a0"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spp_code(c: str | Column = "spp") -> Column:
    """Species code: trimmed and left-padded with zeros to three characters."""
    t = F.trim(col(c))
    return F.when(F.length(t) >= 3, t).otherwise(F.lpad(t, 3, "0"))


def unit_norm(c: str | Column = "unit") -> Column:
    """Weight unit trimmed and lower case; null is taken as kg."""
    return F.coalesce(F.lower(F.trim(col(c))), F.lit("kg"))


def to_kg(value: str | Column, unit: str | Column = "unit") -> Column:
    """Convert a weight to kg: pounds are divided by 2.20459, others unchanged."""
    v = col(value)
    return F.when(unit_norm(unit) == "lb", v / LB_PER_KG).otherwise(v)


def kg0(value: str | Column, unit: str | Column = "unit") -> Column:
    """Weight in kg with null as 0."""
    return F.coalesce(to_kg(value, unit), F.lit(0.0))


def settled(total: str | Column) -> Column:
    """A total for ranking.  The last digits of a sum of doubles depend on the
    order of its rows; rounding them away lets equal totals tie."""
    return F.round(col(total), 9)


def catch_kg(landed: str = "landed", discard: str = "discard",
             unit: str = "unit") -> Column:
    """Landed plus discarded weight in kg, nulls as 0."""
    return kg0(landed, unit) + kg0(discard, unit)


def vessel_key(c: str | Column = "vessel") -> Column:
    """Vessel name for matching: no-break spaces as spaces, trimmed,
    case-folded and accents removed."""
    v = F.regexp_replace(col(c), NBSP, " ")
    return F.translate(F.lower(F.trim(v)), ACCENTED, UNACCENTED)


def vessel_plain(c: str | Column = "vessel") -> Column:
    """Vessel name trimmed and case-folded only."""
    return F.lower(F.trim(col(c)))


def vessel_spaced(c: str | Column = "vessel") -> Column:
    """Vessel name with every run of white space (no-break included) as one
    space, trimmed and case-folded; accents kept."""
    v = F.regexp_replace(col(c), r"[\s\u00a0]+", " ")
    return F.lower(F.trim(v))


def fishing_year(date: str | Column = "date", start_month: int = 4) -> Column:
    """Fishing year: calendar year, minus one before ``start_month``."""
    d = col(date)
    return (F.year(d) - F.when(F.month(d) < start_month, 1).otherwise(0)).cast("int")


def year_period_width(ndays: int = 90) -> float:
    """Width in days of a year period: 366 / round(366 / ndays)."""
    return 366.0 / round(366.0 / ndays)


def year_period(date: str | Column = "date", ndays: int = 90) -> Column:
    """Period number within the year: ceil((day_of_year - 0.5) / w)."""
    w = year_period_width(ndays)
    return F.ceil((F.dayofyear(col(date)) - F.lit(0.5)) / F.lit(w)).cast("int")



def minutes_between(start: str | Column, end: str | Column,
                    truncate: bool = True) -> Column:
    """Whole minutes from start to end; with ``truncate`` both ends are cut
    to the minute first, so the count is of minute boundaries crossed."""
    s, e = col(start), col(end)
    if truncate:
        s, e = F.date_trunc("minute", s), F.date_trunc("minute", e)
    return F.timestamp_diff("MINUTE", s, e)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Exact elapsed hours between two timestamps."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(3.6e9)



def ratio_zero_rule(num: Column, den: Column) -> Column:
    """num / den, with x / 0 = 1 for x > 0 and 0 / 0 = 0."""
    return (F.when(den != 0, num / den)
            .when(num > 0, F.lit(1.0))
            .otherwise(F.lit(0.0)))


def best_value(*cols: str | Column, zero_is_null: bool = True,
               sentinels: tuple = ()) -> Column:
    """First usable value among columns; zeros and sentinels count as missing."""
    parts = []
    for c in cols:
        v = col(c)
        bad = None
        if zero_is_null:
            bad = v == 0
        for s in sentinels:
            bad = (v == s) if bad is None else (bad | (v == s))
        parts.append(F.when(bad, None).otherwise(v) if bad is not None else v)
    return F.coalesce(*parts)


def depth_known(c: str | Column = "depth") -> Column:
    """Depth with the unknown markers 0 and 9999 as null."""
    return best_value(c, sentinels=(9999,))


def right_closed_bin(c: str | Column, width: float) -> Column:
    """Right-closed bin upper edge: ceil(x / w) * w."""
    return F.ceil(col(c) / F.lit(width)) * F.lit(width)
