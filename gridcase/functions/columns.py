"""Column expressions shared by the operators.

All are compositions of Spark built-ins, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the result files a dispatch run writes, and the short variable
# name each one carries in the long results table.
RESULT_FILE_VARIABLES = {
    "activepower_thermalstandard": "thermal",
    "df_ren_dis": "vre",
    "curtailment": "curtailment",
    "charge_energyreservoirstorage": "charge",
    "discharge_energyreservoirstorage": "discharge",
    "flows": "flow",
}

THERMAL_FILE = "activepower_thermalstandard"
VRE_FILE = "df_ren_dis"
CURTAILMENT_FILE = "curtailment"
CHARGE_FILE = "charge_energyreservoirstorage"
DISCHARGE_FILE = "discharge_energyreservoirstorage"
FLOW_FILE = "flows"

# Substring that marks a lost-load (value of lost load) series.
VOLL_MARK = "VoLL"

# First and last weather year of the continuous multi-year record, and the
# leap years that are cut to 8,760 hours anyway.
RECORD_FIRST_YEAR = 1998
RECORD_LAST_YEAR = 2020
SHORT_LEAP_YEARS = (2020,)


def col_or(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folder_year(folder) -> Column:
    """Weather year named by a result folder: the four-digit number in
    ``results1998``, ``results_1998`` or ``year=1998``; null when absent."""
    # One pattern search per use; a name without such a number gives "", which casts to null.
    return F.regexp_extract(col_or(folder), r"(\d{4})", 1).try_cast("int")


def nan_to_null(c) -> Column:
    c = col_or(c)
    return F.when(~F.isnan(c), c)


def zero_if_missing(c) -> Column:
    """0 for null and NaN, else the value; used where missing MW adds nothing."""
    c = col_or(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def is_missing(c) -> Column:
    c = col_or(c)
    return c.isNull() | F.isnan(c)


def year_start(year) -> Column:
    """1 January 00:00 of a year, as a timestamp without time zone."""
    return F.make_timestamp_ntz(col_or(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def hour_stamp(year, t) -> Column:
    """Clock time of the 1-based hour ``t`` of a year."""
    return F.timestamp_add("HOUR", col_or(t) - 1, year_start(year))


def hour_of_year(ts, year) -> Column:
    """1-based hour of ``ts`` counted from 1 January 00:00 of ``year``."""
    return (F.timestamp_diff("HOUR", year_start(year), col_or(ts)) + 1).cast("int")


def direction_sign(direction) -> Column:
    """+1 for exactly ``forward``, -1 for exactly ``reverse``, else null."""
    d = col_or(direction)
    return (F.when(d == "forward", F.lit(1))
            .when(d == "reverse", F.lit(-1))
            .cast("int"))


def hours_in_record_year(year) -> Column:
    """Rows a weather year takes in the continuous record: 8,784 for years
    divisible by 4 except the short leap years, else 8,760."""
    y = col_or(year)
    leap = (F.pmod(y, F.lit(4)) == 0) & ~y.isin(*SHORT_LEAP_YEARS)
    return F.when(leap, F.lit(8784)).otherwise(F.lit(8760))


def in_places(found: str, size: F.Column) -> F.Column:
    """An array of ``size`` values from ``found``: structs of ``place`` (from 0) and ``value``, sorted by place.

    Places that ``found`` doesn't name are null. Takes time in proportion to ``size``.
    """
    gap = lambda n: F.transform(F.array_repeat(F.lit(0), n.cast("int")), lambda _: F.lit(None))
    before = lambda i: F.when(i > 0, F.get(found, i - 1)["place"]).otherwise(F.lit(-1))
    filled = F.flatten(F.transform(found, lambda e, i: F.concat(gap(e["place"] - before(i) - 1), F.array(e["value"]))))
    return F.concat(filled, gap(size - 1 - F.element_at(found, -1)["place"]))


def hour_block(hour):
    """Number of the 64-hour block that an hour number lies in."""
    return F.floor(hour / 64)


def hour_bits(hour):
    """Aggregate: the distinct hours of one ``hour_block`` as the bits of a bigint.

    It merges with ``bit_or`` and is counted with ``bit_count``, so distinct hours
    need neither a shuffle of every row nor a copy of it per distinct count.
    """
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(hour, F.lit(64)).cast("int")))
