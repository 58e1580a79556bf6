"""Column expressions that standardise text and parse dates, times and numbers.

All rules are built-in Spark expressions, so they stay inside whole-stage codegen. A value
whose shape is wrong, or that names an impossible date or overflows, becomes NULL; nothing
raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "n.a."

# Accepted shapes, anchored at both ends of the (space-trimmed) text.
DATE_SHAPES = [(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z", "dd-MM-yyyy"),
               (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "dd/MM/yyyy")]
TIMESTAMP_SHAPES = [(r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}\z", "dd-MM-yyyy"),
                    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z", "dd/MM/yyyy")]
SIGNED_INT_SHAPE = r"^-?[0-9]+\z"
UNSIGNED_INT_SHAPE = r"^[0-9]+\z"
MONEY_SHAPE = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_na(c: Column) -> Column:
    """NULL or empty text becomes the 'n.a.' sentinel."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(NA))


def trim_text(c) -> Column:
    """Strip ASCII spaces; NULL or empty becomes 'n.a.'."""
    return blank_to_na(F.trim(_col(c)))


def lower_text(c) -> Column:
    """Strip ASCII spaces and lower-case; NULL or empty becomes 'n.a.'."""
    return blank_to_na(F.lower(F.trim(_col(c))))


def token_text(c) -> Column:
    """Strip, lower-case and turn each space into '_'; NULL or empty becomes 'n.a.'."""
    return blank_to_na(F.replace(F.lower(F.trim(_col(c))), F.lit(" "), F.lit("_")))


def _day_month_year(t: Column, hour: Column, minute: Column) -> Column:
    """A TIMESTAMP_NTZ from 'dd?MM?yyyy' text, or NULL for an impossible date or time.

    The parts are taken by position and checked by ``try_make_timestamp_ntz``, so no
    date formatter runs per row and nothing raises.
    """
    return F.try_make_timestamp_ntz(
        F.substring(t, 7, 4).cast("int"), F.substring(t, 4, 2).cast("int"),
        F.substring(t, 1, 2).cast("int"), hour, minute, F.lit(0).cast("decimal(16,6)"))


def parse_date(c, shapes=DATE_SHAPES) -> Column:
    """A DATE from text of one of the accepted shapes, else NULL."""
    t = F.trim(_col(c))
    shape = F.lit(False)
    for pattern, _fmt in shapes:
        shape = shape | t.rlike(pattern)
    value = _day_month_year(t, F.lit(0), F.lit(0)).cast("date")
    return F.when(shape, value).otherwise(F.lit(None).cast("date"))


def parse_timestamp(c, shapes=TIMESTAMP_SHAPES) -> Column:
    """A TIMESTAMP_NTZ from 'day-month-year hour:minute' text, else NULL.

    The date must exist, the clock part must be a real time of day, and the value is built
    without any time-zone conversion.
    """
    t = F.trim(_col(c))
    shape = F.lit(False)
    for pattern, _fmt in shapes:
        shape = shape | t.rlike(pattern)
    value = _day_month_year(t, F.substring(t, 12, 2).cast("int"),
                            F.substring(t, 15, 2).cast("int"))
    return F.when(shape, value).otherwise(F.lit(None).cast("timestamp_ntz"))


def parse_int(c, signed: bool) -> Column:
    """An INT from digits (optionally with a leading minus), else NULL; overflow is NULL."""
    t = F.trim(_col(c))
    shape = SIGNED_INT_SHAPE if signed else UNSIGNED_INT_SHAPE
    return F.when(t.rlike(shape), t.try_cast("int")).otherwise(F.lit(None).cast("int"))


def parse_money(c, precision: int = 10, scale: int = 2) -> Column:
    """A DECIMAL from plain decimal text, rounded half away from zero; overflow is NULL."""
    t = F.trim(_col(c))
    dtype = f"decimal({precision},{scale})"
    return F.when(t.rlike(MONEY_SHAPE), t.try_cast(dtype)).otherwise(F.lit(None).cast(dtype))


def clean_column(c, mode: str) -> Column:
    """Apply one cleansing mode (see ``strata.retail.spec``) to a text column."""
    if mode == "trim":
        return trim_text(c)
    if mode == "lower":
        return lower_text(c)
    if mode == "token":
        return token_text(c)
    if mode == "date":
        return parse_date(c)
    if mode == "timestamp":
        return parse_timestamp(c)
    if mode == "signed_int":
        return parse_int(c, signed=True)
    if mode == "unsigned_int":
        return parse_int(c, signed=False)
    if mode == "money":
        return parse_money(c)
    raise ValueError(f"unknown cleansing mode {mode!r}")


def clean_text(df, modes: dict):
    """Apply trim/lower/token modes to the named columns of a DataFrame."""
    return df.withColumns({c: clean_column(c, m) for c, m in modes.items()})


def clean_dates(df, cols):
    return df.withColumns({c: parse_date(c) for c in cols})


def clean_timestamps(df, cols):
    return df.withColumns({c: parse_timestamp(c) for c in cols})


def clean_numbers(df, kinds: dict):
    return df.withColumns({c: clean_column(c, k) for c, k in kinds.items()})
