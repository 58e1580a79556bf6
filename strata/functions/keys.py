"""Derived business keys and row signatures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "n.a."
NULL_TIME_TEXT = "1900-01-01 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_part(c) -> Column:
    """One part of a derived key: dates print as yyyy-MM-dd, NULL prints as 'n.a.'."""
    return F.coalesce(_col(c).cast("string"), F.lit(NA))


def composite_key(*parts, sep: str = "-") -> Column:
    """Join key parts with a separator, each NULL part as 'n.a.'."""
    return F.concat_ws(sep, *[key_part(p) for p in parts])


def with_key(df, name: str, parts, sep: str = "-"):
    return df.withColumn(name, composite_key(*parts, sep=sep))


def utc_time_text(c) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss+00', or '1900-01-01 00:00:00' when NULL."""
    return F.coalesce(F.concat(F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss"), F.lit("+00")),
                      F.lit(NULL_TIME_TEXT))


def signature(*fields, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the fields joined by a separator."""
    return F.md5(F.concat_ws(sep, *[_col(f) for f in fields]))


def with_signature(df, name: str, fields, sep: str = "|"):
    return df.withColumn(name, signature(*fields, sep=sep))
