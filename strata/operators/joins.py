"""Join keys that never match, spread so that they do not pile up in one shuffle partition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix that no real key starts with; keys rewritten by spread_sentinels carry it.
_SPREAD_PREFIX = "\u0000unmatched#"
# Keys that they are spread over: enough for any number of tasks, and few enough to pack well.
SPREAD = 1 << 12


def spread_sentinels(key: Column, sentinels, salt: Column, numeric: bool = False) -> Column:
    """A join key where sentinel values become one of many never-matching values.

    ``salt`` must differ from row to row, e.g. a row signature or position. Text keys
    get a prefix no real key has; numeric keys (ids that are positive for real members)
    get a spread of negative values below -1.
    """
    cond = key.isNull()
    for s in sentinels:
        cond = cond | (key == F.lit(s))
    place = F.pmod(F.xxhash64(salt), F.lit(SPREAD))
    spread = F.lit(-2) - place if numeric else F.concat(F.lit(_SPREAD_PREFIX), place.cast("string"))
    return F.when(cond, spread).otherwise(key)
