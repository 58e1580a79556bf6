"""Clean tables: one typed, standardised row per raw row of a channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import clean_column
from strata.retail import spec


def clean_rows(raw: DataFrame, channel: str) -> DataFrame:
    """Apply the channel's column spec in one projection; lineage columns pass through."""
    cols = [clean_column(src, mode).alias(dst) for src, dst, mode in spec.clean_spec(channel)]
    return raw.select(*cols, *spec.LINEAGE_COLUMNS)


def parse_rejects(feed: DataFrame, channel: str, source_system: str) -> DataFrame:
    """Per parsed column: values present in the raw text, and those cleaning turned to NULL.

    One aggregation pass over the feed computes every column's two counts.
    """
    parsed = [(src, dst, mode) for src, dst, mode in spec.clean_spec(channel)
              if mode in spec.PARSED_MODES]
    aggs = []
    for src, _dst, mode in parsed:
        present = F.col(src).isNotNull() & (F.trim(F.col(src)) != F.lit(""))
        aggs.append(F.count_if(present).alias(f"c__{src}"))
        aggs.append(F.count_if(present & clean_column(src, mode).isNull()).alias(f"r__{src}"))
    row = feed.agg(*aggs)
    stack = ", ".join(f"'{src}', `c__{src}`, `r__{src}`" for src, _d, _m in parsed)
    return row.selectExpr(
        f"stack({len(parsed)}, {stack}) as (column_name, rows_checked, rejected)") \
        .select(F.lit(source_system).alias("source_system"), "column_name",
                F.col("rows_checked").cast("long"), F.col("rejected").cast("long"))
