"""Mix sources to target weights by repeating or thinning out their documents.

Each source gets a share of all words by its weight, but at most ``MOST_COPIES`` times its own.
Documents then get expected copies that grow slowly with their length. The whole part of these
copies is certain. The rest is the chance of one more copy, drawn by Pareto order sampling:
documents rank by random odds divided by inclusion odds, and the first in rank are taken until
their words fill what the source still lacks.

Only built-in functions are used. Ranks are cut by counts of fixed bins and then inside a single
bin, so documents are neither sorted nor shuffled, however many one source holds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.store import checkpoint_folder

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
BINS = 1 << 16
SEED = 42


def _stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them back, so that Spark knows their size."""
    path = f"{checkpoint_folder(rows.sparkSession)}/mixing-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def count_words(text: str) -> Column:
    """The number of stretches without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def _fill_rate(total: Column, weight: Column, most: Column, group: list) -> Column:
    """The rate r at which the sum of least(most, r * weight) over a group's rows is ``total``.

    With rows ordered by where they reach their limit, the rate is the greatest of those that
    follow from taking the first 0, 1, 2, ... rows as full.
    """
    ordered = Window.partitionBy(*group).orderBy(F.try_divide(most, weight), weight)
    full = F.coalesce(F.sum(most).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum(weight).over(ordered.rowsBetween(0, Window.unboundedFollowing))
    return F.try_divide(total - full, open_weight)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    Sources by code point, null last, take the weights in turn and share the sum of all sizes.
    A target stops at ``MOST_COPIES`` times its source's size; the others share the excess.
    """
    everything = Window.partitionBy(F.lit(0))
    place = (F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumns({
        "_weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1),
        "_most": MOST_COPIES * F.col("source_size").cast("double"),
        "_total": F.sum("source_size").over(everything)})
    rated = weighed.withColumn("_rate", _fill_rate(F.col("_total"), F.col("_weight"), F.col("_most"), [F.lit(0)]))
    return rated.withColumn("target", F.least("_most", F.max("_rate").over(everything) * F.col("_weight"))) \
                .select("source", "source_size", "target")


def _expected_copies(sized: DataFrame) -> DataFrame:
    """One row per source and preference: target, expected copies, and words these leave to draw."""
    classes = sized.groupBy("source", "preference").agg(F.sum("size").alias("words"))
    targets = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")))
    rows = classes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    source = Window.partitionBy("source")
    filled = rows.withColumn("_rate", _fill_rate(
        F.col("target"), F.col("preference") * F.col("words"), F.col("words") * float(MOST_COPIES), ["source"]))
    copies = F.least(F.lit(float(MOST_COPIES)), F.coalesce(F.max("_rate").over(source), F.lit(0.0)) * F.col("preference"))
    # a target of exactly n copies must not come out a hair below n
    split = filled.withColumn("copies", F.round(copies, 9)).withColumn("whole", F.floor("copies"))
    return split.select(
        "source", "preference", "source_size", "target", "whole", (F.col("copies") - F.col("whole")).alias("chance"),
        (F.col("target") - F.sum(F.col("whole") * F.col("words")).over(source)).alias("lacking"))


def _place(chance: Column, draw: Column) -> Column:
    """Random odds over inclusion odds, q, as q / (1 + q): between 0 and 1, in the same order."""
    ratio = (draw / (1 - draw)) * ((1 - chance) / chance)
    return F.when(chance > 0, ratio / (1 + ratio))


def _cuts(ranked: DataFrame) -> DataFrame:
    """Per source, the last place whose documents still fit, and the words lacking after it."""
    drawn = ranked.filter("place IS NOT NULL AND size > 0")
    before = F.coalesce(F.sum("words").over(
        Window.partitionBy("source").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def sums(rows: DataFrame, at: Column) -> DataFrame:
        return rows.groupBy("source", at.alias("at")).agg(
            F.sum("size").alias("words"), F.first("lacking").alias("lacking")).withColumn("before", before)

    bins = sums(drawn, F.floor(F.col("place") * BINS))
    cut = _stored(bins.groupBy("source").agg(
        F.min(F.when(F.col("before") + F.col("words") > F.col("lacking"), F.struct("at", "before"))).alias("bin")))
    split = drawn.join(cut.filter("bin IS NOT NULL").withColumnRenamed("source", "_source"),
                       F.col("source").eqNullSafe(F.col("_source")) & (F.floor(F.col("place") * BINS) == F.col("bin.at")))
    # one bin's documents, grouped by their exact place
    fits = F.col("before") + F.col("words") <= F.col("lacking")
    last = sums(split.withColumn("lacking", F.col("lacking") - F.col("bin.before")), F.col("place")) \
        .groupBy("source").agg(
            F.max(F.when(fits, F.col("at"))).alias("place"), F.min(F.when(~fits, F.struct("at", "words"))).alias("next"),
            F.min(F.when(fits, F.col("lacking") - F.col("before") - F.col("words")).otherwise(F.col("lacking"))).alias("gap"))
    last = last.select(F.col("source").alias("_source"), "place", "next", "gap")
    return cut.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        F.col("source").alias("_source"),
        # without a cut all documents in rank fit; a bin whose first document is too large ends before it
        F.when(F.col("bin").isNull(), 1.0).otherwise(F.coalesce("place", F.col("bin.at") / BINS)).alias("cut"),
        F.coalesce("gap", F.lit(0.0)).alias("gap"), F.col("next.at").alias("next"),
        (F.col("next.words") - F.col("gap")).alias("excess"))


def _settled(drawn: DataFrame) -> DataFrame:
    """Per source, the one change at the cut that brings its words closest to the target.

    Either one more document is taken, or the next in rank is and another goes in its place.
    """
    size, later = F.col("size"), F.col("place") > F.col("cut")
    error = F.abs(size - F.when(later, F.col("gap")).otherwise(F.col("excess")))
    return drawn.filter((size > 0) & (error < F.col("gap"))).groupBy("source").agg(
        F.min(F.struct(error.alias("error"), "place", "next", later.alias("more"))).alias("best")).select(
            F.col("source").alias("_source"), F.when(F.col("best.more"), F.col("best.place"))
            .otherwise(F.col("best.next")).alias("added"), F.when(~F.col("best.more"), F.col("best.place")).alias("dropped"))


def mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and taken.

    ``size`` counts words, ``target`` the words that the mix wants of the document's source, and
    ``taken`` those it takes of the document: its size times 0 to ``MOST_COPIES`` copies. At the
    end of the draw, one document is added or exchanged to come closer to the source's target.

    Null and empty texts have size 0. A null source is a source of its own. The draw depends on
    doc_id and text only, so reruns agree; rows that repeat both share their fate. Other columns
    are not read. An empty table gives an empty result.
    """
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 50)) + 0.5) / float(1 << 50)
    size = F.col("size")
    sized = _stored(docs.select("doc_id", "source", count_words("text").alias("size"), draw.alias("draw"))
                    .withColumn("preference", F.when(size > 0, 1 + F.floor(F.log2(size))).otherwise(1).cast("double")))
    shares = _stored(_expected_copies(sized)).withColumnsRenamed({"source": "_source", "preference": "_preference"})
    ranked = sized.join(shares, F.col("source").eqNullSafe(F.col("_source")) & (F.col("preference") == F.col("_preference"))) \
        .drop("_source", "_preference").withColumn("place", _place(F.col("chance"), F.col("draw")))
    cuts = _stored(_cuts(ranked))
    drawn = ranked.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    settled = _stored(_settled(drawn))
    place = F.col("place")
    more = F.coalesce((place == F.col("added")) | ((place <= F.col("cut")) & ~place.eqNullSafe(F.col("dropped"))), F.lit(False))
    return drawn.join(settled, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "doc_id", "size", "source_size", "target", (size * (F.col("whole") + more.cast("int"))).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents by source."""
    return mix(spark.read.parquet(f"{tables}/documents.parquet"))
