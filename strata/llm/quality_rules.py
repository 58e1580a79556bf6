"""Rule-based text quality: counts with fixed limits, then robust multivariate outliers.

Texts that pass the fixed limits are compared with others of their language and source. Mean
and covariance of their transformed statistics come from the most central part of each group
(minimum covariance determinant, found by concentration steps), so bad texts cannot shift
them. A text far from the centre by Mahalanobis distance is rejected.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import NON_WORD, SPACES, Words, map_texts, mix
from strata.sources.store import checkpoint_folder

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
CENTRAL_SHARE = 0.75
STEPS = 4
LEAST_GROUP = 200
PARTS = 16
# Squared distance beyond which a text is an outlier, in units where the typical text has the
# median of a chi-square distribution. Statistics of real text have long tails, so it is wide.
FARTHEST = 200.0

_STARTS_CHARACTER = np.array([i & 0xC0 != 0x80 for i in range(256)])
_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_UPPER = np.array([65 <= i <= 90 for i in range(256)])
_DIGITS = np.array([48 <= i <= 57 for i in range(256)])
_MARKS = NON_WORD & ~SPACES & ~_SYMBOLS

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE_COUNTS = ("n_upper", "n_digits", "n_marks")


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The statistics of each text; all are 0 for a null text."""
    words = Words(texts)
    n, text = len(texts), words.texts_of_words()

    def total(flags: np.ndarray) -> np.ndarray:
        return np.bincount(text, weights=words.count(flags), minlength=n).astype(np.int64)

    own = words.hashes(lower=False)
    length = np.diff(words.offsets)
    place = np.arange(len(own)) - words.offsets[:-1][text]
    begins = np.flatnonzero(place + WINDOW <= length[text])
    window = text[begins].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for i in range(WINDOW):
        window = mix(window + own[begins + i])
    _, at, times = np.unique(window, return_inverse=True, return_counts=True)
    again = begins[times[at] > 1]
    change = np.zeros(len(own) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + WINDOW, -1)
    repeated = np.cumsum(change)[:-1] > 0
    return {"n_words": length, "word_chars": total(_STARTS_CHARACTER), "n_symbols": total(_SYMBOLS),
            "n_dup_lines": np.array([_repeated_lines(t.as_py() or "") for t in texts], np.int64),
            "n_repeat_words": np.bincount(text[repeated], minlength=n), "n_upper": total(_UPPER),
            "n_digits": total(_DIGITS), "n_marks": total(_MARKS)}


def _vector() -> Column:
    """Transformed statistics: logarithms of shares, each with a typical share added.

    The sums keep short texts and single findings near the centre.
    """
    words, chars = F.col("n_words") + 50.0, F.col("word_chars") + 300.0
    return F.array(F.log((F.col("word_chars") + 300.0) / words),
                   F.log(0.01 + F.col("n_symbols") / chars), F.log(0.15 + F.col("n_upper") / chars),
                   F.log(0.15 + F.col("n_digits") / chars), F.log(0.1 + F.col("n_marks") / chars),
                   F.log(0.3 + F.col("n_repeat_words") / words),
                   F.log(0.05 + F.col("n_dup_lines") / words))


SIZE = 7
_PAIRS = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]
# variances below this are noise of the transform: a group of texts without any symbol
_LEAST_VARIANCE = 0.02


def _distance() -> Column:
    """Squared Mahalanobis distance of ``v`` from ``centre`` by the matrix ``inverse``."""
    off = [F.col("v")[i] - F.col("centre")[i] for i in range(SIZE)]
    terms = [off[i] * off[j] * F.col("inverse")[i * SIZE + j] * (1 if i == j else 2) for i, j in _PAIRS]
    return reduce(lambda a, b: a + b, terms)


def _invert(frames):
    """Centre and inverse covariance of each group from its sums."""
    for frame in frames:
        centres, inverses = [], []
        for n, sums, products in zip(frame["n"], frame["sums"], frame["products"], strict=True):
            centre, matrix = np.array(sums) / n, np.zeros((SIZE, SIZE))
            for (i, j), p in zip(_PAIRS, products, strict=True):
                matrix[i, j] = matrix[j, i] = p / n - centre[i] * centre[j]
            values, axes = np.linalg.eigh(matrix)
            centres.append(centre)
            inverses.append((axes / np.maximum(values, _LEAST_VARIANCE) @ axes.T).reshape(-1))
        yield pd.DataFrame({"stratum": frame["stratum"], "centre": centres, "inverse": inverses})


def _join_strata(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Join facts that hold one row per stratum; a large stratum is spread over ``PARTS``."""
    spread = facts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.join(spread, ["stratum", "part"])


def outlier_distances(rows: DataFrame) -> DataFrame:
    """Add ``distance`` to rows with a ``stratum`` and a statistic vector ``v``.

    Every row of a stratum takes part in every concentration step; only sums leave the tasks.
    """
    start = rows.groupBy("stratum").agg(*[
        F.percentile_approx(F.col("v")[i], [0.25, 0.5, 0.75], 2000).alias(f"q{i}") for i in range(SIZE)])
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(_LEAST_VARIANCE ** 0.5))
              for i in range(SIZE)]
    fitted = start.select(
        "stratum", F.array(*[F.col(f"q{i}")[1] for i in range(SIZE)]).alias("centre"),
        F.array(*[1 / (spread[i] * spread[i]) if i == j else F.lit(0.0)
                  for i in range(SIZE) for j in range(SIZE)]).alias("inverse"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(PARTS)).cast("int"))
    for _ in range(STEPS):
        measured = _join_strata(rows, fitted).select("stratum", "part", "v", _distance().alias("distance"))
        limit = measured.groupBy("stratum").agg(
            F.percentile_approx("distance", CENTRAL_SHARE, 2000).alias("limit"))
        sums = (_join_strata(measured, limit).filter("distance <= limit").groupBy("stratum")
                .agg(F.count("*").alias("n"), *[F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(SIZE)],
                     *[F.sum(F.col("v")[i] * F.col("v")[j]).alias(f"p{i}_{j}") for i, j in _PAIRS])
                .select("stratum", "n", F.array(*[f"s{i}" for i in range(SIZE)]).alias("sums"),
                        F.array(*[f"p{i}_{j}" for i, j in _PAIRS]).alias("products")))
        fitted = sums.mapInPandas(
            _invert, "stratum string, centre array<double>, inverse array<double>").checkpoint()
    measured = _join_strata(rows, fitted).withColumn("distance", _distance())
    typical = measured.groupBy("stratum").agg(F.percentile_approx("distance", 0.5, 2000).alias("typical"))
    # 6.35 is the median of the chi-square distribution with seven degrees of freedom
    return (_join_strata(measured, typical)
            .withColumn("distance", F.col("distance") * 6.35 / F.greatest("typical", F.lit(1.0)))
            .drop("centre", "inverse", "typical", "part"))


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, kept and distance.

    A text fails the base rules with under 20 words or with over 30 % of its words in repeated
    8-word windows. The others are compared within their language and source; groups of under
    200 texts join those of their language, and where these are too few as well, all such
    texts form one group. If that is still too small, its texts are compared with all texts. Null
    languages and sources are values like others, null and empty texts fail, repeated rows are
    judged each. Columns besides doc_id, text, lang and source are ignored.
    """
    checkpoint_folder(docs.sparkSession)

    def run(batch: pa.RecordBatch) -> dict:
        return ({"doc_id": batch.column("doc_id"), "lang": batch.column("lang"),
                 "source": batch.column("source")} | count_texts(batch.column("text")))

    names = COUNTS + MORE_COUNTS
    counted = map_texts(docs.select("doc_id", "lang", "source", "text"), run,
                        "doc_id long, lang string, source string, " + ", ".join(f"{n} long" for n in names))
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    counted = counted.withColumn("base_failed", failed).checkpoint()

    passed = counted.filter("not base_failed").withColumn("v", _vector())
    fine, coarse = F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang"))
    passed = passed.withColumn("fine", fine).withColumn("coarse", coarse)
    sizes = passed.groupBy("fine", "coarse").count()
    merged = sizes.withColumn("stratum", F.when(F.col("count") >= LEAST_GROUP, F.col("fine"))
                              .otherwise(F.col("coarse")))
    total = merged.groupBy("stratum").agg(F.sum("count").alias("texts"))
    strata = (merged.join(total, "stratum").select(
        "fine", F.when(F.col("texts") >= LEAST_GROUP, F.col("stratum")).otherwise("rest").alias("stratum")))
    final = strata.checkpoint()
    grouped = passed.join(final, "fine").drop("fine", "coarse").checkpoint()
    measured = outlier_distances(grouped)
    # one row per stratum
    sizes = {r.stratum: r.texts for r in sizes.join(final, "fine").groupBy("stratum").agg(F.sum("count").alias("texts")).collect()}
    if 0 < sizes.get("rest", 0) < LEAST_GROUP and len(sizes) > 1:
        everyone = outlier_distances(grouped.withColumns({"few": F.col("stratum") == "rest", "stratum": F.lit("all")}))
        measured = measured.filter("stratum <> 'rest'").unionByName(everyone.filter("few").drop("few"))
    judged = measured.select("doc_id", *COUNTS, "base_failed", (F.col("distance") <= FARTHEST).alias("kept"), "distance")
    return judged.unionByName(counted.filter("base_failed").select(
        "doc_id", *COUNTS, "base_failed", F.lit(False).alias("kept"),
        F.lit(None).cast("double").alias("distance")))


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document."""
    return judge(spark.read.parquet(f"{tables}/documents.parquet"))
