"""Nearest neighbours of many vectors by cross-polytope hashing.

Each hash table rotates the vectors pseudo-randomly (sign flips and fast Hadamard transforms)
and files them under the signed axis that lies nearest. A query looks into the buckets of its
nearest few axes in every table, and the candidates found there are ranked by their exact
inner product. Hashing sees directions only, so vectors are filed in bands of similar length
and every band is searched: a long vector can be a neighbour at a wide angle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TABLES = 12
PROBES = 6
NEIGHBOURS = 20
LEAST_CANDIDATES = 2000
BLOCK_ROWS = 16_384
BAND_RATIO = 1.25


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised Walsh-Hadamard transform of each row; the width is a power of two."""
    width, half = x.shape[1], 1
    while half < width:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        x = x.reshape(len(x), width)
        half *= 2
    return x / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, table: int, axes: int) -> np.ndarray:
    """The ``axes`` nearest signed axes of each vector after the rotation of a hash table."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors
    for flips in np.random.default_rng(1000 + table).choice([-1.0, 1.0], (3, width)):
        turned = hadamard(turned * flips)
    both = np.concatenate([turned, -turned], axis=1)
    if axes == 1:
        return both.argmax(axis=1)[:, None]
    return np.argsort(-both, axis=1, kind="stable")[:, :axes]


def _usable(vector: Column) -> Column:
    """Not null, not zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _band() -> Column:
    """The number of a vector's band: lengths in one band differ by ``BAND_RATIO`` at most.

    Rounding up from a little above a limit keeps vectors of length one together.
    """
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    level = F.log(F.greatest(square, F.lit(1e-300))) / float(2 * np.log(BAND_RATIO))
    return F.floor(F.least(level, F.lit(1e4)) + 0.5).cast("int")


class Bands:
    """How each band of vectors is filed and searched; arrays have one entry per band.

    Few vectors leave buckets thin, so more of them are looked into. A small band is one bucket
    where every bucket would be looked into, and beside a larger band, as sending each query to
    many thin buckets costs more than comparing it with ``LEAST_CANDIDATES`` vectors.
    """

    def __init__(self, numbers: list[int], counts: list[int], queries: int, width: int, tables: int, probes: int):
        self.numbers, counts = np.array(numbers), np.array(counts)
        whole = (counts * tables <= LEAST_CANDIDATES) | ((counts <= LEAST_CANDIDATES) & (counts < counts.max()))
        buckets = 2 << max(1, (width - 1).bit_length())
        self.tables = np.where(whole, 1, tables)
        self.buckets = np.where(whole, 1, buckets)
        wanted = -(-LEAST_CANDIDATES * buckets // (counts * tables))
        self.probes = np.minimum(self.buckets, np.maximum(probes, wanted))
        self.own_blocks = -(-counts // (self.buckets * BLOCK_ROWS))
        self.query_blocks = -(-queries * self.probes // (self.buckets * BLOCK_ROWS))
        sizes = self.tables * self.buckets * self.own_blocks * self.query_blocks
        self.first = np.cumsum(sizes) - sizes

    def bucket(self, band, table: int, axis, own_block, query_block):
        """One number for a band's table, axis and pair of blocks."""
        place = table * self.buckets[band] + axis % self.buckets[band]
        return self.first[band] + (place * self.own_blocks[band] + own_block) * self.query_blocks[band] + query_block


def _matrix(packed: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float64).reshape(-1, width)


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS,
            tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The nearest rows of each query: query_id, rank, vec_id and score, the inner product.

    ``vectors`` has vec_id and embedding; ``is_query`` marks the queries, which search all rows
    but their own. Ties go to the smaller vec_id. Null and zero vectors and those with null or
    non-finite components take no part; missing components of shorter vectors count as zero.
    Equal vectors are indexed once with their smallest ids, so copies cost nothing and ties
    stay exact. Rows with a null vec_id take no part, of repeated rows one does.
    """
    rows = (vectors.withColumn("_query", F.coalesce(is_query, F.lit(False)))
            .filter(_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
            .select("vec_id", "_query", F.col("embedding").cast("array<double>").alias("embedding"))
            .dropDuplicates(["vec_id"]))
    facts = (rows.groupBy(_band().alias("band"))
             .agg(F.max(F.size("embedding")).alias("width"), F.count("*").alias("rows"),
                  F.count_if("_query").alias("queries")).orderBy("band").collect())
    queries = sum(r.queries for r in facts)
    schema = "query_id long, vec_id long, score double"
    if not queries:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = max(r.width for r in facts)
    bands = Bands([r.band for r in facts], [r.rows for r in facts], queries, width, tables, probes)

    def parts(frames):
        """Runs of rows, each with its vectors as a matrix and as bytes."""
        for frame in frames:
            for at in range(0, len(frame), 2048):
                part = frame.iloc[at:at + 2048]
                x = np.zeros((len(part), width))
                for i, v in enumerate(part["embedding"]):
                    x[i, :len(v)] = v
                yield part[["id", "ids"]].assign(vector=[row.tobytes() for row in x]), x

    def file(frames):
        """A row for every table that a vector is filed in, and for every block of queries."""
        for frame in frames:
            for part, x in parts([frame]):
                band = np.searchsorted(bands.numbers, frame.loc[part.index, "band"].to_numpy())
                block = part["id"].to_numpy() % bands.own_blocks[band]
                for t in range(bands.tables.max()):
                    axis = nearest_axes(x, t, 1)[:, 0]
                    for copy in range(bands.query_blocks.max()):
                        bucket = bands.bucket(band, t, axis, block, copy)
                        taken = (t < bands.tables[band]) & (copy < bands.query_blocks[band])
                        if taken.any():
                            yield part.assign(bucket=bucket)[taken][["bucket", "id", "ids", "vector"]]

    def ask(frames):
        """A row for every band, table, axis and block that a query looks into."""
        for part, x in parts(frames):
            for t in range(bands.tables.max()):
                near = nearest_axes(x, t, int(bands.probes.max()))
                for band in np.flatnonzero(t < bands.tables):
                    block = part["id"].to_numpy() % bands.query_blocks[band]
                    for axis in near.T[:bands.probes[band]]:
                        for copy in range(bands.own_blocks[band]):
                            bucket = bands.bucket(band, t, axis, copy, block)
                            yield part.assign(bucket=bucket)[["bucket", "id", "ids", "vector"]]

    ranked = rows.withColumn("_n", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id")))
    classes = (ranked.filter(F.col("_n") <= neighbours + 1).groupBy("embedding")
               .agg(F.min("vec_id").alias("id"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
               .withColumn("band", _band()))
    form = "bucket long, id long, ids array<long>, vector binary"
    filed = classes.mapInPandas(file, form)
    asked = (rows.filter("_query").select(F.col("vec_id").alias("id"), "embedding", F.array().cast("array<long>").alias("ids"))
             .mapInPandas(ask, form))

    def rank(asking: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(asking) and len(found):
            members, questions = _matrix(found["vector"], width), _matrix(asking["vector"], width)
            ids, most = found["ids"].tolist(), neighbours + 1
            for at in range(0, len(questions), 256):
                rough = questions[at:at + 256] @ members.T
                if len(members) > most + 4:
                    best = np.argpartition(-rough, most + 3, axis=1)[:, :most + 4]
                else:
                    best = np.broadcast_to(np.arange(len(members)), rough.shape)
                for own, question, near in zip(asking["id"].iloc[at:at + 256], questions[at:at + 256],
                                               best, strict=True):
                    # summed in one order, so that equal vectors score equal everywhere
                    exact = (members[near] * question).sum(axis=1)
                    hits = sorted((-s, v) for s, j in zip(exact.tolist(), near.tolist(), strict=True)
                                  for v in ids[j] if v != own)[:neighbours]
                    out["query_id"] += [own] * len(hits)
                    out["vec_id"] += [v for _, v in hits]
                    out["score"] += [-s for s, _ in hits]
        return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = asked.groupBy("bucket").cogroup(filed.groupBy("bucket")).applyInPandas(rank, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Search the embeddings for the neighbours of every twentieth id."""
    return nearest(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
