"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Rows of a group stand in order of their key. Every ``WIDTH`` consecutive digests are hashed into
their parent until one digest is left per group, and the groups' digests are joined likewise. A
row's siblings on the way up prove that it belongs to the root without reading any other row.

Digests are kept in aligned blocks. A block holds each of its levels as one string of hex
digests: fixed-width substrings of a level hash to the next, and what flanks a digest in its
substring are its siblings. Block roots form the leaves of the next round, so no task holds more
than a block however large a group is. Only built-in functions are used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.merge import assign_ids
from strata.sources.store import checkpoint_folder

WIDTH = 3
LEVELS = 5
BLOCK = WIDTH ** LEVELS
HEX = 64


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values: ``-`` for null, else the number of UTF-8 bytes, a colon and the text."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, values)), 256)


def recomputed_root(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf digest and its siblings."""
    return F.aggregate(siblings, leaf, lambda own, s: F.sha2(F.concat(s.left, own, s.right), 256))


def proof_digest(siblings: Column) -> Column:
    """One digest for all siblings of a row, from its leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s.left, s.right)), ""), 256)


def _stored(rows: DataFrame) -> DataFrame:
    path = f"{checkpoint_folder(rows.sparkSession)}/merkle-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _parents(level: Column) -> Column:
    """Hash each ``WIDTH`` consecutive digests of a level; the last ones may be fewer."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (WIDTH * HEX)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(
        F.substring(level, i * (WIDTH * HEX) + 1, F.lit(WIDTH * HEX)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Gather nodes (part, at, n, digest, row) into blocks with all their levels.

    ``n`` is the number of nodes in the part. A part with one block stops at its first level
    with a single digest; in any other part all blocks have the same height.
    """
    rows = nodes.groupBy("part", F.floor(F.col("at") / BLOCK).alias("block"), "n").agg(
        F.array_sort(F.collect_list(F.struct("at", "digest", "row"))).alias("nodes"))
    rows = rows.withColumn("level0", F.array_join("nodes.digest", ""))
    for i in range(LEVELS):
        level = F.col(f"level{i}")
        rows = rows.withColumn(f"level{i + 1}", F.when(
            (F.col("n") > BLOCK) | (F.length(level) > HEX), _parents(level)))
    return rows.withColumn("top", F.coalesce(*[F.col(f"level{i}") for i in range(LEVELS, -1, -1)]))


def _climb(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """Blocks of nodes, blocks of their roots, and so on until each part has one block."""
    rounds = [_stored(_blocks(nodes))]
    while largest > BLOCK:
        largest = -(-largest // BLOCK)
        rounds.append(_stored(_blocks(rounds[-1].select(
            "part", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"),
            F.col("top").alias("digest"), F.lit(None).cast("int").alias("row")))))
    return rounds


def _siblings(at: Column) -> Column:
    """The digests beside a node's ancestors in its block, level by level."""
    def beside(i: int) -> Column:
        own = F.floor(at % BLOCK / WIDTH ** i)
        run = F.substring(F.col(f"level{i}"), (F.floor(own / WIDTH) * (WIDTH * HEX) + 1).cast("int"), F.lit(WIDTH * HEX))
        place = (own % WIDTH * HEX).cast("int")
        return F.when(F.col(f"level{i + 1}").isNotNull(), F.struct(
            F.substring(run, F.lit(1), place).alias("left"),
            F.substring(run, place + HEX + 1, F.lit(WIDTH * HEX)).alias("right")))
    return F.array_compact(F.array(*[beside(i) for i in range(LEVELS)]))


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Each node's siblings up to the root. ``above`` has part, block and the siblings over a part."""
    for blocks in reversed(rounds):
        joined = blocks.join(above.withColumnsRenamed({"part": "_part", "block": "_block"}),
                             F.col("part").eqNullSafe(F.col("_part")) & (F.col("block") == F.col("_block")))
        above = joined.select("part", F.inline(F.transform("nodes", lambda node: F.struct(
            node["at"].alias("block"), node["digest"].alias("digest"), node["row"].alias("row"),
            F.concat(_siblings(node["at"]), F.col("siblings")).alias("siblings"), F.col("subroot").alias("subroot")))))
    return above


def _numbered(rows: DataFrame, part: Column, order: list[str]) -> tuple[DataFrame, int]:
    """Nodes numbered from 0 inside their part, and the size of the largest part."""
    ranked = assign_ids(rows.withColumn("part", part), ["part", *order], "_rank")
    parts = _stored(ranked.groupBy("part").agg(F.min("_rank").alias("_first"), F.count("*").alias("n"))
                    .withColumnRenamed("part", "_part"))
    nodes = ranked.join(parts, F.col("part").eqNullSafe(F.col("_part"))).select(
        "part", (F.col("_rank") - F.col("_first")).alias("at"), "n", "digest", "row")
    return nodes, parts.agg(F.max("n")).first()[0] or 0


def manifest(leaves: DataFrame, group: str = "source", key: str = "doc_id") -> DataFrame:
    """Add subroot, root and siblings to rows that have a group, a key and their digest ``leaf``.

    Rows of a group ascend by key, null last. Rows with equal keys ascend by digest, and repeated
    rows get a place each. A group may be null, which is a group of its own and comes first. A
    lone row's digest is its group's subroot. ``siblings`` lists the digests left and right of
    each ancestor, from the leaf to the root. Other columns stay; an empty table stays empty.
    """
    columns = [f"`{c}`" for c in leaves.columns]
    rows = _stored(leaves.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col("leaf").alias("digest"),
                                 F.struct(*columns).alias("row")))
    nodes, largest = _numbered(rows, F.col("group"), ["key", "digest"])
    rounds = _climb(nodes, largest)
    # null sorts before any text
    subroots = rounds[-1].select(F.struct(F.col("part").isNotNull().alias("named"), F.coalesce(
        F.col("part").cast("string"), F.lit("")).alias("name")).alias("key"), F.col("top").alias("digest"),
        F.struct("part").alias("row"))
    tops, groups = _numbered(subroots, F.lit(0), ["key"])
    over = _climb(tops, groups)
    root = over[-1].select(F.col("part").alias("_all"), F.col("top").alias("root"))
    above = _descend(over, over[-1].select("part", "block", F.array().cast(
        "array<struct<left: string, right: string>>").alias("siblings"), F.lit(None).cast("string").alias("subroot")))
    above = above.select(F.col("row.part").alias("part"), F.lit(0).cast("long").alias("block"), "siblings",
                         F.col("digest").alias("subroot"))
    proven = _descend(rounds, above)
    # the root is a single row
    return proven.join(F.broadcast(root), F.lit(0) == F.col("_all")).select("row.*", "subroot", "root", "siblings")


def verified_documents(docs: DataFrame, received: str) -> DataFrame:
    """Check the texts in column ``received`` against the manifest of the documents.

    Returns doc_id, leaf, subroot, root and proof_sha256 of the documents as they are, the root
    that follows from the received text, and whether both roots are equal.
    """
    def leaf(text: str) -> Column:
        return record_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])

    rows = manifest(docs.select("doc_id", "source", leaf("text").alias("leaf"), leaf(received).alias("received")))
    rows = rows.withColumn("folded_root", recomputed_root(F.col("received"), F.col("siblings")))
    return rows.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("siblings")).alias("proof_sha256"),
                       "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
