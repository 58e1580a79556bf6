"""Mixed sources come near their targets. All texts are made up for these tests."""

import random

from pyspark.sql import functions as F

from strata.llm import mixing

DOCS = "doc_id long, text string, source string, size long, target string"


def filled(total, weights, limits):
    """Targets by raising the common rate until the total is reached."""
    low, high = 0.0, total + 1.0
    for _ in range(200):
        rate = (low + high) / 2
        if sum(min(m, rate * w) for w, m in zip(weights, limits)) < total:
            low = rate
        else:
            high = rate
    return [min(m, high * w) for w, m in zip(weights, limits)]


def test_sources_reach_their_targets(spark):
    rng = random.Random(5)
    rows = []
    for source, n in (("a", 300), ("b", 20), ("c", 60), ("é", 40), (None, 30)):
        rows += [(len(rows) + i, "w " * int(rng.lognormvariate(4, 1)), source, 7, "x") for i in range(n)]
    rows += [(9000, None, "a", 7, "x"), (9001, " \n", "a", 7, "x"), (9002, "", "empty", 7, "x"), (None, "one two", "b", 7, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    source = {r[0]: r[2] for r in rows}
    sizes, taken, target = {}, {}, {}
    for r in got:
        s = source[r.doc_id]
        assert r["size"] == len((dict((x[0], x[1]) for x in rows)[r.doc_id] or "").split())
        assert r.taken % max(r["size"], 1) == 0 and 0 <= r.taken <= 3 * r["size"]
        sizes[s], taken[s] = sizes.get(s, 0) + r["size"], taken.get(s, 0) + r.taken
        target[s] = r.target
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    expected = filled(sum(sizes.values()), [1 + i % 3 for i in range(len(names))], [3 * sizes[s] for s in names])
    for name, value in zip(names, expected):
        assert abs(target[name] - value) <= 1e-6 * max(value, 1)
        assert abs(taken[name] - value) <= 0.01 * value + 5, name
    again = mixing.mix(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_draw_follows_the_chances(spark):
    """Over many seeds, documents of one length are taken about as often as expected."""
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), F.when(F.col("id") % 2 == 0, 8).otherwise(64))
                                   .alias("text"), F.when(F.col("id") < 200, "a").otherwise("b").alias("source"))
    copies = {}
    for seed in range(6):
        for r in mixing.mix(docs, seed).filter("doc_id < 200").collect():
            copies.setdefault(r["size"], []).append(r.taken / r["size"])
    short, long = (sum(copies[k]) / len(copies[k]) for k in (8, 64))
    # two thirds of the source's words; preferences are 4 and 7
    rate = 2 / 3 * (8 + 64) / (4 * 8 + 7 * 64)
    assert abs(short - 4 * rate) < 0.08 and abs(long - 7 * rate) < 0.08


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", None, 0, "")] * 5, DOCS)
    assert [r.taken for r in mixing.mix(docs).collect()] == [3] * 5
    assert mixing.mix(docs.limit(0)).count() == 0
