"""Runs found by grammars against a search of every period. All texts are made up for these tests."""

import hashlib
import random

import numpy as np

from strata.llm import periodic


def searched(words):
    """(start, length, period) of every run, by comparing all words of every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def invented(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        base = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.choice([1, 2, 3, 5, 9, 14, 30]))]
        words += (base * 30)[:rng.randint(1, 250)] if rng.random() < 0.7 else rng.choices("0123456789", k=rng.randint(0, 60))
    return words


def test_runs_equal_a_full_search(spark):
    rng = random.Random(1)
    texts = [invented(rng) for _ in range(150)]
    rows = [(i, " \n".join(t), [i]) for i, t in enumerate(texts)] + [(900, None, None), (None, "", None), (901, "é " * 40, None)]
    texts = {i: (t or "").split() for i, t, _ in rows}
    got = periodic.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs array<int>")).collect()
    assert len(got) == len(rows)
    for r in got:
        words = texts[r.doc_id]
        runs = searched(words)
        assert [tuple(x) for x in r.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_grammar_answers_equal_plain_comparison():
    rng = np.random.default_rng(2)
    for size in (3, 40, 3000):
        text = np.concatenate([[90], np.tile(rng.integers(0, 3, size // 3 + 1), 3), rng.integers(0, 2, size), [91]])
        grammar = periodic.Grammar(text)
        a = rng.integers(1, len(text) - 2, 300)
        b = rng.integers(a + 1, len(text) - 1)
        for step in (1, -1):
            for x, y, n in zip(a, b, grammar.extend(a, b, step)):
                expected = 0
                while text[x + step * expected] == text[y + step * expected]:
                    expected += 1
                assert n == expected


def test_digests_name_the_strongest_run(spark):
    text = " ".join(["a b"] * 12 + ["x"] + list("cdefghijk") * 12 + ["y"] + ["e f"] * 12)
    docs = spark.createDataFrame([(1, text), (2, "a b c"), (3, "w " * 1_000_000)], "doc_id long, text string")
    got = {r.doc_id: r for r in periodic.run_digests(docs).collect()}
    assert tuple(got[1])[1:6] == (3, 0, 24, 2, 12000)
    lines = "0,24,2\n25,108,9\n134,24,2\n"
    assert got[1].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"a b x c d e f g h i j k y e f").hexdigest()
    assert tuple(got[2])[1:6] == (0, None, None, None, None)
    assert tuple(got[3])[1:6] == (1, 0, 1_000_000, 1, 1_000_000_000)
    assert periodic.run_digests(docs.limit(0)).count() == 0
