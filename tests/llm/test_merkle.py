"""Manifests against trees built node by node. All texts are made up for these tests."""

import hashlib

from pyspark.sql import functions as F

from strata.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root of a list of digests, and what stands beside each leaf's ancestors."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, own in enumerate(at):
            start = own // 3 * 3
            beside[leaf].append(("".join(nodes[start:own]), "".join(nodes[own + 1:start + 3])))
            at[leaf] = own // 3
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def test_proofs_equal_a_tree_built_node_by_node(spark):
    groups = {None: 2, "a": 1, "b": 3, "c": 244, "Ä": 243, "d": 1000}
    rows = [(f"{name}{i}", i * 7 % count, name, f"{i}") for name, count in groups.items() for i in range(count)]
    docs = spark.createDataFrame(rows, "leaf string, doc_id long, source string, root_cause string")
    got = merkle.manifest(docs.withColumn("leaf", F.sha2("leaf", 256))).collect()
    assert len(got) == len(rows) and "root_cause" in got[0]
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {n: [digest(r[0]) for r in sorted((r for r in rows if r[2] == n), key=lambda r: (r[1], digest(r[0])))] for n in names}
    trees = {n: tree(leaves[n]) for n in names}
    root, above = tree([trees[n][0] for n in names])
    expected = {(n, leaf): own + over for n, over in zip(names, above) for leaf, own in zip(leaves[n], trees[n][1])}
    for r in got:
        assert r.root == root and r.subroot == trees[r.source][0]
        assert [(s.left, s.right) for s in r.siblings] == expected[r.source, r.leaf]


def test_changed_texts_do_not_verify(spark):
    docs = spark.createDataFrame(
        [(1, "a", "en", 3, "x\ny", "xy"), (2, "a", None, None, None, None), (3, None, "en", 0, "", ""),
         (None, None, "en", 1, "é", "é"), (4, "b", "en", 1, "é", "e"), (4, "b", "en", 1, "é", "é")],
        "doc_id long, source string, lang string, n_chars int, text string, received string")
    got = merkle.verified_documents(docs, "received").collect()
    assert sorted((str(r.doc_id), r.verified) for r in got) == [
        ("1", False), ("2", True), ("3", True), ("4", False), ("4", True), ("None", True)]
    assert next(r.leaf for r in got if r.doc_id == 2) == digest("1:21:a---")
    assert all((r.folded_root == r.root) == r.verified for r in got)
    assert merkle.verified_documents(docs.limit(0), "received").count() == 0


def test_a_lone_row_is_its_own_root(spark):
    docs = spark.createDataFrame([(1, "a", "0" * 64)], "doc_id long, source string, leaf string")
    row = merkle.manifest(docs).first()
    assert row.root == row.subroot == row.leaf and row.siblings == []
