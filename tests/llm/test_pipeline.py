"""The corpus pipeline from documents to sequences; all texts and labels are made up for this test."""

import random

import corpus_pipeline


def sentences(rng, n, end=""):
    return ". ".join(" ".join("".join(rng.choices("aeioustrnlm", k=rng.randint(2, 7))) + end for _ in range(9))
                     for _ in range(n))


def test_good_clean_single_documents_are_packed(spark, tmp_path):
    rng = random.Random(21)
    good = [sentences(rng, 6) for _ in range(150)]
    bad = [sentences(rng, 6, rng.choice(["###", "$$$"])) for _ in range(150)]
    toxic = [f"{sentences(rng, 5)}. {sentences(rng, 1)} zzgrob" for _ in range(150)]
    texts = good + bad + toxic + good[:20] + [None, "", None]
    docs = [(i, text, None, None, len(text or "")) for i, text in enumerate(texts)]
    labels = [(i, int(not 150 <= i < 300), int(300 <= i < 450)) for i in range(450)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in rows if r.doc_id < 470}
    assert len(kept & set(range(150))) >= 147 and len(kept - set(range(150))) <= 3
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    assert sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())
