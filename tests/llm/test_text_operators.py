"""The text operators against brute force, exact round trips and held-out accuracy.

All texts, labels, pages and vectors are made up for these tests.
"""

import hashlib
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import (bpe, components, html_text, language, nearest, packing, quality_classifier,
                        quality_rules, simhash, texts, toxicity, url_filter)

DOCS = "doc_id long, text string, lang string, source string, score double"
ODD = [None, "", "  \n\t ", "one", "Δοκιμή — ñandú 東京", "a " * 5000, "same text here", "same text here"]


def documents(spark, rows):
    """Documents with a column named like one that the operators return."""
    return spark.createDataFrame([(i, t, None, None, 0.5) for i, t in enumerate(rows)], DOCS)


def words(rng, n, letters="aeioustrnlm"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_words_match_python_split():
    values = [None, "a b", "", " x\ty\n", "ende", "é ß", "a"]
    found = texts.Words(pa.array(values))
    got = [[bytes(found.data[found.starts[i]:found.ends[i]]).decode() for i in range(a, b)]
           for a, b in zip(found.offsets[:-1], found.offsets[1:])]
    assert got == [(v or "").split() for v in values]
    hashes = found.hashes()
    assert hashes[0] == hashes[-1] and len(set(hashes.tolist())) == len(hashes) - 1


def test_bpe_equals_the_library(spark):
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    values = ODD + ["It's 12,5% <|endoftext|> don't", "Å ẖ H̱  x\u0085y", "İstanbul ΣΑΣ"]
    got = {r.doc_id: r for r in bpe.round_trip_digests(documents(spark, values), bpe.default_tokenizer()).collect()}
    assert len(got) == len(values)
    for i, value in enumerate(values):
        ids = tokenizer.encode(value or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_bpe_joins_words_across_many_runs(spark):
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    rng = random.Random(9)
    values = ODD + [words(rng, rng.randint(1, 30), "aei") for _ in range(60)]
    docs = documents(spark, values).unionByName(documents(spark, values[:20])).coalesce(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        got = bpe.encode_texts(docs, bpe.default_tokenizer()).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert Counter(r.doc_id for r in got) == Counter([*range(len(values)), *range(20)])
    for r in got:
        assert r.ids == tokenizer.encode(values[r.doc_id] or "", add_special_tokens=False).ids
    assert bpe.encode_texts(docs.limit(0), bpe.default_tokenizer()).count() == 0


def test_best_fit_takes_the_tightest_window():
    rng = np.random.default_rng(3)
    sizes = np.sort(rng.integers(1, 65, 400))[::-1]
    windows, offsets = packing.best_fit(sizes, 64)
    left: list[int] = []
    for size, window, offset in zip(sizes, windows, offsets):
        fitting = [c for c in left if c >= size]
        room = min(fitting) if fitting else 64
        assert 64 - offset == room
        if not fitting:
            left.append(64)
        assert left[window] == room
        left[window] -= size


def test_packing_covers_every_token_once(spark):
    rng = random.Random(5)
    values = ODD + [words(rng, rng.randint(1, 3000)) for _ in range(40)]
    packed = packing.pack(packing.cut_documents(documents(spark, values), bpe.default_tokenizer())).collect()
    by_doc, by_sequence = {}, {}
    for r in packed:
        by_doc.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(by_doc) == list(range(len(values)))
    for runs, total in [(sorted(v), v[0][2]) for v in by_doc.values()] + [
            (sorted(v), None) for v in by_sequence.values()]:
        at = 0
        for run in runs:
            assert run[0] == at
            at += run[1]
        assert at == total if total else at <= packing.LENGTH


def test_fingerprint_is_the_bit_majority():
    text = "The cat sat\non the  MAT the cat sat on É"
    own = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(own[i:i + 3]), seed=42) for i in range(len(own) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("a b") == xxhash.xxh64_intdigest(b"a b", seed=42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("most_bits", [2, 3, 5])
def test_links_equal_all_pairs(spark, most_bits):
    rng = random.Random(most_bits)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        near = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(0, most_bits + 1)):
            near ^= 1 << bit
        prints.append(near)
    signed = np.unique(np.array(prints, np.uint64).view(np.int64))
    rows = (spark.createDataFrame([(int(p),) for p in signed], "fingerprint long")
            .select(F.explode(simhash._index_keys(most_bits)).alias("key"), "fingerprint")
            .orderBy("key").coalesce(1))
    edges = rows.mapInArrow(lambda b: simhash._links(b, most_bits), "a long, b long").toPandas()
    unsigned = signed.view(np.uint64)
    close = np.bitwise_count(unsigned[:, None] ^ unsigned[None]) <= most_bits
    want = components.forest(len(signed), *np.nonzero(close))
    got = components.forest(len(signed), np.searchsorted(signed, edges.a), np.searchsorted(signed, edges.b))
    assert (want == got).all()


@pytest.mark.parametrize("most_bits", [2, 3, 5])
def test_links_under_one_large_key_equal_all_pairs(most_bits):
    rng = np.random.default_rng(most_bits)
    near = rng.integers(0, 1 << 32, 2000)
    for _ in range(most_bits + 1):
        near = np.append(near, near[:800] ^ (1 << rng.integers(0, 32, 800)))
    prints = np.unique(near + (5 << 32))
    assert len(prints) > simhash.MANY
    batch = pa.RecordBatch.from_arrays([pa.array(np.zeros(len(prints), np.int64)), pa.array(prints)], ["key", "f"])
    edges = pa.Table.from_batches(simhash._links([batch], most_bits)).to_pandas()
    close = [np.flatnonzero(np.bitwise_count(prints ^ p) <= most_bits) for p in prints]
    want = components.forest(len(prints), np.repeat(np.arange(len(prints)), [len(c) for c in close]), np.concatenate(close))
    got = components.forest(len(prints), np.searchsorted(prints, edges.a), np.searchsorted(prints, edges.b))
    assert (want == got).all()


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in
           components.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_near_duplicates_of_odd_rows(spark):
    docs = documents(spark, ODD).union(documents(spark, ODD[:2]))
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(ODD) + 2
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6]


def test_unlike_texts_without_own_ids_stay(spark):
    rng = random.Random(13)
    values = [words(rng, 50) for _ in range(7)]
    ids = [None, None, None, 4, 4, 5, 6, None, 4, 3]
    rows = list(zip(ids, values + [values[0], values[3], values[5]]))
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [*zip(ids[:5], values), (3, values[5]), (6, values[6])]
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(want)


def test_quality_classifier_on_held_out_texts():
    rng = random.Random(1)
    good = [words(rng, 60) for _ in range(200)]
    bad = [" ".join(w + rng.choice(["###", "$$$"]) for w in words(rng, 60).split()) for _ in range(200)]
    labels = np.array([1, 0] * 150)
    mixed = [t for pair in zip(good, bad) for t in pair]
    model = quality_classifier.fit(pa.array(mixed[:300]), labels)
    assert ((model.score(pa.array(mixed[300:])) >= 0.7) == np.array([True, False] * 50)).mean() > 0.97
    scores = model.score(pa.array(ODD))
    assert ((scores >= 0) & (scores <= 1)).all() and scores[0] == scores[1] == scores[2]


def test_toxic_sentence_is_found(spark):
    rng = random.Random(2)
    clean = [". ".join(words(rng, 12) for _ in range(5)) for _ in range(200)]
    toxic = [t + f". {words(rng, 3)} {rng.choice(['zzgrob', 'qquatsch'])} {words(rng, 3)}. " + words(rng, 9)
             for t in clean]
    model = toxicity.fit(pa.array(clean[:150] + toxic[:150]), np.array([0] * 150 + [1] * 150))
    rows = toxicity.score_toxicity(documents(spark, toxic[150:] + clean[150:] + ODD), model).orderBy("doc_id").collect()
    assert np.mean([r.predicted for r in rows[:50]]) > 0.97
    assert sum(r.predicted for r in rows[50:]) == 0
    assert all("zzgrob" in r.worst_sentence or "qquatsch" in r.worst_sentence for r in rows[:50] if r.predicted)


def test_long_clean_text_is_not_toxic(spark):
    rng = random.Random(12)
    clean = [". ".join(words(rng, 8) for _ in range(4)) for _ in range(60)]
    toxic = [f"{t}. {words(rng, 2)} zzgrob" for t in clean]
    model = toxicity.fit(pa.array(clean + toxic), np.array([0] * 60 + [1] * 60))
    long = ". ".join(words(rng, 3, "bcdf") for _ in range(50_000))
    docs = documents(spark, [long, long + ". zzgrob"])
    assert [r.predicted for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()] == [0, 1]
    assert [r.doc_id for r in toxicity.keep_clean(docs, model).collect()] == [0]


def test_languages_and_spans(spark):
    rng = random.Random(4)
    a, b = "aeioustr", "ukzwypjx"
    samples = [words(rng, 80, s) for _ in range(60) for s in (a, b)] + ["Это русский текст " * 5] * 20
    model = language.fit(pa.array(samples), ["aa", "bb"] * 60 + ["ru"] * 20)
    mixed = words(rng, 50, a) + " " + words(rng, 30, b)
    found, shares, spans = model.label(pa.array([words(rng, 40, a), words(rng, 40, b), mixed, "Привет", None, "12 !?"]))
    assert found == ["aa", "bb", "aa", "ru", "und", "und"]
    assert [s["lang"] for s in spans[2]] == ["aa", "bb"] and abs(spans[2][1]["first_word"] - 50) <= 2
    assert shares[4] == 0 and language.label_languages(documents(spark, ODD), model).count() == len(ODD)


def test_language_with_most_letters_wins_whatever_its_bytes(spark):
    english, russian = "the words of this text are plain english ", "это слова русского текста для примера "
    model = language.fit(pa.array([english * 5, russian * 5] * 10), ["en", "ru"] * 10)
    for a, b in ((5, 3), (3, 5)):
        text = english * a + russian * b
        letters = [sum(c.isalpha() for c in part) for part in (english * a, russian * b)]
        docs = documents(spark, [text])
        r = language.label_languages(docs, model).first()
        assert r.lang_pred == ("en" if letters[0] > letters[1] else "ru")
        assert r.score == pytest.approx(max(letters) / sum(letters))
    assert language.label_languages(documents(spark, ["a"]).limit(0), model).count() == 0
    nothing = language.train(documents(spark, ["no language is known"]))
    assert language.label_languages(documents(spark, ["word"]), nothing).first().lang_pred == "und"


def test_best_path_equals_all_paths():
    rng = np.random.default_rng(8)
    for _ in range(30):
        scores = rng.normal(size=(7, 3))
        paths = np.stack(np.meshgrid(*[range(3)] * 7), -1).reshape(-1, 7)
        value = scores[np.arange(7), paths].sum(1) - 1.5 * (np.diff(paths, axis=1) != 0).sum(1)
        path = language.best_path(scores, 1.5)
        got = scores[np.arange(7), path].sum() - 1.5 * (np.diff(path) != 0).sum()
        assert got == pytest.approx(value.max())


def test_rule_counts_equal_a_plain_version():
    rng = random.Random(6)
    values = ODD + ["\n".join(rng.choice(["a b c d e f g h i", "x# 1", " ", "uno dos tres"]) for _ in range(30))]
    got = quality_rules.count_texts(pa.array(values))
    for i, text in enumerate(values):
        own = (text or "").split()
        seen = Counter(tuple(own[j:j + 8]) for j in range(len(own) - 7))
        again = {j + k for j in range(len(own) - 7) if seen[tuple(own[j:j + 8])] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        want = (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""),
                len(lines) - len(set(lines)), len(again))
        assert tuple(int(got[c][i]) for c in quality_rules.COUNTS) == want


def test_rules_reject_outliers_only(spark):
    rng = random.Random(9)
    values = [words(rng, rng.randint(30, 200)) for _ in range(400)]
    values += [" ".join(w + "$$$" for w in words(rng, 60).split()) for _ in range(20)] + ODD
    rows = quality_rules.judge(documents(spark, values)).orderBy("doc_id").collect()
    assert len(rows) == len(values) and all(r.kept for r in rows[:400])
    assert not any(r.kept for r in rows[400:])


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(10)
    x = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    x[5:40] = x[3]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(9000, None, "x"), (9020, [0.0] * 16, "x"), (9040, [float("nan")] * 16, "x"), (9060, [None] * 16, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got = nearest.nearest(vectors, F.col("vec_id") % 100 == 0).toPandas()
    assert got.groupby("query_id").size().tolist() == [20] * 30
    hits = 0
    for q, own in got.sort_values(["query_id", "rank"]).groupby("query_id"):
        score = (x * x[q]).sum(axis=1)
        assert np.allclose(own.score, score[own.vec_id])
        score[q] = -np.inf
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(3000), -score))[:20]))
    assert hits >= 0.9 * 600
    assert nearest.nearest(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("lengths", ["one long", "mixed"])
def test_neighbours_of_unlike_lengths(spark, lengths):
    rng = np.random.default_rng(14)
    x = rng.normal(size=(40_000, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    if lengths == "one long":
        x[7] *= 5
    else:
        x *= rng.lognormal(0, 0.3, (len(x), 1))
    vectors = spark.createDataFrame([*enumerate(x.tolist())], "vec_id long, embedding array<double>")
    got = nearest.nearest(vectors, F.col("vec_id") % 1000 == 0).toPandas()
    hits = 0
    for q, own in got.groupby("query_id"):
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(set(own.vec_id) & set(np.argsort(-score)[:20]))
    assert hits >= 0.97 * 40 * 20


def test_url_rules_and_trees(spark):
    urls = {None: ("", "", None, None), "no host": ("", "", None, None),
            "http://A.Example.ORG/es/x?y#z": ("a.example.org", "/es/x", "example.org/es/", "block"),
            "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
            "http://b.org/de/": ("b.org", "/de/", "org/", "allow"), "http://b.org": ("b.org", "", None, None),
            "http://x.com/de/1": ("x.com", "/de/1", "com/de/", "block"),
            "http://xcom/de/1": ("xcom", "/de/1", None, None)}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.judge(pages).collect():
        want = list(urls.values())[r.page_id]
        assert (r.host, r.path, r.rule) == want[:3] and r.verdict in ("allow", "block")
        assert want[3] in (None, r.verdict)


def test_main_text():
    body = "A long first sentence, with a pause. And another one, with more to say."
    page = f"""<!DOCTYPE html><html><head><title>T</title><script>var a="<p>no</p>";</script></head><body>
      <header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a><li>News</ul></nav>
      <div class="content"><h1>Title &amp; more</h1><p>{body}<br>Caf&eacute;&nbsp;<b>bold</b>.<p>{body}
      <div class="ad">Buy, buy, buy. Now!</div></div><aside>{body}</aside>
      <div id="comments"><p>{body}</p></div><footer>&copy; 2020</footer></body></html>"""
    assert html_text.main_text(page) == f"Title & more\n{body} Café bold.\n{body}"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") == ""
    assert html_text.main_text("<div>" * 3000 + "deep text here.") == "deep text here."


def test_main_text_keeps_all_parts_of_an_article():
    line = "A sentence of the long part, with a pause. And another one, with more to say."
    parts = ["<h1>Title</h1>", "<p>A short intro.</p>", f"<section>{f'<p>{line}</p>' * 12}</section>",
             "<ul><li>One<li>Two</ul>", "<p>The end.</p>"]
    want = "\n".join(["Title", "A short intro.", *[line] * 12, "One", "Two", "The end."])
    assert html_text.main_text(f"<body><article>{''.join(parts)}</article></body>") == want


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "post with-comments", "widget"])
def test_main_text_inside_an_element_named_like_an_aside(name):
    line = "A sentence of the article, with a pause. And another one, with more to say."
    page = f"""<body><div class="menu"><a>Home</a></div><div class="{name}"><h1>Title</h1>{f'<p>{line}</p>' * 5}
      <div class="sidebar"><p>{line}</p></div><div class="comments">{f'<p>{line}</p>' * 20}</div></div></body>"""
    assert html_text.main_text(page) == "\n".join(["Title", *[line] * 5])


COMMENTS = "<div class='comments'>" + "<p>I read this twice, and I disagree. It is far too short, friends.</p>" * 4 + "</div>"


@pytest.mark.parametrize("page", [
    "<body><article><p>A short article.</p></article>{}</body>", "<body><article><p>A short article.</p>{}</article></body>",
    "<body>{}<div class='post has-comments'><p>A short article.</p></div></body>", "<body><p>A short article.</p>{}",
    "<main>A short article.</main><div id='widget-1'>{}</div>"])
def test_comments_never_replace_a_short_article(page):
    assert html_text.main_text(page.format(COMMENTS)) == "A short article."


def test_text_in_an_article_element_comes_first():
    line = "<p>A long text beside the article, with a pause. And more of it, as you see.</p>"
    for name in ("sidebar", "related-posts", "has-sidebar"):
        assert html_text.main_text(f"<div class='{name}'>{line * 9}</div><article>Short one.</article>") == "Short one."


def test_pages_with_many_unclosed_tags_take_linear_time():
    start = time.process_time()
    for tag in ("<div>", "<div class='widget'>", "<b id=ad>", "<article>"):
        html_text.main_text(f"{tag}some text, and more. " * 40_000)
    assert time.process_time() - start < 30


def test_a_small_group_can_lose_an_outlier(spark):
    rng = random.Random(12)
    rows = [(i, words(rng, rng.randint(40, 120)), "en", "a") for i in range(300)]
    rows += [(1000 + i, words(rng, rng.randint(40, 120)), "xx", "b") for i in range(50)]
    rows.append((2000, " ".join(w + "$$$" for w in words(rng, 60).split()), "xx", "b"))
    for table in (rows, rows[300:]):
        docs = spark.createDataFrame(table, "doc_id long, text string, lang string, source string")
        assert [r.doc_id for r in quality_rules.judge(docs).collect() if not r.kept] == [2000]
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_noisy_or_of_sentences_equals_its_formula():
    rng = np.random.default_rng(3)
    model = toxicity.ToxicityModel(rng.exponential(2, toxicity.BUCKETS).astype(np.float32), toxicity.PLAIN)
    texts_ = ["one two. three four! five", "", "six\nseven eight", None]
    sentences = toxicity.Sentences(pa.array(texts_))
    odds = model.sentence_logits(sentences)
    want = np.ones(4)
    for text, x in zip(sentences.text, odds):
        want[text] *= (1 + np.exp(toxicity.PLAIN)) / (1 + np.exp(x))
    assert np.allclose(model.score(pa.array(texts_)), 1 - want)
