"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from weekpulse.llm import captures, embeddings, fingerprints, language_id, main_text, mixing, neighbours, pieces, shingle_join, toxicity

ODD = ["", None, " ", "!!!", "one", "ein Wort", "▁ mark ▁", "日本語 テキスト 😀", "tab\tline\nend\r\n", "a" * 3000, "the same words here again " * 400]


def _texts(n: int = 60) -> list[str]:
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    return [" ".join(rng.choice(words) for _ in range(rng.randint(5, 120))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts()
    near = [t.rsplit(" ", 1)[0] + " changed" for t in texts[:10]]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts + texts[:5] * 3 + near + ODD + ODD)]
    # Two columns that share their names with columns that operators add.
    return spark.createDataFrame(rows, "doc_id long, text string, score string, part int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def rows(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.load(pieces.model_path())


def test_subwords_round_trip(docs, empty, rows, model):
    got = pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect()
    assert {r.doc_id: r.decoded for r in got} == rows and got[0].score == "x"
    assert pieces.encode_pieces(empty, model).count() == 0


def test_subwords_have_the_best_score(model):
    texts = ["hello worlds", "unbelievable", "  two  spaces", "naïve über"]
    score = dict(zip([model.spelling[model.spelled[i] : model.spelled[i + 1]].tobytes() for i in model.ids], model.scores))
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        ids, _ = model.encode(data, np.array([0, len(data)]))
        spelled = b" " + text.encode()
        best = [0.0] + [-math.inf] * len(spelled)
        for end in range(1, len(spelled) + 1):
            best[end] = max(best[a] + score.get(spelled[a:end], -math.inf) for a in range(max(0, end - 50), end))
        found = [model.spelling[model.spelled[i] : model.spelled[i + 1]].tobytes() for i in ids]
        assert b"".join(found) == spelled and sum(score[p] for p in found) == pytest.approx(best[-1])


def _shingles(text: str) -> frozenset:
    words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in re.findall(r"(?:[a-zA-Z0-9]|[^\x00-\x7f])+", text)]
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset([text] if text else [])


def _classes(items: dict, linked) -> dict[int, tuple[int, int]]:
    """``id: (class, links)`` by comparing all pairs."""
    links = {a: {b for b in items if a != b and linked(items[a], items[b])} for a in items}
    out = {}
    for a in sorted(items):
        todo = [] if a in out else [a]
        while todo:
            b = todo.pop()
            if b not in out:
                out[b] = (a, len(links[b]))
                todo += links[b]
    return out


@pytest.mark.parametrize("block_bytes", [neighbours.BLOCK_BYTES, 300])
def test_shingle_join_equals_brute_force(docs, empty, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", block_bytes)
    got = {r.doc_id: (r.class_id, r.n_links) for r in shingle_join.near_duplicates(docs).collect()}
    want = _classes({k: _shingles(t) for k, t in rows.items()}, lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b))
    assert got == want
    assert shingle_join.near_duplicates(empty).count() == 0


def test_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 20))
    vectors = [*base.tolist(), *(base[:20] + rng.normal(0, 0.15, (20, 20))).tolist(), *[base[0].tolist()] * 700]
    odd = [None, [], [0.0] * 20, [None] + [1.0] * 19, [float("nan")] * 20, [float("inf")] * 20, [1.0, 2.0], [2.0, 4.0]]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.component_id, r.n_links) for r in embeddings.near_duplicate_vectors(df).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors)}
    n = len(vectors)
    bad = {n + i: (n + i, 0) for i in range(6)}
    assert got == _classes(unit, lambda a, b: a @ b >= 0.9) | bad | {n + 6: (n + 6, 1), n + 7: (n + 6, 1)}
    assert embeddings.near_duplicate_vectors(df.limit(0)).count() == 0


def test_fingerprints(docs, rows):
    coded = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), fingerprints.fingerprint_codes(F.col("text")).alias("codes"))
    order = sorted(rows, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    got = fingerprints.with_next(coded, "doc_id", ["text"]).withColumn("edited", fingerprints.edited_text(F.col("text"), F.col("next_text"))).collect()
    assert len(got) == len(rows)
    for r in got:
        text, after = rows[r.doc_id], rows[following[r.doc_id]]
        assert r.next_text == after and r.edited == text[: len(text) - len(text) // 2] + after[: len(text) // 2]
    same = {}
    assert all(same.setdefault(rows[r.doc_id], r.codes) == r.codes for r in got)
    # A passage keeps its anchors in any context.
    anchors = lambda t: {a.code for a in docs.sparkSession.range(1).select(fingerprints.syncmer_anchors(F.lit(t)).alias("a")).first().a}
    passage = _texts(1)[0]
    assert anchors(passage) <= anchors("some other words " + passage + " and more words")


def test_languages_on_held_out_texts(spark, docs):
    rng = random.Random(3)
    make = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(30))
    rows = [(i, make(("ka", "to", "mi")) if i % 2 else make(("sch", "ung", "ei")), "one" if i % 2 else "two") for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.fit_language_model(df.where("doc_id < 200"))
    found = language_id.identify_languages(df.where("doc_id >= 200"), network)
    assert found.where("lang = lang_pred").count() >= 98
    odd = {r.text: r.lang_pred for r in language_id.identify_languages(docs, network).collect()}
    assert odd[None] == odd[""] == odd["!!!"] == "und" != odd["one"]
    nobody = language_id.fit_language_model(df.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nobody).collect()} == {"und"}


def test_language_stage_goes_by_the_text(spark):
    """Wrong labels are corrected, unreadable texts are dropped, clean ones stay; all texts are invented."""
    rng = random.Random(5)
    make = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(30))
    rows = [(i, make(("ka", "to", "mi")), "one") if i % 2 else (i, make(("sch", "ung", "ei")), "two") for i in range(400)]
    rows[0], rows[1] = (0, rows[0][1], "one"), (1, rows[1][1], None)
    junk = [(400 + i, "".join(rng.choice("qwxzjkv0123456789#$%&") for _ in range(300)), None) for i in range(10)]
    junk += [(410 + i, "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(200)), None) for i in range(10)]
    df = spark.createDataFrame(rows + junk, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.drop_unknown_languages(spark, df, "").collect()}
    assert got == {i: "one" if i % 2 else "two" for i in range(400)}


def test_toxicity_on_held_out_texts(spark, docs):
    rng = random.Random(4)
    texts = _texts(600)
    rows = [(i, t + (" " + rng.choice(["vilely", "vilest", "grubworm"]) if i % 5 == 0 else ""), int(i % 5 == 0)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.fit_toxicity_model(df, df.where("doc_id < 400").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(df.where("doc_id >= 400"), machine)
    assert found.where("(score >= 0.5) = (toxic = 1)").count() >= 195
    scores = [r.score for r in toxicity.score_toxicity(docs, machine).collect()]
    assert all(0 <= s <= 1 for s in scores)
    unknown = toxicity.fit_toxicity_model(df, df.limit(0).select("doc_id", "toxic"))
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, unknown).collect())


def test_machine_learns_pairs():
    """Two terms that are toxic only together: no sum of single weights can tell."""
    rng = np.random.default_rng(0)
    terms = rng.integers(0, 2, (2000, 2))
    rows, slots = np.nonzero(terms)
    labels = (terms[:, 0] == terms[:, 1]).astype(int)
    machine = toxicity.FactorizationMachine(np.arange(2), 2)
    machine.fit(rows, slots, labels)
    assert ((machine.margins(rows, slots, 2000) > 0) == labels).mean() > 0.99


def test_terms_that_are_toxic_only_together(spark):
    """Two made-up words, each in half of both classes; texts with both or neither are toxic."""
    rng = random.Random(6)
    rows = []
    for i, text in enumerate(_texts(1200)):
        words = text.split() + ([["wuzzle"], ["snorp"]][i // 2 % 2] if i % 2 else ["wuzzle", "snorp"] if i % 4 else [])
        rows.append((i, " ".join(rng.sample(words, len(words))), int(i % 2 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.fit_toxicity_model(df, df.where("doc_id < 900").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(df.where("doc_id >= 900"), machine)
    assert found.where("(score >= 0.5) = (toxic = 1)").count() >= 285


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(captures, "BLOCK_LINES", 3)
    long = "<p>" + "text " * 100
    pages = [(i, f"https://u@www.Host{i % 3}.example:80/p?q={i}", p) for i, p in enumerate([long, "", None, "short", "short", long, "é" * 60, long])]
    pages += [(8, None, "x"), (9, "no scheme\n", long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    parts = captures.write_index(captures.write_archives(df, str(tmp_path)), str(tmp_path))
    got = {r.page_id: r for r in captures.fetch_captures(df, parts, str(tmp_path)).collect()}
    for i, _, html in pages:
        payload, first = (html or "").encode(), 0 if html == long and i else None
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].refers_to) == (len(payload), hashlib.sha256(payload).hexdigest(), first)
        assert got[i].record_type == ("response" if first is None else "revisit") and (first is not None or bytes(got[i].payload) == payload)
    dealt = captures.fetch_captures(df, parts, str(tmp_path), tasks=4).select("page_id", F.spark_partition_id().alias("task")).collect()
    assert len(dealt) == len(pages) and len({r.task for r in dealt}) == 4
    assert captures.fetch_captures(df.withColumn("page_id", F.lit(77).cast("long")), parts, str(tmp_path)).count() == 0
    assert captures.fetch_captures(df, captures.write_index(captures.write_archives(df.limit(0), str(tmp_path / "e")), str(tmp_path / "e")), str(tmp_path / "e")).count() == 0


def test_main_text(spark):
    box = '<div class="box">Read our other stories</div>'
    page = lambda i: (i, "http://a.example/", f"<nav>Menu {i}</nav>{box}<article><h1>T{i}</h1><p>Story&nbsp;&amp; <b>w</b>ord {i} goes on</p><p>quoted</p></article><footer>f")
    odd = [(90, None, None), (91, "http://b.example", ""), (92, "http://b.example", f"{box}<p>unclosed <i>text<p>next"), (93, "x", "plain < text")]
    df = spark.createDataFrame([page(i) for i in range(12)] + odd, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(df).collect()}
    assert all(got[i] == f"T{i} Story & word {i} goes on quoted" for i in range(12))
    assert (got[90], got[91], got[92], got[93]) == ("", "", "Read our other stories unclosed text next", "plain < text")


def test_boxes_of_a_large_site_are_template(spark):
    """An unmarked box on 3 pages is removed, whether the site has 20 pages or 200."""
    box = "<div><span>Read our other stories</span></div>"
    page = lambda host, i: (f"http://{host}.example/{i}", f"<div>Story {host} {i}</div>{box if i < 3 else ''}")
    df = spark.createDataFrame([page("small", i) for i in range(20)] + [page("large", i) for i in range(200)], "url string, html string")
    got = {r.url: r.text for r in main_text.extract_main_text(df).collect()}
    assert got == {f"http://{host}.example/{i}": f"Story {host} {i}" for host, n in (("small", 20), ("large", 200)) for i in range(n)}


def test_tags_end_behind_their_quoted_values():
    text = lambda page: main_text.extract(page, frozenset())
    for size in (10, 4000, 5000, 100_000):
        assert text(f"<p>one</p><div data-x=\"{'<b>x</b>' * size}\" data-y='{'>' * size}'>two</div>three") == "one two three"
    assert text('<p title="never closed>one</p><p>two') == "one two"
    assert text('<a href="x>one</a> and "two" words') == 'one and "two" words'
    assert text("1 <b 2 <c") == "1 <b 2 <c"
    # Each tag leads to the same open quote; reading on from every one of them would take minutes.
    assert text('<i">"' * 50_000 + '"').count('"') == 50_001


def test_tokens_are_runs_of_other_than_white_space(spark, rows):
    texts = [*rows.values(), None, "   ", "a  b", "a\tb", " a\r\n\n b ", "\U0001f600\U0001f600 x", "word " * 300_000]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, n in df.select("text", mixing.token_count(F.col("text"))).collect():
        assert n == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_budgets_and_mix(spark, docs, empty):
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    # x cannot spend its 250 and leaves the rest to its sibling y, not to b.
    assert mixing.leaf_budgets(tokens, 1000, lambda path, n: 1, max_epochs=2) == {("a", "x"): 20, ("a", "y"): 480, ("b", "z"): 500}
    levels = {"part": F.col("part"), "parity": F.col("doc_id") % 2}
    total = docs.select(F.sum(mixing.token_count(F.col("text")))).first()[0]
    mixed = mixing.mix(docs, levels, lambda path, n: 3 if path[-1] == "1" else 1)
    spent = {r[0]: r[1] for r in mixed.groupBy(F.col("doc_id") % 2).agg(F.sum(mixing.token_count(F.col("text")) * F.col("copies"))).collect()}
    longest = 2001
    assert total * 0.75 - longest <= spent[1] <= total * 0.75 and total * 0.25 - longest <= spent[0] <= total * 0.25
    assert mixing.mix(empty, levels, lambda path, n: 1).count() == 0
