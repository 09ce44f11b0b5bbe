"""Toxicity on held-out documents, page texts and embedding links. All texts and pages are made up."""

from __future__ import annotations

import time

import random

import numpy as np

from tessera.llm import vector_graph
from tessera.llm.page_text import main_text, minimum_cut, page_texts
from tessera.llm.toxicity import Network, drop_toxic, toxicity_scores, train, word_inputs
from tessera.llm.vector_graph import audit_recall, near_duplicate_vectors


def test_gradients_equal_differences():
    import pyarrow as pa

    inputs, first = word_inputs(pa.array(["one two three two", "five six"]))
    net, toxic = Network(), np.array([1, 0])
    start, size = first[:-1], np.diff(first)

    def loss():
        p = 1 / (1 + np.exp(-net.logits(inputs, start, size).astype(float)))
        return -np.mean(toxic * np.log(p) + (1 - toxic) * np.log(1 - p))

    found = net.gradients(inputs, start, size, toxic)
    for name in ("forth_in", "back_state", "forth_bias", "attention", "out"):
        place = np.unravel_index(np.abs(found[name]).argmax(), found[name].shape)
        values = []
        for step in (0.01, -0.01):
            net.parameters[name][place] += step
            values.append(loss())
            net.parameters[name][place] -= step
        assert abs((values[0] - values[1]) / 0.02 - found[name][place]) < 0.02 * abs(found[name][place]) + 1e-4


def test_toxic_documents_are_recognised_by_words_and_stems(spark):
    rng = random.Random(9)
    words = ["ba" + rng.choice("klmn") + rng.choice("aeiou") + rng.choice("rst") for _ in range(300)]
    docs, labels = [], []
    for i in range(900):
        text = [rng.choice(words) for _ in range(rng.randrange(1, 300))]
        if toxic := i % 5 == 0:
            text[rng.randrange(len(text))] = "grubz" + rng.choice(words)  # the stem marks it, each form is rare
        docs.append((i, " ".join(text), 0.5))
        labels.append((i, int(toxic)))
    frame = spark.createDataFrame(docs, "doc_id long, text string, toxicity double")
    known = spark.createDataFrame([*labels[:700], (None, 1), (5, None), (1, 0)], "doc_id long, toxic int")
    network = train(frame, known)
    scores = {r.doc_id: r.toxicity for r in toxicity_scores(frame, network).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(t) for i, t in labels[700:]]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "grubzbakar")], "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_toxic(odd, network).collect()) == [1, 2]
    without = train(frame, known.limit(0))
    assert {r.toxicity < 0.5 for r in toxicity_scores(odd, without).collect()} == {True}


def test_main_text_of_pages(spark):
    page = """<html><head><title>No</title><style>p{}</style></head><body class="has-sidebar"><nav><ul><li><a href=x>Menu</a></ul></nav>
      <div class="cookie-notice">We use cookies.</div><article><header><h1>A &amp; B</h1></header><p>First <b>bo</b>ld&nbsp;line.<br>Next<p>Yes.
      <script>var t = "</article>";</script><div class="ad">Buy now!</div><ul><li>one<li>two</ul></article>
      <div id="comments"><p>I liked this very much. It was a long and good read, thank you for it!</p></div><footer>&copy; x</footer>"""
    assert main_text(page) == "A & B First bold line. Next Yes. one two"
    plain = "<div><p>" + "A long sentence about something. " * 9 + "</p><p>Short.</p><p>" + "More of it, and more. " * 9 + "</p></div>"
    assert "Short." in main_text(plain)
    rows = [(1, "u", None, 1), (2, None, "", 1), (3, "u", "<<>&lt; < b <a href='", 1), (3, "u", "<p" * 50000, 1), (4, "u", "<b>" * 50000 + page, None)]
    got = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert [r.text for r in got][:2] == ["", ""] and len(got) == 5


def test_names_around_the_main_text_do_not_count():
    text = "A long sentence about something. " * 9
    aside = '<div class="sidebar"><p>Read this too. It is good.</p></div>'
    related = '<div class="related"><article><p>Another story. Read it.</p></article></div>'
    article = f"<h1>Title</h1><p>{text}</p><p>Short.</p>"
    whole = f"Title {text}Short."
    assert main_text(f'<div class="layout has-sidebar"><article>{article}</article>{aside}</div>{related}') == whole
    assert main_text(f'<main class="content no-sidebar">{article}{aside}</main>') == whole
    assert main_text(f'<article class="post comments-open">{article}</article>{related}') == whole
    assert text.strip() in main_text(f'<div class="has-sidebar"><div><p>{text}</p></div>{aside}</div>')
    assert main_text(f'<main><div class="has-sidebar"><article>{article}</article>{aside}</div>{related}</main>') == whole
    assert main_text(f'<article><p>{text}</p><div class="ad">{text}</div></article>') == text.strip()
    assert main_text('<div class="ad">' * 50000 + "x") == ""


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randrange(1, 8)
        odds = [rng.uniform(-3, 3) for _ in range(n)]
        edges = {(i, j): rng.uniform(0, 2) for i in range(n) for j in range(i) if rng.random() < 0.5}
        price = lambda kept: sum(abs(x) for x, k in zip(odds, kept) if (x > 0) != k) + sum(c for (i, j), c in edges.items() if kept[i] != kept[j])
        best = min(price([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert abs(price(minimum_cut(odds, edges)) - best) < 1e-6


def test_embedding_links_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 16))
    vectors = np.concatenate([base, base[:60] + 0.05 * rng.normal(size=(60, 16)), base[:1] + 0.04 * rng.normal(size=(200, 16)), base[:30], 1e-30 * base[:3]])
    rows = [(i + 1, v.tolist()) for i, v in enumerate(vectors)]
    sound = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    bad = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] + [1.0] * 15), (905, [1.0] * 3), (906, [float("inf")] * 16)]
    every = sound.unionByName(spark.createDataFrame(bad, sound.schema))
    got = near_duplicate_vectors(every).checkpoint()
    unit = vectors / np.abs(vectors).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = {r.vec_id: r for r in got.collect()}
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in bad)
    assert all(found[i + 1].n_links <= n for i, n in enumerate(links))
    assert audit_recall(sound, got) >= 0.9 and sum(found[i + 1].n_links for i in range(len(links))) >= 0.95 * links.sum()
    assert near_duplicate_vectors(every.where("vec_id >= 900")).count() == 7
    assert near_duplicate_vectors(every.limit(0)).count() == 0


def test_embedding_links_over_hundreds_of_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "PER_CENTRE", 10)
    rng = np.random.default_rng(5)
    base = vector_graph.unit(rng.normal(size=(1500, 64)))
    aside = rng.normal(size=base.shape)
    aside = vector_graph.unit(aside - (aside * base).sum(1, keepdims=True) * base)
    vectors = np.concatenate([base, 0.951 * base + (1 - 0.951**2) ** 0.5 * aside])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(rows).toPandas().set_index("vec_id").sort_index()
    exact = (vectors @ vectors.T >= 0.95).sum(1) - 1
    assert (found.n_links <= exact).all() and found.n_links.sum() >= 0.999 * exact.sum()
    assert (found.component_id == found.index % 1500).mean() >= 0.999


def test_embeddings_of_every_length_are_linked(spark):
    vectors = [[1.0, 0.0], [0.0, 1.0], [1.0, 1.0], [1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [1.0, 0.0, 0.0], [2.0], [2.0]]
    got = near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    assert [(r.n_links, r.component_id) for r in got.orderBy("vec_id").collect()] == [(0, 0), (0, 1), (0, 2), (2, 3), (2, 3), (2, 3), (1, 6), (1, 6)]


def test_all_links_of_a_vector_are_followed():
    assert vector_graph._adjacency(np.arange(200), [list(range(1, 200))] + [[0]] * 199)[0].tolist() == list(range(1, 200))


MIXED = "<article><p>A real paragraph, with a sentence.</p><p><a href=x>All linked</a></p><p>Another. Good.</p><div class=ad>Buy now!</div></article>"
PAGES = {
    "<p>Hello there. A sentence.</p>": "Hello there. A sentence.",
    "<form><article><p>Short text.</p></article></form>": "Short text.",
    "<article><h2 id='search'>Search trees</h2><section id='related-work'><p>Others did this.</p></section></article>": "Search trees Others did this.",
    "<nav><a href=x>Home</a></nav><p>Hi.</p><footer>All rights reserved.</footer>": "Hi.",
    "<form action=s><input name=q> Search this site</form><article><p>Body text.</p></article>": "Body text.",
    # On its own the linked paragraph counts as a menu; the cut keeps it with the text around it.
    MIXED: "A real paragraph, with a sentence. All linked Another. Good.",
}


def test_short_wrapped_and_mixed_pages():
    assert {page: main_text(page) for page in PAGES} == PAGES


def test_very_long_pages_take_seconds():
    start = time.process_time()
    text = main_text("<article>" + "<p>text <a href=x>link text is long</a></p><p>ok</p>" * 50_000 + "</article>")
    assert len(text) > 1_000_000
    assert time.process_time() - start < 30
