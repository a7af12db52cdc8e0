"""Learned operators on held-out cases, their odd inputs, and the pipeline end to end."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seismolake.llm.block_labeller import extract_main_text, train_labeller
from seismolake.llm.cotraining import score_quality, train_quality
from seismolake.llm.html_blocks import leaf_blocks
from seismolake.llm.toxicity import labelled_texts, marginals, tag_toxicity, train
from seismolake.sources.tables import read_table


@pytest.fixture(scope="module")
def labeller():
    return train_labeller()


def test_main_text_without_page_furniture(spark, labeller):
    story = "The committee met on Tuesday to discuss the harbour &amp; its future, and nobody left early."
    pages = [
        f"<nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>Harbour\n news</h1><p>{story}<p>{story}"
        "</article><aside><p>Most read</p></aside><footer>&copy; Paper</footer><script>var t='</p>'</script>",
        f"<div class='cookie-banner'>We use cookies.</div><div id='content'><div class='post'><p>{story}</p></div>"
        f"<div class='comments'><p>{story}</p></div></div><div class='footer'>Imprint</div>",
        "", None, "<script>only()"]
    frame = spark.createDataFrame([(i, p, "old") for i, p in enumerate(pages)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extract_main_text(frame, labeller).collect()}
    plain = story.replace("&amp;", "&")
    assert found == {0: f"Harbour news\n{plain}\n{plain}", 1: plain, 2: "", 3: "", 4: ""}


def test_blocks_tolerate_unclosed_and_stray_tags():
    blocks = leaf_blocks("a</div><p>b <b>c<br>d<p>e &lt;x&gt;<ul><li>f<li>g</ul> 1 < 2 <!-- no --><img alt='>'>h")
    assert [b.text for b in blocks] == ["a", "b c d", "e <x>", "f", "g", "1 < 2 h"]


def test_stray_quotes_lose_no_text():
    page = "<p title=it's>One</p><p>Two</p><p>Three isn't</p><p>Four</p><p class=a\">Five</p><p title='a > b'>Six</p>"
    assert [b.text for b in leaf_blocks(page)] == ["One", "Two", "Three isn't", "Four", "Five", "Six"]
    started = time.process_time()
    assert len(leaf_blocks("<svg><p>text" * 8000)) == 8000
    assert time.process_time() - started < 3


def test_icons_and_formulas_leave_the_text():
    page = "<p>a<svg class='i'/> b<p>c <math><mi>x</mi></math><svg><text>no</text></svg><p>d<canvas>e<p>f<script>no<p>no"
    assert [b.text for b in leaf_blocks(page)] == ["a b", "c x", "de", "f"]


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    emission, moves = rng.standard_normal(9), rng.standard_normal((2, 2))
    chain = np.array([0, 0, 0, 0, 1, 2, 2, 2, 2])
    p, pairs = marginals(emission, chain, moves)
    total, expected, transitions = 0.0, np.zeros(9), np.zeros((2, 2))
    for code in range(512):
        y = np.array([code >> k & 1 for k in range(9)])
        inside = np.flatnonzero(chain[1:] == chain[:-1])
        weight = np.exp(emission @ y + moves[y[inside], y[inside + 1]].sum())
        total += weight
        expected += weight * y
        np.add.at(transitions, (y[inside], y[inside + 1]), weight)
    assert np.allclose(p, expected / total) and np.allclose(pairs, transitions / total)


def test_toxicity_finds_held_out_documents_and_offsets(spark):
    """Invented texts: harmless insults stand for toxic words."""
    draw = random.Random(3)
    insults = ["nitwit", "dunderhead", "nincompoop"]
    rows = []
    for i in range(900):
        words = [f"w{draw.randint(0, 400)}" for _ in range(draw.randint(20, 80))]
        toxic = i % 4 == 0
        for _ in range(4 if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(insults))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([*[(i, y) for i, _, y in rows], (5, None), (None, 1)], "doc_id long, toxic int")
    model = train(*labelled_texts(docs, labels, F.col("doc_id") < 600))
    odd = spark.createDataFrame([(-1, ""), (-2, None), (-3, "é w1, NITWIT! dunderhead w2 nitwit")], docs.schema)
    found = {r.doc_id: r for r in tag_toxicity(docs.filter("doc_id >= 600").union(odd), model).collect()}
    right = sum((found[i].score >= 0.5) == bool(y) for i, _, y in rows[600:])
    assert right >= 290
    assert found[-1].score == found[-2].score < 0.5
    assert [(s.start, s.end) for s in found[-3].spans] == [(6, 24), (28, 34)]


def test_toxicity_without_both_labels_scores_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    model = train(*labelled_texts(docs, spark.createDataFrame([], "doc_id long, toxic int")))
    assert tag_toxicity(docs, model).first().score == 0


def test_quality_on_held_out_labels(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    model = train_quality(docs, labels.filter("doc_id % 4 > 0"))
    held = score_quality(docs, model).join(labels.filter("doc_id % 4 = 0"), "doc_id")
    assert held.select(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0] >= 0.95
    assert {r.score for r in score_quality(docs.limit(5), None).collect()} == {1.0}


@pytest.mark.parametrize("folder", ["odd"])
def test_pipeline_stages_keep_columns_and_pass_on_fewer(spark, data_root, folder):
    path = str(data_root / folder)
    docs = read_table(spark, path, "documents").withColumn("score", F.lit("mine")).withColumn("taken", F.lit(1))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, path).persist()
        assert kept.columns == docs.columns
        assert 0 < kept.count() and (name == "mixing" or kept.count() < docs.count())
        assert kept.filter("score = 'mine'").count() == kept.count()
        docs = kept


def test_pipeline_ends_with_token_ids(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four")], "doc_id long, text string")
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in rows} == {1, 2} and all(len(r.ids) == 4 * r.length for r in rows)


def test_pipeline_over_an_empty_table(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
        assert docs.count() == 0
