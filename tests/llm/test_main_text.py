"""Tests for main text extraction. All pages are synthetic."""

import html
import re

import numpy as np
import pytest

from caderneta.llm.bilstm import BiLstm
from caderneta.llm.block_features import build_block_vectors
from caderneta.llm.html_blocks import read_page
from caderneta.llm.main_text import (
    extract_main_text,
    fit_block_labeller,
    extract_main_texts,
)
from caderneta.llm.practice_pages import generate_synthetic_pages
from caderneta.llm.tables import SCHEMAS, read_corpus_table
from caderneta.operators.execution import create_local_table
from tests.llm.corpus import sort_rows, prose, with_clashing_columns
from tests.support import collect_sorted_rows

BODY_HTML = f"<p>{prose(1, 70)}</p><p>Yes.</p><h2>Later on</h2><p>{prose(2, 90)}</p><ul><li>first point<li>second</ul>"
ARTICLE_HTML = f"<h1>River rises</h1>{BODY_HTML}"
EXPECTED_TEXT = (
    f"River rises {prose(1, 70)} Yes. Later on {prose(2, 90)} first point second"
)
MENU_HTML = '<ul><li><a href="/">Home</a></li><li><a href="/w">World news</a></li><li><a href="/s">Sport</a></li></ul>'
COMMENTS_HTML = f"<h3>2 comments</h3><div><b>ana</b><p>{prose(3, 25)}</p></div><div><b>rui</b><p>{prose(4, 30)}</p></div>"

LAYOUTS = {
    "tags": f"""<header><h1>The Daily</h1><nav>{MENU_HTML}</nav></header><main><article><header><h1>River rises</h1></header>
        {BODY_HTML}<aside>{prose(5, 20)}</aside><footer>Filed under rain</footer></article>
        <section id="comments">{COMMENTS_HTML}</section></main><footer>{prose(6, 12)}</footer>""",
    "classes": f"""<div class="cookieBar">We use cookies.</div><div id="top-menu">{MENU_HTML}</div><div class="post">{ARTICLE_HTML}
        <div class="ad">{prose(7, 15)}</div></div><div class="comment-list">{COMMENTS_HTML}</div>
        <div class="sidebar"><p>{prose(8, 40)}</p></div><form><label>Email</label><button>Go</button></form>""",
    "plain": f"""<div class="x1">{MENU_HTML}</div><div class="x2">{prose(9, 12)}</div><div class="x3">{ARTICLE_HTML}</div>
        <div class="x4">{COMMENTS_HTML}</div><div class="x5">All rights reserved. <a href="/t">Terms</a></div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table><div>Contact us</div>",
    "wrapped": f"<form><div class='with-sidebar'><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article></div></form>",
    "tagged": f"<article class='has-comments'>{ARTICLE_HTML}</article><div id='comments'>{COMMENTS_HTML * 3}</div>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def labeller(spark, tiny_dir):
    return fit_block_labeller(read_corpus_table(spark, tiny_dir, "pages"))


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>un<b>bro</b>ken<br>line<P>next\n\t one&nbsp;",
            ["unbroken line", "next one"],
        ),
        ("a &lt;p&gt; &amp;amp; &#x1F600; &copy 1 < 2", ["a <p> &amp; 😀 © 1 < 2"]),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">kept<style>p{}',
            ["kept"],
        ),
        (
            '<div hidden><p>no</div><p style="display: none">no</p><svg/>yes</span></div><a href="',
            ["yes"],
        ),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=["inline", "references", "unshown", "hidden", "huge_number"],
)
def test_blocks_contain_only_visible_text(markup, blocks):
    assert read_page(markup).texts == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = BiLstm(
        {
            name: weight.astype(float)
            for name, weight in BiLstm.untrained(3, 4, 2).weights.items()
        }
    )
    vectors = rng.normal(size=(8, 3))
    offsets = np.array([0, 2, 7, 8])
    labels = rng.integers(2, size=8)
    for name, gradient in network.gradients(vectors, offsets, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        perturbed = [
            BiLstm(network.weights | {name: network.weights[name] + sign * step})
            for sign in (1, -1)
        ]
        loss_plus, loss_minus = (
            np.logaddexp(0, (1 - 2 * labels) * model.logits(vectors, offsets)).mean()
            for model in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_block_context_is_bidirectional_and_limited_to_its_page():
    network = BiLstm.untrained(3)
    vectors = np.ones((7, 3), np.float32)
    offsets = np.array([0, 5, 7])
    for row in (0, 4):
        perturbed = vectors.copy()
        perturbed[row] = -3
        logit_deltas = abs(
            network.logits(perturbed, offsets) - network.logits(vectors, offsets)
        )
        assert (logit_deltas[:5] > 1e-6).all() and (logit_deltas[5:] == 0).all()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert extract_main_texts(
        [f"<html><body>{LAYOUTS[layout]}</body></html>"], labeller
    ) == [EXPECTED_TEXT]


def test_accuracy_on_held_out_synthetic_pages(labeller):
    pages, labels = zip(*generate_synthetic_pages(200, seed=99))
    assert (
        np.mean(
            (labeller.logits(*build_block_vectors(pages)) > 0) == np.concatenate(labels)
        )
        > 0.99
    )


def test_extracts_exact_article_text_from_sample_pages(spark, labeller, sample_dir):
    pages_df = read_corpus_table(spark, sample_dir, "pages")
    articles = [
        (row.page_id, re.search("(?s)<article>.*</article>", row.html)[0])
        for row in pages_df.collect()
    ]
    expected = [
        (page_id, " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split()))
        for page_id, markup in articles
    ]
    assert collect_sorted_rows(
        extract_main_text(pages_df, labeller, carry=["page_id"])
    ) == sort_rows(expected)


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [prose(i, 20) for i in range(3000)]
    cases = [
        (None, ""),
        ("", ""),
        ("just words", "just words"),
        (f"<nav>{MENU_HTML}</nav><footer>Bye</footer>", ""),
    ]
    cases += [("<div>" * 20_000 + ARTICLE_HTML, EXPECTED_TEXT)]
    cases += [
        (f"<nav>{MENU_HTML}</nav><p>" + "<p>".join(paragraphs), " ".join(paragraphs))
    ]
    rows = [(i or None, None, markup) for i, (markup, _) in enumerate(cases)] * 2
    pages_df = with_clashing_columns(
        create_local_table(spark, rows, SCHEMAS["pages"])
    ).selectExpr("*", "1 AS text")
    result_df = extract_main_text(pages_df, labeller, carry=["page_id", "text", "a.b"])
    assert collect_sorted_rows(result_df) == sort_rows(
        [(i or None, "extra", text) for i, (_, text) in enumerate(cases)] * 2
    )


def test_labeller_fitted_on_empty_table_still_extracts_text(spark):
    pages_df = create_local_table(spark, [], SCHEMAS["pages"])
    labeller = fit_block_labeller(pages_df)
    assert extract_main_text(pages_df, labeller).collect() == []
    assert extract_main_texts([LAYOUTS["tags"]], labeller) == [EXPECTED_TEXT]
