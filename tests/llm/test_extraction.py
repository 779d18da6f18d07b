"""Tests for main-text extraction, using synthetic pages."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.crf import LinearChainCRF
from tallyhouse.llm.dom import Page
from tallyhouse.llm.extraction import (
    extract_main_text,
    generate_synthetic_pages,
    extract_article_text,
    sample_weakly_labelled_pages,
    train_extractor,
)
from tallyhouse.llm.layouts import labelled_layout
from tests.llm.samples import query_corpus, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
A, B, C = (
    generate_text(seed, num_words) + "."
    for seed, num_words in ((1, 60), (2, 4), (3, 45))
)
X = generate_text(4, 25) + "."
Y = generate_text(5, 70) + "."
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/a">About</a></ul>'
FRAGMENTS = [*"< > </ p li td tr a b div h1 svg <!-- = ' x &#".split(), " hidden"]

# In every layout, the expected article is the headline followed by texts A, B and C.
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><div class=cookie-bar>{X}</div>
        <main><article><h1>Title</h1><p>{A}<aside>{X}</aside><h2>{B}</h2><p>{C}</p>
        <section id=comments><article><p>{Y}</article><article><p>{Y}</article></section></article>
        <form><label>{X}</label><input></form></main><footer>{X}</footer>""",
    "class names": f"""<body class=has-sidebar><div id=topNav>{MENU}</div><div id=content>
        <div class="post tag-cookies"><h1>Title</h1><div class=entry-content><p>{A}</p>
        <div class=ad-slot>{X}</div><ul><li>{B}</ul><p>{C}</p></div><div class=share>{X}</div></div>
        <div class=comment><div class=content><p>{Y}</p></div></div></div>
        <div id=sidebar>{Y}</div>""",
    "no hints": f"""<div class=x1>{MENU}</div><div class=x2>{X}</div><div class=x3><h1>Title</h1>
        <div>{A}</div><div>{B}</div><div>{C}</div></div><div class=x4><div><b>Kim</b><p>{X}</div>
        <div><b>Lee</b><p>{Y}</div></div><div class=x5>© {X}</div>""",
    "table": f"""<table><tr><td colspan=2>{MENU}<tr><td>{MENU}<p>{X}<td><h1>Title</h1>{A}<br><br>
        {B}<p>{C}<tr><td>© {X}</table>""",
    "inside a form": f"""<form id=page><div class=menu>{MENU}</div><div><h1>Title</h1><p>{A}<p>{B}
        <p>{C}</div><div class=footer>{X}</div></form>""",
    "headline in a header": f"""<nav>{MENU}</nav><article><header><h1>Title</h1></header>
        <section><p>{A}</section><section><h2>{B}</h2><p>{C}</section>
        <footer>{X}</footer></article>""",
    "teasers beside it": f"""<main><article><h2>Title</h2><p>{A}<p>{B}<p>{C}</article></main>
        <aside><article><h2>Other</h2><p>{Y}</article></aside><p style="display: none">{X}""",
    "long comments": f"""<div><p>We use cookies. {Y}</p><button>OK</button></div><div>{MENU}</div>
        <div><h2>Title</h2><p>{A}<p>{B}<p>{C}</div><div><h3>2 Comments</h3><p>{Y}<p>{Y}</div>""",
    "unnamed neighbours": f"""<main><div class=x1>{X}</div><article class="post comments-open">
        <h1>Title</h1><div><p>{A}</div><div><p>{B}</div><div><p>{C}</div></article>
        <section><article><p>{Y}</article><article><p>{X}</article></section></main>""",
    "split by an advert": f"""<div>{MENU}</div><div class=text><h2>Title</h2><p>{A}<p>{B}</div>
        <div class=ad>{X}</div><div class=text><p>{C}</div><div id=bottom>{X}</div>""",
    "nothing else": f"<h1>Title</h1><p>{A}<p>{B}<p>{C}",
}


@pytest.fixture(scope="module")
def model(spark, data) -> LinearChainCRF:
    weakly_labelled_df = sample_weakly_labelled_pages(
        read_corpus_table(spark, data, "pages")
    )
    return train_extractor(weakly_labelled_df.union(generate_synthetic_pages(spark)))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert extract_article_text(LAYOUTS[layout], model) == f"Title {A} {B} {C}"


def test_precision_and_recall_on_held_out_layouts(model):
    num_correct = num_extracted = num_expected = 0
    for page, blocks in map(labelled_layout, range(10_000, 10_300)):
        extracted = set(extract_article_text(page, model).split())
        expected = set(" ".join(blocks).split())
        num_correct += len(extracted & expected)
        num_extracted = num_extracted + len(extracted)
        num_expected = num_expected + len(expected)
    assert num_correct / num_extracted > 0.95 and num_correct / num_expected > 0.97


def test_query_returns_article_text_for_each_page(spark, data):
    expected = []
    for page_id, url, page in query_corpus(data, "FROM pages"):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, data), expected)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<P>un<B>broken</b>\n word<br>next", ["unbroken word next"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x1F642;&nbsp;1 < 2", ["<b> &amp; é🙂 1 < 2"]),
        ('a<script>x="</p>"</script><style>p{}</style><!-- <p>no -->b', ["ab"]),
        ('<div title="a>b">one</i></span><p>two</div>three', ["one", "two", "three"]),
        ("<b><p>one</b> two", ["one two"]),
        ("<pre><code><span class=comment># one</span> two</code></pre>", ["# one two"]),
        ("<p>cut off<a href=", ["cut off"]),
        (f"<p>&#{'9' * 5_000};", ["�"]),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_accepts_malformed_markup(model, fragments):
    assert isinstance(extract_article_text("".join(fragments), model), str)


def test_handles_edge_case_rows(spark):
    large_page = f"<article>{'<div>' * 5_000}{f'<p>{A}' * 5_000}"
    pages = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", f"<nav>{MENU}</nav>"),
        (3, "u", large_page),
    ]
    pages += [(4, "u", "<article><p>🙂</article>")] * 2
    extracted_df = extract_main_text(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, pages))
    )
    lengths = [0, 0, 0, 5_000 * (len(A) + 1) - 1, 1, 1]
    assert_rows_equal(
        extracted_df.drop("text"),
        [(*page[:2], length) for page, length in zip(pages, lengths)],
    )
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).isEmpty()


def test_viterbi_and_forward_backward_match_enumeration():
    rng = np.random.default_rng(0)
    for length in range(1, 8):
        model = LinearChainCRF(np.empty(0), rng.normal(size=(2, 2)))
        emissions = rng.normal(size=length)
        paths = np.array(list(product((0, 1), repeat=length)))
        weights = np.exp(
            paths @ emissions
            + model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals, transition_counts = model.expectations(
            np.tile(emissions, 2), np.array([0, length, 2 * length])
        )

        assert model.viterbi(emissions.tolist()) == paths[weights.argmax()].tolist()
        assert np.allclose(marginals, np.tile(weights @ paths / weights.sum(), 2))
        positive_self_transitions = (paths[:, :-1] & paths[:, 1:]).sum(axis=1)
        assert np.isclose(
            transition_counts[3],
            2 * weights @ positive_self_transitions / weights.sum(),
        )
