from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from haulwire.llm.crf import Crf, compute_pairwise_marginals
from haulwire.llm.html_blocks import extract_leaf_blocks
from haulwire.llm.html_layouts import generate_synthetic_pages
from haulwire.llm.main_text import (
    MainTextExtractor,
    fit_extractor,
    build_training_pages,
)
from haulwire.sources.tables import create_literal_df, read_table
from tests.llm.corpus_support import add_conflicting_columns
from tests.support import collect_tuples

# The pages and their reader comments are synthetic test data.
ARTICLE_TEXTS = [
    "Harbour reopens",
    "The harbour reopened on Monday after a week of storms, and the first ferries left at dawn with full decks.",
    "Crews worked through the night to clear the channel. Prices for freight & parcels stay as they are.",
    "More soon.",
]
BODY = "<h1>{}</h1><p>{}<p>{}</p><p>{}</p>".format(*ARTICLE_TEXTS).replace("&", "&amp;")
LINKS = '<ul><li><a href="/">Home</a><li><a href="/n">News</a></ul>'
COMMENT = "<p>I took that ferry last year and it was late every single day, so I will believe it when I see it.</p>"
PAGES = [
    f"<header><h1>Daily</h1></header><nav>{LINKS}</nav><main><article>{BODY}<section id=comments>{COMMENT * 9}"
    f"</section></article><aside>{COMMENT}</aside></main><footer>Imprint</footer>",
    f'<div class="cookie-bar">This site stores data.</div><div id="topNav">{LINKS}</div><div class="post-body">{BODY}'
    f'<div class="ad-slot">Buy a boat today.</div></div><div class="user-comments">{COMMENT}</div>',
    f"<table><tr><td>{LINKS}<td>{BODY}<td>{LINKS}</table><form><label>Mail</label><input></form><div>© Daily</div>",
    f"<div><div>{LINKS}</div><div>{BODY}</div><div><h3>2 replies</h3><div><b>Al</b>{COMMENT}</div><div><b>Bo</b>"
    f"{COMMENT}</div></div></div>",
]


@pytest.fixture(scope="module")
def extractor(spark, data_root) -> MainTextExtractor:
    return fit_extractor(
        build_training_pages(read_table(spark, str(data_root / "sf0.01"), "pages"))
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            '<title>t</title><script>var t="</p>";</script><p><b>a &lt;\n b<br><p>c<!-- x -->d',
            ["a < b", "cd"],
        ),
        (
            "<div hidden><div>x</div>y</div>a<span style='display: none'>z</span> b</i></div>",
            ["a b"],
        ),
        ("<p hidden>x<p>caf&eacute;&#33;<![odd]>", ["café!"]),
        ("<div>" * 5000 + "&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["markup", "hidden", "references", "deep"],
)
def test_extracts_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(20):
        emissions = rng.normal(size=6)
        transitions = rng.normal(size=(3, 2, 2))
        link_types = rng.integers(3, size=6)
        scores = transitions[link_types] + emissions[:, None, None] * [0, 1]
        paths = {
            labels: (range(6), (0, *labels[:-1]), labels)
            for labels in product((0, 1), repeat=6)
        }
        crf = Crf(dict(zip("abcdef", emissions.tolist())), transitions.tolist())
        assert tuple(crf.decode("abcdef", link_types)) == max(
            paths, key=lambda labels: scores[paths[labels]].sum()
        )
        unnormalized = np.zeros_like(scores)
        for path in paths.values():
            unnormalized[path] += np.exp(scores[path].sum())
        assert compute_pairwise_marginals(
            scores, np.arange(6)[:, None]
        ) == pytest.approx(unnormalized / unnormalized[0].sum())


@pytest.mark.parametrize("page", PAGES, ids=["semantic", "named", "table", "nameless"])
def test_extracts_article_from_handwritten_layouts(extractor, page):
    assert extractor.main_text(page) == "\n".join(ARTICLE_TEXTS)


def test_held_out_accuracy(extractor, spark, data_root):
    assert (
        np.mean(
            [
                extractor.main_text(html) == text
                for html, text in generate_synthetic_pages(500, seed=1)
            ]
        )
        > 0.88
    )
    crawled_pages = [
        html
        for (html,) in collect_tuples(
            read_table(spark, str(data_root / "sf0.1"), "pages").select("html")
        )
    ]
    articles = (
        html[html.index("<article>") : html.index("</article>")]
        for html in crawled_pages
    )
    assert list(map(extractor.main_text, crawled_pages)) == [
        "\n".join(b.text for b in extract_leaf_blocks(a)) for a in articles
    ]


def test_handles_edge_case_rows_and_empty_input(extractor, spark):
    long_page = f"<nav>{LINKS}</nav><article>{f'<p>{ARTICLE_TEXTS[1]}' * 20_000}"
    rows = [(None,), ("",), (f"<nav>{LINKS}",), (long_page,), (long_page,)]
    pages_df = add_conflicting_columns(create_literal_df(spark, rows, "html string"))
    long_text = "\n".join([ARTICLE_TEXTS[1]] * 20_000)
    expected = [("", 0)] * 3 + [(long_text, len(long_text))] * 2
    assert (
        collect_tuples(extractor.extract(pages_df).select("text", "n_chars"))
        == expected
    )
    assert (
        fit_extractor(build_training_pages(pages_df.limit(0), layouts=0))
        .extract(pages_df.limit(0))
        .isEmpty()
    )
