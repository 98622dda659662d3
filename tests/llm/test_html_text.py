"""Tests for main-text extraction on synthetic HTML pages."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snagmine.llm import html_text
from snagmine.llm.html_features import TAG, PageFeatureExtractor
from snagmine.llm.html_labels import label_by_markup, practice_page
from snagmine.llm.html_text import TokenWeights, best_region, extract_page_text
from snagmine.llm.html_tokens import Page
from snagmine.scratch import create_local_df
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import assert_rows, rows, get_sample_tables_dir

PAGES_SCHEMA = "page_id bigint, url string, html string"
UNTRAINED_WEIGHTS = TokenWeights()
HTML_FRAGMENTS = '<p> </p> <li> <html> </html> <nav> <a> </a> <br/> <h1> <article> < > " = <!-- x'.split()
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(6))
    + "</ul>"
)
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>{first}"
    "<aside>{noise}</aside>{rest}<footer>Filed under x</footer></article><section id=comments><article><p>{noise}"
    "</p></article></section></main><form><label>Mail</label><textarea>{noise}</textarea></form>",
    "classes": '<div class="cookie-notice">{noise}</div><div class="page has-sidebar"><div id="mainMenu">{menu}</div>'
    '<div class="post"><h1>{title}</h1>{first}<div class="ad">{noise}</div>{rest}</div><div class="sidebar"><p>{noise}'
    '</div><div class="comment-list"><p>{noise}<p>{noise}</div></div>',
    "bare": "<div>{menu}</div><div><h1>{title}</h1><div>{first}{rest}</div></div><div>{menu}</div><div><div><b>ann</b>"
    "<p>{noise}</p></div></div><div>All rights reserved</div>",
    "main": "<main><div><h1>{title}</h1>{first}{rest}</div><div><h3>More</h3>{menu}</div><div><div><p>{noise} {noise} "
    "{noise} {noise} {noise}</p></div></div></main>",
    "table": "<form><table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{menu}</table></form><p>Imprint",
}
# Layouts with misleading tag, class or ID names. [n] expands to n words of main text, (n) to n words of boilerplate.
ADVERSARIAL_LAYOUTS = {
    "wrapper named sidebar": '<div class="content-sidebar-wrap"><article><h2>[6]</h2><p>[50]<p>[30]</article></div>',
    "form around the page": "<form>MENU<div><h2>[6]</h2><p>[50]<p>[30]</div><footer>(9)</footer></form>",
    "section named related": '<article><h1>[6]</h1><p>[50]<p>[40]<section id="related-work"><h2>[2]</h2><p>[30]'
    '</section><section id="social-impact"><h2>[2]</h2><p>[25]</section></article>',
    "header of the article": "<article><header><h2>[6]</h2><p>[14]</p></header><p>[50]<p>[30]</article>",
    "comment in code": '<article><h1>[6]</h1><p>[50]<pre><code><span class="hljs-comment">[5]</span></code></pre>'
    "<p>[30]</article>",
    "header row": '<article><h1>[6]</h1><p>[50]<table><tr class="header"><th>[1]<th>[1]</tr><tr><td>[2]<td>[1]</tr>'
    "</table><p>[30]</article>",
    "parts under two parents": '<div><h1>[6]</h1><div class="article-body"><p>[50]<p>[40]</div></div><aside>(9)</aside>'
    '<div><div class="article-body"><p>[20]</div></div>',
    "menu in the article": "<article><h1>[6]</h1><p>[50]</p>MENU<p>[30]</article>",
    "comments inside": '<article><h1>[6]</h1><p>[50]<p>[30]<div class="responses"><p>(25)<p>(40)</div></article>',
    "advert in the article": '<article><h1>[6]</h1><p>[50]<div class="dfp-slot">(9)</div><p>[30]</article>',
}


def page(layout: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    title, first, *rest = (
        prose(rng, 7),
        prose(rng, 60),
        prose(rng, 3),
        prose(rng, 40),
        "End.",
    )
    parts = {
        "title": title,
        "first": f"<p>{first}</p>",
        "rest": "".join(f"<p>{block}</p>" for block in rest),
    }
    body = LAYOUTS[layout].format(menu=MENU, noise=prose(rng, 30), **parts)
    head = "<head><title>Not this</title><style>p{}</style><script>w('</p><p>nor this')</script></head>"
    return f"<!DOCTYPE html><html>{head}<body>{body}</body></html>", "\n\n".join(
        [title, first, *rest]
    )


def make_adversarial_page(name: str, seed: int) -> tuple[str, str]:
    rng, expected_blocks = random.Random(seed), []

    def fill_placeholder(match: re.Match) -> str:
        text = prose(rng, int(match[2])) + "." * (seed % 2 and int(match[2]) > 9)
        expected_blocks.extend([text] * (match[1] == "["))
        return text

    body = re.sub(
        r"([\[(])(\d+)[\])]", fill_placeholder, ADVERSARIAL_LAYOUTS[name]
    ).replace("MENU", MENU)
    return (
        f"<body><nav>{MENU}</nav>{body}<footer>Imprint</footer></body>"
        if seed > 1
        else body
    ), "\n\n".join(expected_blocks)


@pytest.fixture(scope="module")
def trained(spark) -> TokenWeights:
    """Fit token weights on the sample crawl. All layouts in this file are held out from training."""
    return html_text.fit_crawl_weights(
        spark.read.parquet(f"{get_sample_tables_dir('sf0.01')}/pages.parquet")
    )


@given(st.lists(st.tuples(st.integers(-9, 0), st.integers(-5, 9)), max_size=12))
def test_best_region_matches_brute_force_maximum(steps):
    def score_region(region: slice) -> int:
        return sum(score for _, score in steps[region]) + sum(
            gap for gap, _ in steps[region][1:]
        )

    regions = [
        slice(start, end) for end in range(len(steps) + 1) for start in range(end + 1)
    ]
    assert score_region(best_region(steps)) == max(map(score_region, regions))


@pytest.mark.parametrize("n_blocks", [1, 2, 6])
def test_expected_usage_counts_match_softmax_over_all_block_subsets(n_blocks):
    scores = np.random.default_rng(34).normal(size=2 * n_blocks + 1)
    usage_counts = np.array(
        [
            html_text._usage_counts(np.array(mask))
            for mask in product([False, True], repeat=n_blocks)
        ]
    )
    expected = np.average(usage_counts, axis=0, weights=np.exp(usage_counts @ scores))
    assert html_text._expected_usage_counts(
        scores[:n_blocks], scores[n_blocks:-1], scores[-1]
    ) == pytest.approx(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_from_held_out_pages(trained, layout):
    for source, text in (page(layout, seed) for seed in range(10)):
        assert extract_page_text(source, trained) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<p class='story-text lead'>{}<p class=story-text>{}<p class=story-text>{}</p>",
        "<p class=story-text>{}<h2>{}</h2><p class=story-text>{}</p>",
        "<div class=article-body><p>{}<p>{}</div><div class=ad>Buy now</div><div class=article-body><p>{}</div>",
        "<div itemprop=articleBody>{}</div><div itemprop=articleBody><p>{}<p>{}</div><div id=post-date>Today</div>",
        "<article class=post><h1>{}</h1><p>{}<p>{}</article><article class=post><p>A teaser</article>",
    ],
)
def test_extracts_full_article_from_similar_siblings_without_boilerplate(
    trained, layout
):
    rng = random.Random(18)
    blocks = [prose(rng, n_words) for n_words in (40, 5, 25)]
    source = f"<body><div>{MENU}</div><div>{layout.format(*blocks)}<p>All rights reserved</div></body>"
    assert extract_page_text(source, trained) == "\n\n".join(blocks)


@pytest.mark.parametrize("name", ADVERSARIAL_LAYOUTS)
def test_trained_weights_detect_boilerplate_despite_misleading_markup(trained, name):
    for source, text in (make_adversarial_page(name, seed) for seed in range(4)):
        assert extract_page_text(source, trained) == text


def test_trained_weights_outperform_uniform_weights_on_held_out_pages(trained):
    handcrafted_pages = [page(layout, 0) for layout in LAYOUTS] + [
        make_adversarial_page(name, 2) for name in ADVERSARIAL_LAYOUTS
    ]
    for pages in (
        handcrafted_pages,
        [practice_page(f"held out {i}") for i in range(300)],
    ):
        trained_correct, uniform_correct = (
            sum(extract_page_text(html, weights) == text for html, text in pages)
            for weights in (trained, UNTRAINED_WEIGHTS)
        )
        assert trained_correct > 0.7 * len(pages) > 1.5 * uniform_correct


def test_word_weights_are_non_negative_and_tag_weights_are_non_positive(trained):
    keys = (
        PageFeatureExtractor()
        .describe(Page("".join(page(layout, 0)[0] for layout in LAYOUTS)))
        .keys
    )
    word_weights = trained.of(keys[keys & 1 != TAG])
    tag_weights = trained.of(keys[keys & 1 == TAG])
    assert (
        word_weights.min() > -1e-9
        and word_weights.max() > 0.5
        and tag_weights.max() < 1e-9
        and tag_weights.min() < -0.5
    )


def test_learns_boilerplate_from_explicit_labels(spark):
    source = "<article><p>First part.</p><p>Second part.</p><address>Written by the desk</address></article>"
    labelled_df = create_local_df(
        spark,
        [(source, "First part.\n\nSecond part.")] * 200,
        "html string, text string",
    )
    assert extract_page_text(source, UNTRAINED_WEIGHTS).endswith("desk")
    assert (
        extract_page_text(source, html_text.fit_token_weights(labelled_df))
        == "First part.\n\nSecond part."
    )


@pytest.mark.parametrize(
    "source, text",
    [
        ("no markup & 1 < 2", "no markup & 1 < 2"),
        ("<P>a&amp;b &lt;p&gt; &#233;&#x1F600; &copy</P>", "a&b <p> é😀 ©"),
        (
            "<article><p> in<b>line</b>\n\t text<br>goes on<p>next",
            "inline text goes on\n\nnext",
        ),
        ("<p title='a > b' data-x=\"<p>\">quoted</p><!-- <p>gone</p> -->", "quoted"),
        (
            "<article><p><b>open<p>bold</b> still</p></span></div><ul><li>a<li>b</ul>",
            "open\n\nbold still\n\na\n\nb",
        ),
        (
            "<article><p>seen <span hidden>not</span><i style='display: none'>nor</i>here",
            "seen here",
        ),
        (
            "<article><h2 id='related'>Related</h2><p>see <a href=x>this</a> too",
            "Related\n\nsee this too",
        ),
        (
            "<article class='comments-open'><h2>Title</h2><p>text</article>",
            "Title\n\ntext",
        ),
        pytest.param(
            f"&#{'1' * 9000};&#{'0' * 9000}65;&#xD800;",
            "\ufffdA\ufffd",
            id="impossible references",
        ),
        (
            "<div><h1>Title</h1><div>a b c</div><div>d</div></div><div><div>e</div></div>",
            "Title\n\na b c\n\nd",
        ),
        (
            "<main><h1>T</h1><p>intro<section><p>a b c d</section></main><p>e",
            "T\n\nintro\n\na b c d",
        ),
        ("<body><div>notice</div><div>a b c d</div><div>imprint</div>", "a b c d"),
        ("<p>cut off<script>var a = '<p>", "cut off"),
        ("<p>cut off <a href='x", "cut off"),
        (f"<nav>{MENU}</nav>", ""),
    ],
)
def test_parses_markup_like_a_browser(trained, source, text):
    assert extract_page_text(source, trained) == text


@settings(deadline=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_page_text("".join(fragments), UNTRAINED_WEIGHTS), str)


def test_handles_null_empty_duplicate_and_deeply_nested_pages(spark, trained):
    nested_html = "<div>" * 20_000 + "<p>word</p>" * 20_000
    input_rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>x"),
        (None, "u", "<p>x"),
        (3, "u", nested_html),
    ]
    texts = ["", "", "x", "x", "\n\n".join(["word"] * 20_000)]
    pages_df = with_conflicting_columns(
        create_local_df(spark, input_rows, PAGES_SCHEMA)
    )
    assert_rows(
        html_text.extract_main_text(pages_df, trained),
        [(*row[:2], text) for row, text in zip(input_rows, texts)],
    )


@pytest.mark.parametrize("page_id", [None, 1])
def test_labelling_respects_max_pages_with_duplicate_or_null_ids(spark, page_id):
    input_rows = [(page_id, f"u{i}", f"<article><p>text {i}") for i in range(60)] * 3
    labelled_rows = rows(
        label_by_markup(create_local_df(spark, input_rows, PAGES_SCHEMA), max_pages=12)
    )
    assert len(labelled_rows) == len(set(labelled_rows)) == 12


def test_fit_and_extract_on_empty_input_returns_no_rows(spark):
    pages_df = create_local_df(spark, [], PAGES_SCHEMA)
    assert (
        rows(
            html_text.extract_main_text(
                pages_df, html_text.fit_token_weights(label_by_markup(pages_df))
            )
        )
        == []
    )
