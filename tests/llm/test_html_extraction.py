"""Tests for HTML parsing, tree inference and main-text extraction on held-out synthetic pages."""

import html
import re
from itertools import product
from random import Random

import numpy as np
import pytest

from tests.builders import rows
from tests.llm.corpus import (
    preserves_conflicting_columns,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.frames import read_corpus_table
from tickloom.llm.html_extraction import (
    extract_main_text,
    fit_extraction_model,
    fit_weakly_supervised,
    label_by_markup,
)
from tickloom.llm.page_layouts import SyntheticPage
from tickloom.llm.page_tree import PageTree
from tickloom.llm.tree_field import Forest, edge_marginals
from tickloom.sources.tables import create_local_df

LABELLED_SCHEMA = "page_id long, html string, text string"
PAGES_SCHEMA = "page_id long, url string, html string"


def made_up_page(seed):
    """Build a labelled page of generic divs, where a reader comment may be longer than the article."""
    rng = Random(seed)
    title = prose(4, (seed, "title"))
    paragraphs = [
        prose(rng.choice([1, 20, 60]), (seed, n)) for n in range(rng.randint(2, 6))
    ]
    comments = [
        f"<div><h4>{seed}</h4><p>{prose(90, (n, seed))}</p></div>"
        for n in range(seed % 4)
    ]
    page = (
        f"<title>{title}</title><div><a href=/>home</a> <a href=/a>about</a></div>"
        f"<div><h1>{title}</h1><p>{'<p>'.join(paragraphs)}<div class=ad>{prose(9, seed)}</div>"
        f"</div><div>{''.join(comments)}</div><div>&copy; {prose(12, -seed)}</div>"
    )
    return seed, page, "\n".join([title, *paragraphs])


def article_of(page):
    raw_blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
    blocks = (" ".join(html.unescape(block).split()) for block in raw_blocks)
    return "\n".join(filter(None, blocks))


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "<p>a", "a"), (-1, "<p>b", None), (-2, None, "")]
    labelled_df = create_local_df(
        spark, [*map(made_up_page, range(60))] * 2 + invalid_rows, LABELLED_SCHEMA
    )
    return fit_extraction_model(with_conflicting_columns(labelled_df), max_pages=110)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p> a\n <b>b</b>c &amp;&#233;&nbsp;d<p>e<br>f</p></p>g",
            ["a bc &é d", "e", "f", "g"],
        ),
        ('<script>x="</p>"</script><style>p{}</style><!-- <p>a -->b', ["b"]),
        ("<div hidden><div>a</div>b</div>c<i style='display: none'>d</i>", ["c"]),
        ("<div><button>a</div><svg><title>b</title></svg>1 < 2", ["1 < 2"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d", ["a", "b", "c", "d"]),
        ("<p>a<p hidden>x<p>b<span hidden>y<h2>c</h2>", ["a", "b", "c"]),
        (
            "<ul><li hidden>x<ul><li>y</ul>z<li>a</ul><table><tr hidden><td>x<tr><td>b",
            ["a", "b"],
        ),
        (
            "<p>a <time-ago>b</time-ago> c</p><my-box>d</my-box><my-box>e",
            ["a b c", "d", "e"],
        ),
        ("<![bogus]><p>a</x><a href", ["a"]),
    ],
)
def test_parses_visible_blocks_from_malformed_html(page, blocks):
    assert [node.text for node in PageTree(page).nodes if node.text] == blocks


def test_edge_marginals_match_brute_force_enumeration():
    tree = Forest(
        np.array([-1, 0, 0, 1, 1]), np.array([0, 1, 1, 2, 2]), np.arange(5)[:, None]
    )
    weights = np.random.default_rng(0).normal(size=(5, 3, 3))
    expected = np.zeros((5, 3, 3))
    for states in product(range(3), repeat=5):
        edges = range(5), np.array([*states, 0])[tree.parents], states
        expected[edges] += np.exp(weights[edges].sum())
    expected /= expected[0].sum()
    marginals = edge_marginals(Forest.join([tree, tree]), weights)
    assert marginals == pytest.approx(np.concatenate([expected, expected]))


def test_drops_comments_and_keeps_short_paragraphs_on_held_out_pages(spark, model):
    held_out = [made_up_page(seed) for seed in range(100, 140)]
    assert (
        rows(
            extract_main_text(create_local_df(spark, held_out, LABELLED_SCHEMA), model)
        )
        == held_out
    )


def test_handles_edge_case_rows(spark, model):
    _, page, text = made_up_page(200)
    extra_paragraphs = [prose(30, i) for i in range(5000)]
    long_page = page.replace(
        "<div class=ad>", f"<p>{'<p>'.join(extra_paragraphs)}<div class=ad>"
    )
    cases = [(None, ""), ("", ""), ("<div>" * 20_000, ""), (page, text), (page, text)]
    cases.append((long_page, "\n".join([text, *extra_paragraphs])))
    data = [(page_id, page_html, "old") for page_id, (page_html, _) in enumerate(cases)]
    pages_df = with_conflicting_columns(create_local_df(spark, data, LABELLED_SCHEMA))
    extracted_df = extract_main_text(pages_df, model)
    assert [row[1:] for row in rows(extracted_df, "page_id", "html", "text")] == cases
    assert preserves_conflicting_columns(extracted_df)

    assert extract_main_text(pages_df.limit(0), model).collect() == []
    untrained_model = fit_extraction_model(pages_df.limit(0))
    assert set(rows(extract_main_text(pages_df, untrained_model), "text")) == {("",)}


def test_model_trained_on_markup_labels_extracts_sample_pages_exactly(
    spark, sample_dir
):
    pages_df = read_corpus_table(spark, sample_dir, "pages")
    fitted_model = fit_extraction_model(
        label_by_markup(pages_df.filter("page_id % 2 = 0"))
    )
    for page, text in rows(extract_main_text(pages_df, fitted_model), "html", "text"):
        assert text == article_of(page)


BLOCKS = {
    "h": "The old harbour reopens",
    "a": "After two winters of repairs, the first boats came back to the harbour on Monday night.",
    "b": "The new wall is a metre higher than the old one, and should last for a hundred years.",
}
READER_COMMENT = "I have lived here all my life, and I never thought that they would finish it on time."
# Article content whose class names or IDs suggest boilerplate, and vice versa.
MISLEADING_CLASS_LAYOUTS = [
    '<article class="post tag-social category-legal"><h1>{h}</h1><p>{a}<p>{b}</article>',
    '<article><h1>{h}</h1><div class="article-body with-sidebar"><p>{a}<p>{b}</div></article>',
    '<article><h1>{h}</h1><p>{a}</p><section id="discussion"><p>{b}</p></section></article>',
    '<article><h1>{h}</h1><p>{a}</p><section id="related-work"><p>{b}</p></section></article>',
    "<article><h1>{h}</h1><p>{a}<p hidden>{x}<p>{b}</article>",
    '<main class="longread newsletter-archive"><h1>{h}</h1><p>{a}<p>{b}</main>',
    '<div class="storyText allowComments showAds"><h1>{h}</h1><p>{a}<p>{b}</div>',
    '<h1>{h}</h1><div class="entry-content beside-menu under-banner"><p>{a}<p>{b}</div>',
    '<article><h1>{h}</h1><p>{a}</p><div class="article-promo"><p>{x}</div><p>{b}</article>',
    '<article><h1>{h}</h1><p>{a}<p>{b}</p><div class="post-comments"><p>{x}<p>{x}</div></article>',
    '<article><h1>{h}</h1><p>{a}<p>{b}</p><section id="comments"><p>{x}</section></article>',
]
HOLDOUT_SEEDS = range(10_000, 10_500)


@pytest.fixture(scope="module")
def extracted(spark, sample_dir, tmp_path_factory):
    """Return (HTML, extracted text) pairs for misleading class names, unseen layouts and sample pages."""
    template = (
        "<nav><a href=/>Home</a></nav>{}<footer>&copy; The Made-up Times</footer>"
    )
    pages = [
        template.format(body.format(**BLOCKS, x=READER_COMMENT))
        for body in MISLEADING_CLASS_LAYOUTS
    ]
    pages += [SyntheticPage(seed).build()[0] for seed in HOLDOUT_SEEDS]
    pages += [None, *(page["html"] for page in read_sample_rows(sample_dir, "pages"))]
    data_dir = tmp_path_factory.mktemp("pages")
    data = [(page_id, None, page) for page_id, page in enumerate(pages)]
    create_local_df(spark, data, PAGES_SCHEMA).write.parquet(
        f"{data_dir}/pages.parquet"
    )
    result = rows(queries.main_texts(spark, str(data_dir)))
    assert all(n_chars == len(text) for *_, text, n_chars in result)
    return [(page, row[2]) for page, row in zip(pages, result, strict=True)]


@pytest.mark.parametrize("number", range(len(MISLEADING_CLASS_LAYOUTS)))
def test_extraction_is_robust_to_misleading_class_names(extracted, number):
    assert extracted[number][1] == "\n".join(BLOCKS.values())


@pytest.mark.parametrize("made_up_pages", [1400, 1500, 1600])
def test_extracts_short_articles_in_full_across_training_set_sizes(
    spark, made_up_pages
):
    content_classes = (
        "article-body article__copy prose bodyText rich-text post_content".split()
    )
    modifiers = "with-sidebar has-ads comments-open no-share social-embeds".split()
    bodies = [
        f'<div class="{a} {b}"><p>{{a}}<p>{{b}}</div>'
        for a, b in product(content_classes, modifiers)
    ]
    boilerplate_classes = "article-share article__comments comment-body story-newsletter modal-body".split()
    bodies += [
        f'<p>{{a}}<p>{{b}}</p><div class="{name}"><p>{{x}}</div>'
        for name in boilerplate_classes
    ]
    template = "<nav><a href=/>Home</a></nav><article><h1>{h}</h1>%s</article>"
    data = [
        (n, None, (template % body).format(**BLOCKS, x=READER_COMMENT))
        for n, body in enumerate(bodies)
    ]
    pages_df = create_local_df(spark, data, PAGES_SCHEMA)
    fitted_model = fit_weakly_supervised(pages_df, made_up_pages=made_up_pages)
    assert set(rows(extract_main_text(pages_df, fitted_model), "text")) == {
        ("\n".join(BLOCKS.values()),)
    }


def test_block_precision_and_recall_on_unseen_layouts(extracted):
    held_out = [SyntheticPage(seed).build() for seed in HOLDOUT_SEEDS]
    text_by_html = dict(extracted)
    actual = {
        (page, line) for page, _ in held_out for line in text_by_html[page].splitlines()
    }
    expected = {(page, line) for page, text in held_out for line in text.splitlines()}
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


def test_main_texts_query_extracts_sample_articles_exactly(extracted, sample_dir):
    pages = [page["html"] for page in read_sample_rows(sample_dir, "pages")]
    text_by_html = dict(extracted)
    assert [text_by_html[page] for page in (None, *pages)] == [
        "",
        *map(article_of, pages),
    ]


def test_main_texts_query_handles_empty_table(spark, tmp_path):
    create_local_df(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.main_texts(spark, str(tmp_path)).collect() == []
