"""Test main text extraction on hand-written and held-out pages. All pages here are synthetic."""

import html
import re
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import create_df, parametrize_computation, parametrize_analyses, rows
from tests.llm.corpora import (
    TextGenerator,
    sort_rows,
    read_table_rows,
    with_clashing_columns,
)
from tiecast.llm import main_text, queries
from tiecast.llm.html_tokens import Page
from tiecast.llm.main_text import (
    TokenWeights,
    best_subsequence,
    extract_main_text,
    fit_token_weights,
    extract_page_text,
)
from tiecast.llm.page_examples import generate_synthetic_pages

PAGES_SCHEMA = "page_id long, url string, html string"
ARTICLE_TEXT = "The harbour was closed for three days while the storm moved slowly along the coast."
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a></ul>"
TAGS = [
    "a href=/",
    "article",
    "b",
    "br",
    "div hidden",
    "h1",
    "li",
    "main",
    "nav",
    "p",
    "svg",
]
HTML_FRAGMENTS = [" word "] * 5 + [
    f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")
]

CASES = [
    (
        f"<nav>{MENU_HTML}</nav><article><h1>Storm</h1><p>{ARTICLE_TEXT}<p>End.</article>",
        f"Storm {ARTICLE_TEXT} End.",
    ),
    (
        "<article><p>a&amp;b &lt;i&gt; &#233;&#x41;\n\t c<b>d</b>e<br>f</p>",
        "a&b <i> éA cde f",
    ),
    (
        "<title>T</title><script>x='</p>'</script><style>p{}</style><!-- <p>no --><p>yes",
        "yes",
    ),
    ("<p title='a>b'>1 < 2 and 3 > 2</P>", "1 < 2 and 3 > 2"),
    (
        f"<article><p>One<div class='ad-slot'>{ARTICLE_TEXT}</div><aside>{ARTICLE_TEXT}</aside>two",
        "One two",
    ),
    (
        f"<article>Post<section id=comments><p>{ARTICLE_TEXT}</section></article><footer>{ARTICLE_TEXT}",
        "Post",
    ),
    (
        f"<article>Post<article>{ARTICLE_TEXT}</article><p hidden>x</p></article><div>{ARTICLE_TEXT}</div>",
        "Post",
    ),
    (
        f"<form><div class='has-sidebar'><main><p>{ARTICLE_TEXT}</main></div></form>",
        ARTICLE_TEXT,
    ),
    (
        f"<div>{MENU_HTML}</div><div><h1>Storm</h1><p>{ARTICLE_TEXT}</p></div><div>Imprint",
        f"Storm {ARTICLE_TEXT}",
    ),
    (
        f"<header>{ARTICLE_TEXT}</header><div id=cookieNotice>{ARTICLE_TEXT}</div><nav>{MENU_HTML}",
        "",
    ),
    (
        f"<div class='post comments-open'>{ARTICLE_TEXT}</div><div class='related post'>{ARTICLE_TEXT}",
        ARTICLE_TEXT,
    ),
    ("<p>cut <a href='", "cut"),
    (f"<p>&#{'9' * 5_000};", "�"),
    ("<div>" * 50_000 + "deep" + "</span>" * 50_000, "deep"),
    ("<article>" + "<p>long text</p>" * 30_000, " ".join(["long text"] * 30_000)),
    ("", ""),
    (
        f"<div class='content-sidebar-wrap'><article><p>{ARTICLE_TEXT}</article></div>",
        ARTICLE_TEXT,
    ),
    (
        f"<article class='hentry comments-open'><p>{ARTICLE_TEXT}</article>",
        ARTICLE_TEXT,
    ),
    (
        f"<article><div class='text-widget'><p>{ARTICLE_TEXT}</div></article>",
        ARTICLE_TEXT,
    ),
    (
        f"<body><nav>{MENU_HTML}<article><h1>Storm</h1><p>{ARTICLE_TEXT}</article></body>",
        f"Storm {ARTICLE_TEXT}",
    ),
    *(
        (
            f"<article><h1>Storm</h1><p>{ARTICLE_TEXT}</p>{html_suffix}</article>",
            f"Storm {ARTICLE_TEXT}{text_suffix}",
        )
        for html_suffix, text_suffix in [
            (
                "<section id='related-work'><h2>Others</h2><p>None.</section>",
                " Others None.",
            ),
            ("<h2 id='Social_history'>People</h2>", " People"),
            (
                "<pre><code>x = 1 <span class='comment'># one</span></code></pre>",
                " x = 1 # one",
            ),
            (f"<div class='responses'><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div>", ""),
            (MENU_HTML, ""),
            (f"{MENU_HTML}<p>{ARTICLE_TEXT}", f" Home About us {ARTICLE_TEXT}"),
        ]
    ),
]


@pytest.fixture(scope="module")
def weights(spark):
    """Fit token weights on the built-in synthetic pages only."""
    return fit_token_weights(create_df(spark, PAGES_SCHEMA, []))


def best_of_all_regions(scores):
    prefix_sums = [0, *accumulate(scores)]
    regions = (
        (start, end)
        for end in range(len(prefix_sums))
        for start in reversed(range(end + 1))
    )
    return max(
        regions, key=lambda region: prefix_sums[region[1]] - prefix_sums[region[0]]
    )


def load_expected_articles(data_dir):
    for page_id, url, page in read_table_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        yield page_id, url, page, " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def make_edge_case_pages():
    pages = [(i, f"u{i}", *case) for i, case in enumerate(CASES)]
    return [*pages, pages[0], (None, None, None, "")]


def extracted(spark):
    pages_df = with_clashing_columns(
        create_df(spark, PAGES_SCHEMA, (page[:3] for page in make_edge_case_pages()))
    )
    return extract_main_text(pages_df, fit_token_weights(pages_df))


def extracted_none(spark):
    pages_df = create_df(spark, PAGES_SCHEMA, [])
    return extract_main_text(pages_df, fit_token_weights(pages_df))


@pytest.mark.parametrize("case", range(len(CASES)))
def test_hand_written_pages(weights, case):
    page, expected = CASES[case]
    assert extract_page_text(page, weights) == expected


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_malformed_html_yields_only_page_words_and_training_rows(weights, raw_html):
    text = extract_page_text(raw_html, weights)
    assert set(text.split()) <= {"word"}
    assert list(main_text._generate_training_rows(Page(raw_html), text))


def test_word_scores_are_positive_and_tag_scores_negative(weights):
    for page in (
        Page(raw_html) for raw_html, _ in generate_synthetic_pages(50, seed=1)
    ):
        for token, score in zip(
            page.tokens, weights.scores(page, weights.chances(page))
        ):
            assert (
                score < 0
                if token.n_words is None
                else (score > 0) == (token.n_words > 0)
            )


def test_accuracy_on_held_out_pages_with_varied_layouts(weights):
    pages = list(generate_synthetic_pages(500, seed=1))
    assert (
        sum(extract_page_text(page, weights) == expected for page, expected in pages)
        >= 0.9 * 500
    )


@parametrize_computation(extracted)
def test_edge_case_rows_with_fitted_weights(result):
    assert rows(result) == sort_rows(
        (i, url, text) for i, url, _, text in make_edge_case_pages()
    )


@parametrize_computation(extracted_none)
def test_empty_table(result):
    assert result.num_rows == 0


@given(st.lists(st.integers(-5, 5)))
def test_best_subsequence_has_maximum_sum(scores):
    start, end = best_subsequence(scores)
    bounds = range(len(scores) + 1)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


def test_training_on_labels_corrects_layout_misclassified_by_priors(spark):
    generator, pages = TextGenerator(10), []
    for _ in range(160):
        lines = generator.prose(3).split("\n")
        cells = [
            generator.words(6),
            "".join(f"<p>{line}</p>" for line in lines),
            generator.words(8),
        ]
        row = "".join(f"<td>{cell}</td>" for cell in cells)
        pages.append((f"<table><tr>{row}</tr></table>", " ".join(lines)))
    fitted_weights = fit_token_weights(
        create_df(spark, "html string, truth string", pages[:100]), "truth"
    )

    def accuracy(weights):
        return (
            sum(
                extract_page_text(page, weights) == expected
                for page, expected in pages[100:]
            )
            / 60
        )

    assert accuracy(TokenWeights()) < 0.1 and accuracy(fitted_weights) >= 0.95


def test_weights_fitted_on_semantic_html_generalize_to_plain_divs(spark):
    generator, pages = TextGenerator(14), []
    for _ in range(160):
        article = generator.prose(3)
        ad_text = generator.words(12)
        footer_text = generator.words(15)
        body = f"<article><p>{article.replace(chr(10), '<p>')}</article><footer>{footer_text}</footer>"
        pages.append(
            (
                f"<nav>{MENU_HTML}</nav><aside>{ad_text}</aside>{body}",
                " ".join(article.split()),
            )
        )
    fitted_weights = fit_token_weights(
        create_df(spark, "html string", [page[:1] for page in pages[:100]])
    )
    for page, expected in pages[100:]:
        div_page = re.sub(r"(nav|aside|article|footer)>", "div>", page)
        assert (
            extract_page_text(div_page, TokenWeights())
            != expected
            == extract_page_text(div_page, fitted_weights)
        )


@parametrize_analyses(queries.page_texts, on=["medium"])
def test_sample_data(result, data_dir):
    assert rows(result) == [
        (i, url, text, len(text))
        for i, url, _, text in load_expected_articles(data_dir)
    ]


@parametrize_analyses(queries.page_texts, on=["small"])
def test_sample_data_requires_best_subsequence_and_fitted_weights(
    spark, result, data_dir, monkeypatch
):
    fitted_weights = fit_token_weights(queries.read_table(spark, data_dir, "pages"))
    text_by_page_id = dict(rows(result, "page_id", "text"))
    pages = [
        (page, text_by_page_id[page_id])
        for page_id, _, page, _ in load_expected_articles(data_dir)
    ]

    def match_rate(weights, select_region):
        monkeypatch.setattr(main_text, "best_subsequence", select_region)
        return sum(
            extract_page_text(page, weights) == text for page, text in pages
        ) / len(pages)

    assert match_rate(fitted_weights, best_of_all_regions) == 1
    assert match_rate(fitted_weights, lambda scores: (0, len(scores))) < 0.05
    assert match_rate(TokenWeights(), best_subsequence) < 0.05
