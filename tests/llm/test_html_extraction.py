"""HTML extraction tests. The pages defined here are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.frames import read_table
from starloom.llm.html_extraction import (
    find_max_subarray,
    extract,
    fit_weights,
    main_text,
    weights_from_counts,
)
from tests.helpers import create_df
from tests.llm.helpers import (
    collect_sorted,
    generate_text,
    read_column,
    with_conflicting_columns,
)

ONE = generate_text(1, 40)
TWO = generate_text(2, 30)
NOISE = generate_text(3, 90)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Title {ONE} {TWO}"
LINKS = "<ul>" + '<li><a href="/x">Some other page</a></li>' * 12 + "</ul>"
PAGES = {
    "landmarks": (
        f"<header>{NOISE}</header><main>{BODY}</main><aside><p>{NOISE}</aside><footer>x</footer>",
        TEXT,
    ),
    "class names": (
        f'<body class="has-sidebar"><div id="cookieNotice">{NOISE}</div><div class="post tag-ads">{BODY}</div>'
        f"<section class='comments'><article><p>{NOISE}</p></article></section>",
        TEXT,
    ),
    "no hints": (
        f"<div><div>Site</div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div><div>&copy; Site</div>",
        TEXT,
    ),
    "unnamed notice and comments": (
        f'<div class="x1"><p>{TWO}</p></div><div class="x2">{BODY}</div><div class="x3">'
        + f"<div><div><a href=u>reader</a></div><div><p>{ONE}</p></div></div>" * 5,
        TEXT,
    ),
    "teasers": (
        f"<div>{BODY}</div><div><article><p>Read this one too</p></article></div>",
        TEXT,
    ),
    "further articles": (
        f"<article>{BODY}<article>{NOISE}</article></article><article>{NOISE}</article>",
        TEXT,
    ),
    "headline above the marker": (
        f'{LINKS}<h1>Title</h1><div class="entry-content"><p>{ONE}<p>{TWO}</div>x',
        TEXT,
    ),
    "a division for each paragraph": (
        f"{LINKS}<div><div>{ONE}</div><div>{TWO}</div></div>",
        f"{ONE} {TWO}",
    ),
    "table layout": (
        f"<table><tr><td>{LINKS}<td>{BODY}<tr><td><a href=x>Imprint</a></table>",
        TEXT,
    ),
    "advert inside": (
        f'<div><h1>Title</h1><p>{ONE}<div class="ad"><p>Buy{LINKS}</div><p>{TWO}</div>',
        TEXT,
    ),
    "article header": (
        f"<article><header><h1>Title</h1></header><p>{ONE}<form>Mail</form><p>{TWO}</article>x",
        TEXT,
    ),
    "hinted section": (
        f"<article>{BODY}<section id=related-work><p>{NOISE}</p><div class=ad>Buy</div></section></article>",
        f"{TEXT} {NOISE}",
    ),
    "hinted section, unmarked": (
        f"<div>{BODY}<section id=related-work><p>{NOISE}</p></section></div>",
        f"{TEXT} {NOISE}",
    ),
    "hinted heading": (
        f"<article>{BODY}<h2 id=social-impact>Social impact</h2><p>{NOISE}</article>",
        f"{TEXT} Social impact {NOISE}",
    ),
    "hinted article": (
        f'<div>Site</div><article class="social-policy">{BODY}</article><div>x</div>',
        TEXT,
    ),
    "hinted wrapper": (
        f'<div>Site</div><div class="content-sidebar-wrap"><div>{BODY}</div>{LINKS}</div>',
        TEXT,
    ),
    "long text under a plain hint": (
        f"<article>{BODY}<section id=cookies><p>{NOISE}<p>{NOISE}</section></article>",
        f"{TEXT} {NOISE} {NOISE}",
    ),
    "hinted furniture in an article": (
        f"<article>{BODY}<div class=related-posts><h3 id=related>More</h3>{LINKS * 9}</div><p class=share-it>Share</p>"
        f"<div role=complementary>{NOISE * 3}</div><div id=comments>{f'<p class=comment>{ONE}</p>' * 9}</div>",
        TEXT,
    ),
    "unclosed menu": (f"<nav>{LINKS}<ARTICLE>{BODY}</ARTICLE><footer>x", TEXT),
    "hidden text": (
        f"<article><!-- <p>x --><script>'</p>x'</script>{BODY}<p hidden>x</p><style>x",
        TEXT,
    ),
    "references": (
        "<article>a&amp;b &lt;i&gt; &#233;&#xE9;&nbsp;&amp;amp; 1 < 2</article>",
        "a&b <i> éé &amp; 1 < 2",
    ),
    "inline and blocks": (
        '<article>un<b title="a>b">bro</b>ken<br>next\n\t line<p></p>end',
        "unbroken next line end",
    ),
    "only furniture": (
        f"<title>x</title><nav>{LINKS}</nav><article></article><footer>{NOISE}</footer>",
        "",
    ),
    "plain text": (" just  text ", "just text"),
    "deep nesting": (
        f"{'<div>' * 50_000}{BODY}{'</span>' * 50_000}{'<a ' * 50_000}",
        TEXT,
    ),
    "very long": (
        f"<article>{f'<p>{ONE}' * 10_000}&#{'9' * 5_000};",
        " ".join([ONE] * 10_000) + "�",
    ),
}


@pytest.fixture(scope="module", params=["learnt", "priors"])
def weights(request, spark, small_folder):
    pages_df = read_table(spark, small_folder, "pages")
    return (
        fit_weights(pages_df) if request.param == "learnt" else weights_from_counts({})
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_each_layout(weights, name):
    page, expected = PAGES[name]
    assert main_text(page, weights) == expected


@given(st.lists(st.integers(-5, 5)))
@settings(deadline=None, database=None)
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    assert sum(scores[start:end]) == max(
        sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1)
    )


def test_max_subarray_returns_first_span_on_tie():
    assert find_max_subarray([2, -9, 2]) == (0, 1)


def test_extracts_exact_article_text_from_sample_pages(spark, medium_folder):
    html_by_id = dict(
        zip(
            *(
                read_column(medium_folder, "pages", column)
                for column in ("page_id", "html")
            )
        )
    )
    rows = queries.page_texts(spark, medium_folder).collect()
    assert len(rows) == len(html_by_id)
    for row in rows:
        article = re.search(
            "<article>(.*)</article>", html_by_id[row.page_id], re.DOTALL
        )[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row.text, row.n_chars) == (expected, len(expected))


def test_fitted_weights_remove_boilerplate_from_unlabelled_pages(spark):
    boilerplate = f"<table><tr><td>{NOISE}</td></tr></table>"
    fitted_weights = fit_weights(
        create_df(
            spark, "html string", [f"<article>{BODY}</article>{boilerplate}"] * 300
        )
    )
    assert all(
        (weight < 0) == is_tag for (is_tag, _, _), weight in fitted_weights.items()
    )
    unlabelled_page = f"<div>{BODY}</div>{boilerplate}"
    assert main_text(unlabelled_page, weights_from_counts({})) == f"{TEXT} {NOISE}"
    assert main_text(unlabelled_page, fitted_weights) == TEXT


def test_handles_null_empty_and_duplicate_pages_and_conflicting_columns(spark):
    pages_df = with_conflicting_columns(
        create_df(spark, "n int, html string", enumerate([None, "", BODY, BODY])),
        "text",
    )
    rows = collect_sorted(extract(pages_df, fit_weights(pages_df)))
    assert [(row.text, row.words) for row in rows] == [
        (text, "mine") for text in ("", "", TEXT, TEXT)
    ]


def test_empty_input(spark):
    pages_df = create_df(spark, "html string", [])
    assert extract(pages_df, fit_weights(pages_df)).collect() == []
