import html
import itertools
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarelens.frames import create_local_dataframe
from rarelens.llm import queries
from rarelens.llm.block_features import BlockFeatures
from rarelens.llm.main_text import Weights, extract_main_text, fit_weights, minimum_cut
from tests.llm.layouts import Layout

LONG_SENTENCE = "The river rose through the night, and by morning the lower town stood in a metre of water."
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "Sport")
)
PLAIN_PAGE = f"<ul>{MENU}</ul><div><p>{LONG_SENTENCE}<p>Later<p>{LONG_SENTENCE} {LONG_SENTENCE}</div><div><p>Imprint</div>"

# Maps each test case to its synthetic HTML and expected main text.
PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "only a menu": (f"<ul>{MENU}</ul>", ""),
    "furniture around and inside": (
        f"<title>T</title><header><h1>Daily</h1></header><nav>{MENU}</nav>"
        f'<div id="cookie-notice">{LONG_SENTENCE}</div><main><article><header><h1>Flood</h1></header>'
        f"<p>{LONG_SENTENCE}<div class='ad wide'>{LONG_SENTENCE}</div><p>Yes.</p><form><p>{LONG_SENTENCE}</form>"
        f'<section class="comments"><article><p>{LONG_SENTENCE}</article></section></article></main>'
        f"<aside>{LONG_SENTENCE}</aside><footer>{LONG_SENTENCE}</footer>",
        f"Flood\n{LONG_SENTENCE}\nYes.",
    ),
    "references and white space": (
        "<ARTICLE><p> a &amp;\n b&#233;<b>c</b> &lt;p&gt; 1 < 2<br>next</p></ARTICLE>",
        "a & béc <p> 1 < 2\nnext",
    ),
    "unseen parts": (
        '<article><p title="a>b">one<script>x="</p><p>no"</script><!-- <p>no --> two</p>'
        '<style>p{}</style><p hidden>no<div style="display: none"><div>no</div>no</div>'
        "<button>no</button><svg/><p>three",
        "one two\nthree",
    ),
    "a page-wide form": (
        f"<form><nav>{MENU}</nav><h1>Flood</h1><p>{LONG_SENTENCE}",
        f"Flood\n{LONG_SENTENCE}",
    ),
    "no semantic markup": (
        PLAIN_PAGE,
        f"{LONG_SENTENCE}\nLater\n{LONG_SENTENCE} {LONG_SENTENCE}",
    ),
    "stray and cut tags": (
        f"</div><article><p>{LONG_SENTENCE}</span></li><a href='x",
        LONG_SENTENCE,
    ),
    "a wrapper named after its sidebar": (
        f'<div class="layout has-sidebar"><article><h2>Flood</h2><p>{LONG_SENTENCE}</article></div>',
        f"Flood\n{LONG_SENTENCE}",
    ),
    "an article named after its category": (
        f'<h1>Flood</h1><article class="post category-social"><p>{LONG_SENTENCE}<p>Yes.</article>',
        f"Flood\n{LONG_SENTENCE}\nYes.",
    ),
    "a body named after its buttons": (
        f'<h1>Flood</h1><div class="entry-content share-enabled"><p>{LONG_SENTENCE}</div>',
        f"Flood\n{LONG_SENTENCE}",
    ),
    "sections named after their subject": (
        f'<article><h1>Flood</h1><h2 id="social-impact">Impact</h2><p>{LONG_SENTENCE}'
        f'<section id="related-work"><h2>Related work</h2><p>{LONG_SENTENCE}</section></article>',
        f"Flood\nImpact\n{LONG_SENTENCE}\nRelated work\n{LONG_SENTENCE}",
    ),
    "inline elements": (
        '<article><p>It rose to <span class="share-price">42 dollars</span> on <svg><g>x</g></svg>'
        ' Monday <span class="social">too</span>.</p><span class="ad">Buy now.</span></article>',
        "It rose to 42 dollars on Monday too.",
    ),
    "compound names": (
        f'<div class="cookieBanner"><p>{LONG_SENTENCE}</div><article><h1>Flood</h1><p>{LONG_SENTENCE}'
        f'<ol class="commentlist"><li>{LONG_SENTENCE}</ol><div id="userComments">{LONG_SENTENCE}</div></article>',
        f"Flood\n{LONG_SENTENCE}",
    ),
    "comments that outweigh a story without a heading": (
        f'<article><p>{LONG_SENTENCE}</article><div id="comments"><h2>Comments</h2><p>{LONG_SENTENCE}<p>{LONG_SENTENCE}</div>',
        LONG_SENTENCE,
    ),
    "comments known only by their shape": (
        f"<div class=a><h1>Flood</h1><p>{LONG_SENTENCE}<p>{LONG_SENTENCE}</div><div class=b>"
        + f"<div class=c><div class=d>Jo, 12:30</div><p>{LONG_SENTENCE} {LONG_SENTENCE}</div>"
        * 3,
        f"Flood\n{LONG_SENTENCE}\n{LONG_SENTENCE}",
    ),
    "very long": ("<article>" + "<p>Go on." * 20_000, "\n".join(["Go on."] * 20_000)),
    "very deep": ("<article>" + "<div>" * 20_000 + LONG_SENTENCE, LONG_SENTENCE),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, page, "stale", 1) for name, (page, _) in PAGES.items()] * 2
    pages_df = create_local_dataframe(
        spark, rows, "name string, html string, text string, _result int"
    )
    return extract_main_text(pages_df).select("name", "text", "_result").collect()


@pytest.mark.parametrize("name", PAGES)
def test_extracts_expected_main_text(extracted, name):
    assert [row[1:] for row in extracted if row.name == name] == [
        (PAGES[name][1], 1)
    ] * 2


def test_short_line_is_kept_only_with_smoothing(spark):
    pages_df = create_local_dataframe(spark, [(PLAIN_PAGE,)], "html string")
    feature_weights = BlockFeatures(*[0] * len(BlockFeatures._fields))._replace(
        log_length=3, link_share=-6
    )
    assert "Later" in extract_main_text(pages_df, Weights(feature_weights)).first().text
    assert (
        "Later"
        not in extract_main_text(pages_df, Weights(feature_weights, 0, 0)).first().text
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_minimum_cut_finds_lowest_cost_labelling(terminals, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(t) for t, label in zip(terminals, labels) if (t > 0) != label
        )
        return unary_cost + sum(c for a, b, c in edges if labels[a] != labels[b]), sum(
            labels
        )

    expected = min(itertools.product([False, True], repeat=7), key=compute_cost)
    assert minimum_cut(terminals, edges) == list(expected)


def test_extracts_article_text_from_sample_pages(spark, small_tables):
    expected = {}
    for page in spark.read.parquet(f"{small_tables}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page.page_id] = (page.url, text, len(text))
    actual = queries.page_main_texts(spark, small_tables).collect()
    assert {row.page_id: (row.url, row.text, row.n_chars) for row in actual} == expected


def test_word_precision_and_recall_on_held_out_layouts(spark):
    # The default weights were fitted on the seeds below 600.
    layouts = [Layout(seed) for seed in range(1000, 1300)]
    rows = [(layout.style, *layout.page()) for layout in layouts]
    result_df = extract_main_text(
        create_local_dataframe(spark, rows, "style string, html string, truth string")
    )
    totals = Counter()
    for style, *texts in result_df["style", "text", "truth"].collect():
        actual_counts, expected_counts = (Counter(text.split()) for text in texts)
        totals.update(
            {
                (style, "kept"): actual_counts.total(),
                (style, "true"): expected_counts.total(),
            }
        )
        totals[style] += (actual_counts & expected_counts).total()
    for style in ("semantic", "named", "opaque"):
        assert totals[style] > 0.98 * max(totals[style, "kept"], totals[style, "true"])


def test_fit_weights_learns_custom_content_labels(spark, small_tables):
    pages_df = spark.read.parquet(f"{small_tables}/pages.parquet")
    # These labels leave out the headline, which the default classifier keeps.
    labelled_df = extract_main_text(pages_df).selectExpr(
        "page_id", "html", r"regexp_replace(text, '^.*\\n', '') AS text"
    )
    weights = fit_weights(labelled_df.filter("page_id % 2 = 0"))
    held_out_df = labelled_df.filter("page_id % 2 = 1").withColumnRenamed(
        "text", "expected"
    )
    assert all(
        row.text == row.expected
        for row in extract_main_text(held_out_df, weights).collect()
    )
