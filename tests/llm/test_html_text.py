"""Tests for HTML-to-text rendering. All pages are synthetic, and malformed HTML is intentional."""

import time
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersieve.llm import queries
from ledgersieve.llm.html_text import extract_text, render_html
from tests.llm.corpus import with_conflicting_columns
from tests.support import values

LAYOUT_CASES = {
    "<h1>Head</h1><p>one\n  two <b> three</b>!<div>four</div>five": (
        "Head\n\none two three!\n\nfour\nfive"
    ),
    "<div><p></p><div> </div></div>a<br>b<br><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "x<pre>\n  if a:\n\n    b</pre>y": "x\n\n  if a:\n\n    b\n\ny",
    "a&nbsp;&nbsp;b &amp &lt;i&gt; &#x41; 1 < 2": "a  b & <i> A 1 < 2",
    "<blockquote>a<br>b</blockquote><dl><dt>term<dd>sense<dt>next</dl>": (
        "  a\n  b\n\nterm\n  sense\nnext"
    ),
    "<ul><li>a<ol start=9><li>b<br>c<li>d<li value=3>e</ol><li><li>f</ul>g": (
        "* a\n  9. b\n     c\n  10. d\n  3. e\n* f\n\ng"
    ),
    "<ol type=a start=26><li>x<li>y<li value=0>z": "z. x\naa. y\n0. z",
    "<ol type=I reversed><li>x<li>y<li value=1994>z": "III. x\nII. y\nMCMXCIV. z",
    "<nav style=display:flex><a>Home</a><a>Ab<b>out</b></a></nav>us": "Home About\nus",
    "<button>Yes</button><button>No</button><i style=display:inline-block>or</i>x": "Yes No or x",
    "<i style=display:flow-root>a</i>b<i style=display:table-cell>c</i>": "a\nb\nc",
    "<h1>one<h2>two</h1>three": "one\n\ntwo\n\nthree",
    "<b>a<p>b</b>c</p>d": "a\n\nbc\n\nd",
    '<a title="a > b" href=x>link</a><a href="cut off': "link",
    "<input type=SUBMIT value='Save &amp; go'><input type=hidden value=no>on": "Save & go on",
}
TABLE_CASES = {
    "<table><tr><th>Item<th>Qty<tr><td>Pineapple<td align=right>7</table>": (
        "Item       Qty\nPineapple    7"
    ),
    "<table><td>a<br>bbb<td>c<tr><td><td>d": "a    c\nbbb\n     d",
    "<table><tr><td rowspan=2>side<td colspan=2>wide cell<td>z<tr><td>x<td>y<td>z</table>": (
        "side  wide cell  z\n      x  y       z"
    ),
    "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>": (
        "a  b   c  f\n   dd  e"
    ),
    "<table><caption>Cap<tbody><tr><td>a</td>stray</tr></table>after": "Cap\nstray\na\n\nafter",
    "<div><table><td>a</div><td hidden>b<td>c</table>": "a  c",
    "<table><tr><td>a</td><table><td>b</table>c": "a\n\nb\n\nc",
    "<style>.r{display:table-row} .r span{display:table-cell}</style><div style=display:table>"
    "<div class=r><span>a</span><span>b</div><div class=r><span>ccc</span><span>d": (
        "a    b\nccc  d"
    ),
    "<div style=display:table><div style=display:table-cell>a<div style=display:table-cell>b": (
        "a\nb"
    ),
    "<table><td>東京<td>1<tr><td>Oslo<td>2<tr><td>e\u0301<td>3": "東京  1\nOslo  2\ne\u0301     3",
}
VISIBILITY_CASES = {
    '<head><title>T</title><script>w("</p><p>no")</script><meta a=b>yes<!-- <p>no -->': "yes",
    "<p hidden>no<p>yes<ul><li style='DISPLAY: none'>no<li>too</ul>": "yes\n\n* too",
    "<div style=visibility:hidden>no<b style='visibility: visible'>yes</b></div>": "yes",
    "<i class='a b'>no</i><i id=c>no</i><i class=d>yes</i><i class=b style=display:inline>!</i>"
    "<style>/* } */ .b, i#c {display:none} @media print {.d {display:none}}</style>": "yes!",
    "<details><summary>yes</summary>no</details><details open>too</details><dialog>no": "yes\ntoo",
    "<template><p>no</template><noscript>no</noscript><svg><title/><defs/></svg>yes": "yes",
    "<p aria-hidden=true data-hidden>yes<script>never closed": "yes",
    "<b hidden>no<p>no</b>yes</p>too": "yes\n\ntoo",
    "<a hidden><div>no<p>no</a>yes</div></a>too": "yes\n\ntoo",
}
CASCADE_CASES = {
    "<style>.b{display:none} .a{display:block}</style><p class='a b'>yes": "yes",
    "<style>#a{display:none} P.b{display:block}</style><p id=a class=b>no<p class=b>yes": "yes",
    "<style>.a.b{display:none}</style><p class='b a'>no<p class=a>yes": "yes",
    "<style>nav .a{display:none}</style><nav><p><i class=a>no</nav><i class=a>yes": "yes",
    "<style>div > i{display:none}</style><div><i>no</i><b><i>yes": "yes",
    "<style>i i{display:none}</style><i>yes<i>no": "yes",
    "<style>[lang='x'], [data-a]{display:none}</style><p lang=x>no<p data-a>no<p lang=y>yes": "yes",
    "<style>i{display:none !important}</style><i style=display:inline>no</i>yes": "yes",
    "<style>@layer a{@media screen{i{display:none} @media (width<9px){b{display:none}}}}</style>"
    "<i>no</i><b>yes": "yes",
    "<html class=a><style>.a > body.b i{display:none}</style><body class=b><i>no</i>yes": "yes",
    "<style>html{visibility:hidden} body{display:none}</style><body hidden>yes": "yes",
    "<style>p:empty, p::after, i + p, p[a^=b]{display:none}</style><p>yes": "yes",
}
PAGE_CASES = LAYOUT_CASES | TABLE_CASES | VISIBILITY_CASES | CASCADE_CASES
VISIBLE_TAGS = (
    "a b blockquote caption dd div h1 li ol p pre table tbody td tr ul".split()
)
DISPLAY_VALUES = "flex inline-block table table-cell table-row".split()
STYLED_TAGS = [
    "/div",
    "/table",
    "td",
    "tr",
    *(f"div style=display:{display}" for display in DISPLAY_VALUES),
]


@pytest.mark.parametrize("html", PAGE_CASES)
def test_renders_expected_text(html):
    assert render_html(html)[1] == PAGE_CASES[html]


@settings(max_examples=1000)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "/"]), st.sampled_from(VISIBLE_TAGS)),
        max_size=30,
    )
)
def test_renders_text_exactly_once_for_any_tag_order(tags):
    html = "".join(f"<{slash}{tag}>[{i}]" for i, (slash, tag) in enumerate(tags))
    text = render_html(html)[1]
    assert all(text.count(f"[{i}]") == 1 for i in range(len(tags)))


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(STYLED_TAGS), max_size=30))
def test_renders_text_exactly_once_for_any_display_style_order(tags):
    text = render_html("".join(f"<{tag}>[{i}]" for i, tag in enumerate(tags)))[1]
    assert all(text.count(f"[{i}]") == 1 for i in range(len(tags)))


@pytest.mark.parametrize(
    "piece",
    [
        "<b><p>x",
        "<ul><li>x",
        "x</i>",
        "x< ",
        "<td colspan=99>x",
        "<table><td>x",
        "x&#99",
    ],
)
def test_pathological_html_has_bounded_runtime_and_output_size(piece):
    start_time = time.process_time()
    text = render_html(piece * 10_000)[1]
    assert text.count("x") == 10_000 and len(text) < 5_000_000
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    "piece", ["<style>div div b{display:none}</style><div>x", "<b><div>x</b>"]
)
def test_repeated_css_rules_and_misnested_tags_have_bounded_runtime(piece):
    start_time = time.process_time()
    assert render_html(piece * 10_000)[1].count("x") == 10_000
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    long_page = f"<title> A &amp;\nB </title>{'<p>word' * 50_000}&#{'9' * 5000};"
    rows = [(None, None), (1, ""), (2, "plain"), (2, "plain"), (3, long_page)]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, html string")
    )
    assert values(extract_text(pages), "page_id", "title", "text") == [
        (None, "", ""),
        (1, "", ""),
        (2, "", "plain"),
        (2, "", "plain"),
        (3, "A & B", "\n\n".join(["word"] * 50_000) + "\N{REPLACEMENT CHARACTER}"),
    ]
    assert extract_text(pages.limit(0)).isEmpty()


class PlainTextParser(HTMLParser):
    """Reference parser that collects all body text using the standard library's tokenizer."""

    text, in_body = "", False

    def handle_starttag(self, tag, attributes):
        self.in_body |= tag == "body"

    def handle_data(self, data):
        self.text += data * self.in_body


def test_report_contains_all_text_from_complete_pages(spark, sample_source):
    pages = queries.read_table(spark, sample_source, "pages").filter(
        "html LIKE '%</html>'"
    )
    report = queries.page_texts(spark, sample_source).join(pages, "page_id").collect()
    assert len(report) > 100
    for row in report:
        parser = PlainTextParser()
        parser.feed(row.html)
        actual, expected = (
            "".join(result.text.replace("*", "").split()) for result in (row, parser)
        )
        assert actual == expected
