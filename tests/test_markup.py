"""Tests for the HTML parser. The malformed markup is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.functions.markup import ParsedPage
from tests import plain_html


def extract_texts(html: str, *selector: str) -> list[str]:
    page = ParsedPage(html)
    return [page.text(element) for element in page.find(selector)]


def extract_hrefs(html: str) -> list[str | None]:
    page = ParsedPage(html)
    return [page.attribute(anchor, "href") for anchor in page.find(("a",))]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<a href=x><A HREF='y'><a\nhref = \" z \">", ["x", "y", " z "]),
        ("<a><a name=top><a href><a href=''>", [None, None, "", ""]),
        ("<a href=first href=last>", ["last"]),
        ('<a data-href=no title="href=no > <a href=no>" href=yes>', ["yes"]),
        ("<abbr href=no><article><a href=/path/>", ["/path/"]),
        ('<a href="?a=1&amp;b=&#50;&copy=3&region=4">', ["?a=1&b=2&copy=3&region=4"]),
        (
            "<!-- <a href=no> --><script>'<a href=no>'</script><STYLE><a href=no></Style ><a href=yes>",
            ["yes"],
        ),
        (
            "<script><!--</script><a href=yes><!-- <script> --><a href=too>",
            ["yes", "too"],
        ),
        ("<a href=yes><!-- never closed <a href=no>", ["yes"]),
        ("<a href=yes><script>never closed <a href=no>", ["yes"]),
        ('<a href=yes><a href="cut off', ["yes"]),
    ],
)
def test_extracts_hrefs(html, expected):
    assert extract_hrefs(html) == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p> a <b>b</b><br>\n&lt;c&gt;&nbsp;</p>after", [" a b\n<c>\u00a0"]),
        ("<div><p>open</div>after", ["open"]),
        ("<p>one<p>two", ["onetwo", "two"]),
        ("<p>a</b></br>b</p>", ["ab"]),
        ("<p/>outside<p id=x/>inside", ["", "inside"]),
        ("<p>a<!-- no --><script>no</script><style>no</style>b</p>", ["ab"]),
        ("<p>1 < 2 <3 &amp;amp; &<b></b>amp;</p>", ["1 < 2 <3 &amp; &amp;"]),
        ("<p>a<![if x]><?php ?>b<span", ["ab"]),
        ("<p>&#" + "0" * 5_000 + "65;&#" + "9" * 5_000 + ";</p>", ["A\ufffd"]),
    ],
)
def test_extracts_text(html, expected):
    assert extract_texts(html, "p") == expected


def test_single_class_matches_any_token_but_multiple_classes_require_exact_match():
    html = '<i class="a b">1</i><i class="b a">2</i><i class="a-b">3</i><i class=&#97;>4</i><i id="a b">5</i>'
    assert extract_texts(html, "i", "class", "a") == ["1", "2", "4"]
    assert extract_texts(html, "i", "class", "a b") == ["1"]
    assert extract_texts(html, "i", "id", "a") == []


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        '<a x="',
        "<!--",
        "<script>",
        "<script ",
        "</b>",
        "<h2>",
        "<h2></b>",
        "<",
        "&#",
    ],
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    page = ParsedPage("<p>" + piece * 100_000)
    page.text(page.first(("p",)))
    assert all(page.first(("a",), heading) is None for heading in page.find(("h2",)))
    assert time.process_time() - start_time < 5


FRAGMENTS = [
    *[
        f"<{slash}{tag}>"
        for tag in ("p", "span", "DIV", "a", "br")
        for slash in ("", "/")
    ],
    "<span/>",
    "<a href='x>y' class=\"z\">",
    "<A HREF=u&amp;v>",
    "<!-- <p> -->",
    "<script>var p = '<p>';</script>",
    "<style>p > a {}</style>",
    "<!DOCTYPE html>",
    "text ",
    "\n",
    "&eacute;&#36;&lt;",
    " < ",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_matches_standard_library_parser(html):
    page = ParsedPage(html)
    root = plain_html.parse(html)
    assert extract_hrefs(html) == plain_html.extract_anchor_hrefs(html)
    for tag in ("p", "span", "div"):
        assert extract_texts(html, tag) == [
            node.text() for node in root.descendants(tag)
        ]
        first_spans = [
            next(node.descendants("span"), None) for node in root.descendants(tag)
        ]
        actual = [
            page.text(page.first(("span",), element)) for element in page.find((tag,))
        ]
        assert actual == [span and span.text() for span in first_spans]
