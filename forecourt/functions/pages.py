"""Column expressions that extract data from HTML pages.

Spark has no built-in HTML functions, so these run as Python Arrow UDFs on executors. Each parses a page
once and returns null for null input.
"""

from collections.abc import Callable
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import array_compact, array_distinct, arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from forecourt.config import DEFAULT_RULES, Rules
from forecourt.functions import markup
from forecourt.functions.markup import ParsedPage
from forecourt.sources.schemas import PAGE_FIELDS, STRING, columns, optional

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)


def extract_anchor_hrefs(html: Column) -> Column:
    """Extract the href of every anchor in document order; null for anchors without one."""

    def extract(page: ParsedPage) -> list[str | None]:
        return [page.attribute(anchor, "href") for anchor in page.find(("a",))]

    return _parse_html_column(html, extract, ArrayType(STRING))


def extract_result_hrefs(html: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Extract listing URLs from a search page, using the first result link in each result heading."""
    return _parse_html_column(html, _make_result_parser(rules), ArrayType(STRING))


def extract_search_links(html: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Extract a struct of listing hrefs (``results``, see ``extract_result_hrefs``) and pagination hrefs (``next``)."""
    parse_results = _make_result_parser(rules)
    next_text = rules.next_page_text

    def extract(page: ParsedPage) -> dict[str, list[str]]:
        anchors = (
            anchor
            for anchor in page.find(("a",))
            if page.text(anchor).strip().lower() == next_text
        )
        hrefs = (page.attribute(anchor, "href") for anchor in anchors)
        return {
            "results": parse_results(page),
            "next": [href for href in hrefs if href is not None],
        }

    return _parse_html_column(
        html,
        extract,
        columns(
            optional("results", ArrayType(STRING)), optional("next", ArrayType(STRING))
        ),
    )


def _make_result_parser(rules: Rules) -> Callable[[ParsedPage], list[str]]:
    heading_selector = rules.result_heading
    link_selector = rules.result_link

    def extract(page: ParsedPage) -> list[str]:
        hrefs = (
            page.attribute(page.first(link_selector, heading), "href")
            for heading in page.find(heading_selector)
        )
        return [href for href in hrefs if href is not None]

    return extract


def resolve_hrefs(url: Column, hrefs: Column) -> Column:
    """Resolve ``hrefs`` against ``url`` into distinct absolute URLs, dropping any that cannot be resolved."""

    def resolve(base: str, href: str) -> str | None:
        try:
            resolved_url = urljoin(base, href)
            return resolved_url if urlsplit(resolved_url).scheme else None
        except ValueError:
            return None

    @arrow_udf(ArrayType(STRING))
    def resolve_all(base_urls: pa.Array, href_lists: pa.Array) -> pa.Array:
        pages = zip(base_urls.to_pylist(), href_lists.to_pylist(), strict=True)
        return pa.array(
            [[resolve(base, href) for href in links] for base, links in pages],
            pa.list_(pa.string()),
        )

    return array_distinct(array_compact(resolve_all(url, hrefs)))


def extract_listing_fields(html: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Extract a listing page's six text fields as a struct. Missing fields are null.

    The first attribute group contains the title and the second contains the features.
    """
    group = rules.attribute_group
    title = rules.title_in_group
    price = rules.price_element
    time = rules.time_element
    body = rules.body_element
    headline = rules.headline_element

    def extract(page: ParsedPage) -> dict[str, str | None]:
        title_group, features_group, *_ = *page.find(group), None, None
        return {
            "title": (
                None
                if title_group is None
                else page.text(page.first(title, title_group))
            ),
            "price": page.text(page.first(price)),
            "post_time": page.attribute(page.first(time), "datetime"),
            "post_text": page.text(page.first(body)),
            "features": page.text(features_group),
            "headline": page.text(page.first(headline)),
        }

    return _parse_html_column(html, extract, PAGE_FIELDS)


def _parse_html_column(
    html: Column, extract: Callable[[ParsedPage], object], return_type: DataType
) -> Column:
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def parse_pages(pages: pa.Array) -> pa.Array:
        # Parse each distinct page once per batch: duplicates compress so well that one task may receive millions.
        encoded = pages.dictionary_encode()
        values = [extract(ParsedPage(text)) for text in encoded.dictionary.to_pylist()]
        return pa.array(values, type=arrow_type).take(encoded.indices)

    return parse_pages(html)
