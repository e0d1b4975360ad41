"""Simple, slow reference HTML parser built on the standard library, used to verify the fast parser."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

TERMS = ("miata", "mx-5", "mx5")


@dataclass
class Node:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Node | str"] = field(default_factory=list)

    def descendants(self, tag: str) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                if child.tag == tag:
                    yield child
                yield from child.descendants(tag)

    def having(self, tag: str, name: str, value: str) -> list["Node"]:
        return [
            node for node in self.descendants(tag) if node.attributes.get(name) == value
        ]

    def of_class(self, tag: str, class_name: str) -> list["Node"]:
        return [
            node
            for node in self.descendants(tag)
            if class_name in node.attributes.get("class", "").split()
        ]

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.path = [Node("")]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        node = Node(tag, {name: value or "" for name, value in attrs})
        self.path[-1].children.append(node)
        if tag not in ("br", "hr", "img", "meta"):
            self.path.append(node)

    def handle_endtag(self, tag: str) -> None:
        if any(node.tag == tag for node in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def parse(html: str | None) -> Node:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def extract_anchor_hrefs(html: str | None) -> list[str | None]:
    return [anchor.attributes.get("href") for anchor in parse(html).descendants("a")]


def extract_result_hrefs(html: str | None) -> list[str]:
    links_per_heading = [
        heading.having("a", "class", "result-title hdrlnk")
        for heading in parse(html).descendants("h2")
    ]
    return [
        links[0].attributes["href"]
        for links in links_per_heading
        if links and "href" in links[0].attributes
    ]


def extract_listing_fields(html: str) -> dict[str, str | None]:
    def get_first_text(nodes: list[Node]) -> str | None:
        return nodes[0].text() if nodes else None

    root = parse(html)
    attr_groups = root.of_class("p", "attrgroup")
    time_nodes = root.having("time", "class", "date timeago")
    return {
        "title": (
            get_first_text(list(attr_groups[0].descendants("span")))
            if attr_groups
            else None
        ),
        "price": get_first_text(root.of_class("span", "price")),
        "post_time": time_nodes[0].attributes.get("datetime") if time_nodes else None,
        "post_text": get_first_text(root.having("section", "id", "postingbody")),
        "features": get_first_text(attr_groups[1:]),
        "headline": get_first_text(root.having("span", "id", "titletextonly")),
    }


def get_planned_searches(pages: list[dict]) -> dict[tuple[int, str], tuple[str, str]]:
    """Map the (run_id, search URL) of each planned search to its (site, term)."""
    return {
        (row["run_id"], f"{site}search/cto?query={term}"): (site, term)
        for row in pages
        if row["kind"] == "directory"
        for site in extract_anchor_hrefs(row["html"])[8:424]
        if site is not None
        for term in TERMS
    }


def get_planned_results(pages: list[dict]) -> list[tuple[int, str, str]]:
    """Return (run_id, term, url) for every result of a planned search."""
    searches = get_planned_searches(pages)
    return [
        (row["run_id"], searches[row["run_id"], row["url"]][1], url)
        for row in pages
        if row["kind"] == "search" and (row["run_id"], row["url"]) in searches
        for url in extract_result_hrefs(row["html"])
    ]


def get_discovered_urls(pages: list[dict]) -> set[tuple[int, str]]:
    return {(run_id, url) for run_id, _, url in get_planned_results(pages)}


def raw_listings(pages: list[dict]) -> list[dict]:
    first_html_by_key = {}
    for row in sorted(pages, key=lambda row: row["fetch_id"]):
        if row["kind"] == "listing" and row["html"] is not None:
            first_html_by_key.setdefault((row["run_id"], row["url"]), row["html"])
    return [
        {"run_id": run_id, "url": url} | extract_listing_fields(html)
        for (run_id, url), html in first_html_by_key.items()
    ]


def extract_discovered_raw_listings(pages: list[dict]) -> list[dict]:
    discovered_keys = get_discovered_urls(pages)
    return [
        row
        for row in raw_listings(pages)
        if (row["run_id"], row["url"]) in discovered_keys
    ]
