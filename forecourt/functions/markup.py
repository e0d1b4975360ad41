"""Linear-time HTML parser that tolerates malformed markup.

This module runs inside the Arrow UDFs in ``forecourt.functions.pages``. It imports only the
standard library, so it can be serialized and sent to executors with them.
"""

import re
from bisect import bisect_right
from functools import cached_property
from html import unescape
from html.entities import html5

# HTML elements that never have content.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_VALUE = r""""[^"]*+"?|'[^']*+'?|[^\s>]*+"""
_TAG_BODY = rf"(?:[^>=]++|=\s*+(?:{_VALUE}))*+"
_MARKUP = re.compile(
    rf"""<(?:
        (?!(?:script|style)[\s/>]) (/?[a-z][^\s/>]*+) ({_TAG_BODY}) >
      | !-- (?: -?> | .*? (?: --!?> | \Z ) )
      | script(?=[\s/>]) {_TAG_BODY} > .*? (?: </script(?=[\s/>]) [^>]*+ >? | \Z )
      | style(?=[\s/>]) {_TAG_BODY} > .*? (?: </style(?=[\s/>]) [^>]*+ >? | \Z )
      | /?[a-z] .*
      | [!?/] [^>]*+ >?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(rf"([^\s/=]++)(?:\s*+=\s*+({_VALUE}))?", re.ASCII)
_ENTITY = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([0-9a-zA-Z]+[;=]?))")
_OVERLONG_NUMBER = re.compile(r"&#([0-9]{8,})")


class ParsedPage:
    """An HTML page parsed into a flat list of tags. Elements are identified by their start tag's index.

    Comments, scripts, styles, declarations and a truncated final tag produce no elements or text.
    An unclosed element ends with its parent or at the end of the page.
    """

    def __init__(self, html: str):
        tokens = _MARKUP.split(html)
        self._texts = tokens[0::3]
        self._tags = [tag.lower() if tag else "" for tag in tokens[1::3]]
        self._bodies = tokens[2::3]
        self._found: dict[tuple[str, ...], list[int]] = {}

    def find(self, selector: tuple[str, ...]) -> list[int]:
        """Return the elements matching ``selector`` in document order.

        A single class name matches any of an element's classes; all other values must match exactly.
        """
        if selector not in self._found:
            tag_name, *attr_filter = selector
            matches = [i for i, tag in enumerate(self._tags) if tag == tag_name]
            if attr_filter:
                matches = [
                    i
                    for i in matches
                    if self._bodies[i]
                    and _attribute_matches(self._bodies[i], *attr_filter)
                ]
            self._found[selector] = matches
        return self._found[selector]

    def first(self, selector: tuple[str, ...], parent: int | None = None) -> int | None:
        """Return the first matching element, or None. If ``parent`` is given, search only its descendants."""
        matches = self.find(selector)
        if parent is None:
            return matches[0] if matches else None
        index = bisect_right(matches, parent)
        return (
            matches[index]
            if index < len(matches) and matches[index] < self._ends[parent]
            else None
        )

    def text(self, element: int | None) -> str | None:
        """Return an element's text content, with entities decoded and whitespace preserved."""
        if element is None:
            return None
        texts = self._texts[element + 1 : self._ends[element] + 1]
        raw_text = "".join(texts)
        return "".join(map(_decode_entities, texts)) if "&" in raw_text else raw_text

    def attribute(self, element: int | None, name: str) -> str | None:
        """Return an attribute's decoded value, using the last occurrence if it is duplicated."""
        return None if element is None else _get_attribute(self._bodies[element], name)

    @cached_property
    def _ends(self) -> list[int]:
        """Index of the tag that closes each element."""
        tags, bodies = self._tags, self._bodies
        end_indices = [len(tags)] * len(tags)
        open_elements: list[int] = []
        open_counts = dict.fromkeys(tags, 0)
        for i, tag in enumerate(tags):
            if not tag or tag in _VOID:
                end_indices[i] = i
            elif tag[0] == "/":
                name, closed_tag = tag[1:], None
                while closed_tag != name and open_counts.get(name):
                    start = open_elements.pop()
                    end_indices[start], closed_tag = i, tags[start]
                    open_counts[closed_tag] -= 1
            elif bodies[i] and bodies[i][-1] == "/" and _is_self_closing(bodies[i]):
                end_indices[i] = i
            else:
                open_elements.append(i)
                open_counts[tag] += 1
        return end_indices


def _get_attribute(tag_body: str, name: str) -> str | None:
    for key, value in reversed(_ATTRIBUTE.findall(tag_body)):
        if key.lower() == name:
            value = value[1:-1] if value.startswith(('"', "'")) else value
            return (
                _ENTITY.sub(_decode_attribute_entity, value) if "&" in value else value
            )
    return None


def _attribute_matches(tag_body: str, name: str, expected: str) -> bool:
    if expected not in tag_body and "&" not in tag_body:
        return False
    value = _get_attribute(tag_body, name) or ""
    return value == expected or (name == "class" and expected in value.split())


def _is_self_closing(tag_body: str) -> bool:
    """Check for a trailing slash that is not part of an unquoted attribute value."""
    return _ATTRIBUTE.sub(" ", tag_body).endswith("/")


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric entities to avoid Python's int conversion limit; eight digits already exceed the Unicode range.
    return unescape(
        _OVERLONG_NUMBER.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode a numeric entity or an exact entity name, leaving query strings like ``?a=1&copy=2`` intact."""
    return (
        _decode_entities(entity[0])
        if entity[1] is None or entity[1] in html5
        else entity[0]
    )
