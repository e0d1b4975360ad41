"""Business rules: the tracked car model, page selectors and validation thresholds."""

import json
from dataclasses import dataclass
from pathlib import Path

# An element is selected by tag alone, or by tag, attribute name and attribute value.
Selector = tuple[str] | tuple[str, str, str]

# Labels written to the finished and dashboard tables.
ACTUAL_MILEAGE = "Actual Mileage"
ESTIMATED_MILEAGE = "Estimated Mileage"
ACTUAL_CONDITION = "Actual"
ESTIMATED_CONDITION = "Estimated"
ACTIVE_LINK = "Active Link"
INACTIVE_LINK = "Inactive Link"
YES = "Yes"
NO = "No"

# HTTP status codes that determine whether a listing is active.
HTTP_OK = 200
HTTP_NOT_FOUND = 404

# Page types captured by the crawler.
DIRECTORY_PAGE = "directory"
SEARCH_PAGE = "search"
LISTING_PAGE = "listing"
PAGE_KINDS = (DIRECTORY_PAGE, SEARCH_PAGE, LISTING_PAGE)

# Validation status of captures that downstream jobs may use.
ACCEPTED = "accepted"


@dataclass(frozen=True)
class Rules:
    """Settings specific to a car model and page layout."""

    # Lowercase model names, used both as search terms and as the relevance filter.
    keywords: tuple[str, ...] = ("miata", "mx-5", "mx5")

    # First and last anchor positions of the domestic sites on the directory page.
    site_positions: tuple[int, int] = (8, 423)
    search_path: str = "search/cto?query="

    # Selectors and text markers for parsing search and listing pages.
    result_heading: Selector = ("h2",)
    result_link: Selector = ("a", "class", "result-title hdrlnk")
    next_page_text: str = "next"
    attribute_group: Selector = ("p", "class", "attrgroup")
    title_in_group: Selector = ("span",)
    price_element: Selector = ("span", "class", "price")
    time_element: Selector = ("time", "class", "date timeago")
    body_element: Selector = ("section", "id", "postingbody")
    headline_element: Selector = ("span", "id", "titletextonly")
    boilerplate: str = "QR Code Link to This Post"

    # Maximum number of attribute lines to parse, and the keyword that identifies each attribute's line.
    attribute_slots: int = 11
    attribute_markers: tuple[tuple[str, str], ...] = (
        ("condition", "condition"),
        ("cylinders", "cylinders"),
        ("drive", "drive"),
        ("fuel", "fuel"),
        ("transmission", "transmission"),
        ("title_status", "title"),
        ("odometer", "odometer"),
        ("paint", "color"),
        ("size", "size"),
        ("vehicle_type", "type"),
    )

    # Two-digit years below this are in the 2000s.
    century_pivot: int = 20
    # Four-digit numbers up to this value are treated as years, not mileages.
    latest_year_in_text: int = 2030
    # Mileages below this value are interpreted as thousands of miles.
    thousands_below: int = 999

    # Price bounds are exclusive; year bounds are inclusive.
    price_bounds: tuple[int, int] = (1_000, 100_000)
    year_bounds: tuple[int, int] = (1990, 2021)
    excluded_condition: str = "New"

    # Label, first and last model year of each generation.
    generations: tuple[tuple[str, int, int], ...] = (
        ("NA", 1989, 1998),
        ("NB", 1999, 2004),
        ("NC", 2005, 2015),
        ("ND", 2016, 2021),
    )

    # Mappings from seller-provided values to normalized categories.
    transmission_recodes: tuple[tuple[str, str], ...] = (("Other", "Automatic"),)
    condition_recodes: tuple[tuple[str, str], ...] = (
        ("Salvage", "Fair"),
        ("Like New", "Excellent"),
    )

    # Hardtop keywords, matched as case-sensitive substrings (including inside words).
    hardtop_spellings: tuple[str, ...] = (
        "hardtop",
        "Hardtop",
        "RF",
        "rf",
        "PHRT",
        "phrt",
        "hard top",
        "Hard top",
        "Hard Top",
    )

    @classmethod
    def from_json(cls, path: str) -> "Rules":
        """Load rules from a local JSON file, using defaults for omitted fields."""
        overrides = json.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            **{name: _lists_to_tuples(value) for name, value in overrides.items()}
        )


def _lists_to_tuples(value: object) -> object:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


DEFAULT_RULES = Rules()
