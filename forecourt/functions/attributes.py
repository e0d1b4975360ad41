"""Parsers for a listing's ``name: value`` attribute block."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    get,
    lit,
    regexp_extract,
    regexp_substr,
    split,
)

from forecourt.config import DEFAULT_RULES, Rules
from forecourt.functions.text import strip_whitespace, title_case


def is_attribute_line(line_index: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the line at a zero-based index should be parsed. A blank line precedes each attribute."""
    return (line_index % 2 == 1) & (line_index < 2 * rules.attribute_slots)


def extract_attribute_lines(features: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Split the attribute block and return the lines to parse."""
    return F.filter(
        split(features, "\n"), lambda _, index: is_attribute_line(index, rules)
    )


def extract_attribute_value(lines: Column, marker: str) -> Column:
    """Concatenate the lines containing ``marker`` and extract the text between the first two colons."""
    matched_text = array_join(F.filter(lines, lambda line: line.contains(marker)), "")
    return strip_whitespace(get(split(matched_text, ":", 3), 1))


def parse_odometer(value: Column) -> Column:
    """Parse an odometer reading, returning 0 (unknown) if it is missing or malformed."""
    digits = regexp_substr(value, lit(r"\A[+-]?[0-9]{1,15}\z"))
    return coalesce(digits.cast("long"), lit(0))


def parse_cylinders(value: Column) -> Column:
    """Extract the count from a value like ``4 cylinders`` as a string; empty for ``other``."""
    return regexp_extract(value, "^[0-9]*", 0)


_PARSERS = {"odometer": parse_odometer, "cylinders": parse_cylinders}


def parse_attribute_columns(
    lines: Column, names: Iterable[str], rules: Rules = DEFAULT_RULES
) -> dict[str, Column]:
    """Return a parsed, normalized column for each attribute in ``names``."""
    markers = dict(rules.attribute_markers)
    return {
        name: _PARSERS.get(name, title_case)(
            extract_attribute_value(lines, markers[name])
        )
        for name in names
    }
