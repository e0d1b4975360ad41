"""Expressions for parsing and labelling listing fields."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_substr,
    sha2,
    split,
    struct,
    to_json,
    translate,
    unhex,
    when,
)

from forecourt import config
from forecourt.config import DEFAULT_RULES, Rules


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of ``phrases`` (case-sensitive); false for null."""
    return coalesce(reduce(or_, map(text.contains, phrases), lit(False)), lit(False))


def names_model(text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether ``text`` mentions the tracked car model (case-insensitive)."""
    return contains_any(lower(text), rules.keywords)


def parse_leading_int(text: Column) -> Column:
    """Parse the leading digits of ``text`` as an int; null if there are none or the value overflows."""
    return regexp_substr(text, lit("^[0-9]+")).try_cast("int")


def expand_year(year: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Expand a two-digit year to four digits."""
    return year + when(year < rules.century_pivot, 2000).when(
        year < 100, 1900
    ).otherwise(0)


def model_year(title: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Parse the model year from the start of a title such as ``99 roadster``."""
    return expand_year(parse_leading_int(title), rules)


def url_host(url: Column) -> Column:
    """Extract the host (the third ``/``-separated part) from a URL, preserving case and port."""
    return get(split(url, "/", 4), 2)


def parse_price(price: Column) -> Column:
    """Parse a price such as ``$6,500`` into whole dollars; null if it contains cents, a +/- sign or words."""
    digits = regexp_extract(translate(price, "$,", ""), r"\A *+([0-9]{1,18}) *+\z", 1)
    return nullif(digits, lit("")).cast("long")


def recode(value: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    """Apply ``(old, new)`` replacements, leaving nulls and unmapped values unchanged."""
    return coalesce(*[when(value == old, new) for old, new in replacements], value)


def generation(year: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a model year to its generation label; null if no generation matches."""
    labels = [
        when(year.between(start, end), label) for label, start, end in rules.generations
    ]
    return coalesce(*labels, lit(None).cast("string"))


def condition_flag(stated_condition: Column) -> Column:
    """Label the condition as actual if the seller provided one, otherwise as estimated."""
    return when(stated_condition.isNull(), config.ESTIMATED_CONDITION).otherwise(
        config.ACTUAL_CONDITION
    )


def hardtop_flag(body: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return ``Yes`` if the listing body contains a hardtop keyword, otherwise ``No``."""
    return when(contains_any(body, rules.hardtop_spellings), config.YES).otherwise(
        config.NO
    )


def link_label(status: Column) -> Column:
    """Map an HTTP status code to an active or inactive link label; null if inconclusive."""
    return when(status == config.HTTP_OK, config.ACTIVE_LINK).when(
        status == config.HTTP_NOT_FOUND, config.INACTIVE_LINK
    )


def phone_number(body: Column) -> Column:
    """Extract the first hyphenated ten-digit phone number from the listing body, if any."""
    return regexp_substr(body, lit("[0-9]{3}-[0-9]{3}-[0-9]{4}"))


def fingerprint(*columns: Column | str) -> Column:
    """Hash the columns with SHA-256 to compare long values cheaply. Nulls compare equal."""
    return unhex(sha2(to_json(struct(*columns)), 256))
