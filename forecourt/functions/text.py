"""Text cleaning and tokenization expressions."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring,
    transform,
    upper,
)

from forecourt.config import DEFAULT_RULES, Rules

# Punctuation removed (not replaced with a space) before tokenization.
DELETED_PUNCTUATION = "/(){}[]|@,;"


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    return regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0)


def title_case(text: Column) -> Column:
    """Capitalize each sequence of letters: ``4wd`` becomes ``4Wd`` and ``mid-size`` becomes ``Mid-Size``."""

    def capitalize(token: Column) -> Column:
        return concat(upper(substring(token, 1, 1)), lower(substr(token, lit(2))))

    return array_join(
        transform(regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0), capitalize), ""
    )


def strip_boilerplate(body: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Remove newlines and boilerplate from the listing body. Null becomes an empty string."""
    single_line = replace(coalesce(body, lit("")), lit("\n"))
    return replace(single_line, lit(rules.boilerplate))


def words(text: Column) -> Column:
    """Lowercase the text, remove ``DELETED_PUNCTUATION`` and split on Unicode whitespace."""
    normalized = regexp_replace(lower(text), f"[{re.escape(DELETED_PUNCTUATION)}]", "")
    return regexp_extract_all(normalized, lit(r"(?U)\S+"), 0)


def remove_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Remove ``stop_words`` from a token array, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(list(stop_words)))


def terms(text: Column) -> Column:
    """Extract terms for the text models: sequences of two or more letters, numbers or underscores."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}_]{2,}"), 0)
