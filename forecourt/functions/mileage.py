"""Mileage extraction from listing text. A mileage of 0 means unknown throughout this module."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_substr, when

from forecourt.config import ACTUAL_MILEAGE, DEFAULT_RULES, ESTIMATED_MILEAGE, Rules


def extract_mileage_candidates(
    body: Column, rules: Rules = DEFAULT_RULES
) -> dict[str, Column]:
    """Return each extraction rule's mileage (null if no match), in descending order of priority."""

    def extract_first_number(pattern: str) -> Column:
        return regexp_substr(body, lit(pattern)).try_cast("long")

    four_digits = extract_first_number("[0-9]{4}")
    thousands = extract_first_number("[0-9](?<![0-9]{2})[0-9]*+(?=k)")
    return {
        "six_digits": extract_first_number("[0-9]{6}"),
        "five_digits": extract_first_number("[0-9]{5}"),
        "four_digits": when(four_digits > rules.latest_year_in_text, four_digits),
        "k_suffix": when(thousands < rules.thousands_below, thousands * 1000),
    }


def extract_mileage_from_text(body: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the mileage from the highest-priority matching rule, or 0 if none matches."""
    return coalesce(*extract_mileage_candidates(body, rules).values(), lit(0))


def text_mileage_rule(body: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the name of the rule used by ``extract_mileage_from_text``, or ``none`` if the mileage is unknown."""
    rule_names = [
        when(miles > 0, name).when(miles == 0, "none")
        for name, miles in extract_mileage_candidates(body, rules).items()
    ]
    return coalesce(*rule_names, lit("none"))


def scale_mileage(miles: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Multiply small mileages by 1,000, since sellers write 85 for 85,000."""
    return miles * when(miles < rules.thousands_below, 1000).otherwise(1)


def resolve_mileage(
    stated_miles: Column, extracted_miles: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return the stated mileage in miles, falling back to the value extracted from the text."""
    return scale_mileage(
        when(stated_miles != 0, stated_miles).otherwise(extracted_miles), rules
    )


def mileage_flag(odometer: Column) -> Column:
    """Label the mileage as estimated if the odometer is 0 (unknown), otherwise as actual."""
    return when(odometer == 0, ESTIMATED_MILEAGE).otherwise(ACTUAL_MILEAGE)
