"""Parse raw listings into observations with model year, location, attributes and mileage."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from forecourt.config import DEFAULT_RULES, Rules
from forecourt.functions import dates
from forecourt.functions.attributes import (
    parse_attribute_columns,
    extract_attribute_lines,
)
from forecourt.functions.fields import model_year, names_model
from forecourt.functions.mileage import resolve_mileage, extract_mileage_from_text
from forecourt.functions.text import strip_boilerplate
from forecourt.operators.places import with_location
from forecourt.operators.relational import first_per_key
from forecourt.sources.schemas import PREPARED

STORED_ATTRIBUTES = ("condition", "transmission", "title_status", "odometer")


def deduplicate_ads(raw_listings: DataFrame) -> DataFrame:
    """Deduplicate raw listings by run and URL."""
    return first_per_key(raw_listings, ["run_id", "url"], ["run_id"])


def is_tracked_model(rules: Rules = DEFAULT_RULES) -> Column:
    """Whether the title or the url names the model. Searches also return ads that only mention it."""
    return names_model(col("title"), rules) | names_model(col("url"), rules)


def is_usable(rules: Rules = DEFAULT_RULES) -> Column:
    """Check that an ad is for the tracked model and has a model year in its title."""
    return is_tracked_model(rules) & model_year(col("title"), rules).isNotNull()


def get_usable_ads(raw_listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return deduplicated usable ads, filtering first to reduce the shuffle."""
    return deduplicate_ads(raw_listings.filter(is_usable(rules)))


def with_attributes(
    ads: DataFrame, attribute_names: Iterable[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse the given attributes from the ``features`` block into separate columns."""
    return (
        ads.withColumn("_lines", extract_attribute_lines(col("features"), rules))
        .withColumns(parse_attribute_columns(col("_lines"), attribute_names, rules))
        .drop("_lines")
    )


def parse_ads(ads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``year``, the stored attributes and ``stated_miles``, clean ``post_text`` and resolve ``odometer``.

    Mileage is extracted from the text only when the seller did not provide it as an attribute.
    """
    parsed = with_attributes(ads, STORED_ATTRIBUTES, rules).withColumns(
        {
            "year": model_year(col("title"), rules),
            "post_text": strip_boilerplate(col("post_text"), rules),
            "stated_miles": col("odometer"),
        }
    )
    text_mileage = extract_mileage_from_text(col("post_text"), rules)
    return parsed.withColumn(
        "odometer", resolve_mileage(col("stated_miles"), text_mileage, rules)
    )


def prepare_listings(
    ads: DataFrame, sheet: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one observation per usable raw listing. ``ads`` must already be deduplicated."""
    return with_location(parse_ads(ads.filter(is_usable(rules)), rules), sheet).select(
        PREPARED.names
    )


def compute_relevance(ads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Where each ad names the model, and its year from the title or else from the headline."""
    years = {source: model_year(col(source), rules) for source in ("title", "headline")}
    return ads.select(
        "run_id",
        "url",
        *[
            names_model(col(name), rules).alias(f"in_{name}")
            for name in ("title", "url", "headline")
        ],
        coalesce(*years.values()).alias("year"),
        coalesce(
            *[when(year.isNotNull(), source) for source, year in years.items()]
        ).alias("year_source"),
    )


def with_date_parts(ads: DataFrame) -> DataFrame:
    """Parse ``post_date`` from ``post_time`` and add its weekday (``day``) and ``month`` names."""
    date = col("post_date")
    return ads.withColumn("post_date", dates.post_date(col("post_time"))).withColumns(
        {"day": dates.weekday_name(date), "month": dates.month_name(date)}
    )
