"""Extract raw text fields from captured listing pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.config import DEFAULT_RULES, LISTING_PAGE, Rules
from forecourt.functions.pages import extract_listing_fields
from forecourt.operators.discovery import filter_captures_with_html, discover_listings
from forecourt.operators.relational import first_per_key
from forecourt.operators.skew import repartition_small_input


def extract_listings(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Extract one raw listing per run and URL, using the lowest ``fetch_id`` with non-null HTML.

    Deduplication runs after parsing. Duplicates are rare, and this order shuffles six short
    strings instead of full HTML pages.
    """
    parsed = (
        repartition_small_input(
            filter_captures_with_html(pages, LISTING_PAGE), "fetch_id"
        )
        .withColumn("fields", extract_listing_fields(col("html"), rules))
        .select("fetch_id", "run_id", "url", "fields.*")
    )
    return first_per_key(parsed, ["run_id", "url"], ["fetch_id"])


def extract_discovered_listings(
    pages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the raw listings discovered by a search in the same run."""
    return extract_listings(pages, rules).join(
        discover_listings(pages, rules), ["run_id", "url"], "left_semi"
    )
