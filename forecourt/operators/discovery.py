"""Discover listing URLs from each run's site directory and search results.

Pages are parsed first so that joins and aggregations shuffle only the extracted links.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    max_by,
    posexplode,
    size,
    struct,
)

from forecourt import config
from forecourt.config import DEFAULT_RULES, Rules
from forecourt.functions.pages import (
    extract_anchor_hrefs,
    resolve_hrefs,
    extract_result_hrefs,
    extract_search_links,
)
from forecourt.operators.skew import lookup_join, repartition_small_input
from forecourt.sources.scratch import materialize


def filter_captures_with_html(pages: DataFrame, kind: str) -> DataFrame:
    """Keep captures of the given kind with non-null HTML, regardless of HTTP status."""
    return pages.filter((col("kind") == kind) & col("html").isNotNull())


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return ``fetch_id``, ``position`` and ``href`` for every anchor in each capture."""
    return repartition_small_input(pages, "fetch_id").select(
        "fetch_id", _explode_anchors()
    )


def _explode_anchors() -> Column:
    return posexplode(extract_anchor_hrefs(col("html"))).alias("position", "href")


def extract_directory_sites(
    pages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return distinct ``run_id`` and ``site`` pairs for the domestic sites in each run's directory."""
    return (
        filter_captures_with_html(pages, config.DIRECTORY_PAGE)
        .select("run_id", _explode_anchors())
        .filter(
            col("position").between(*rules.site_positions) & col("href").isNotNull()
        )
        .select("run_id", col("href").alias("site"))
        .distinct()
    )


def plan_searches(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build a ``search_url`` for each combination of ``site`` and search ``term`` in each run."""
    return (
        extract_directory_sites(pages, rules)
        .withColumn("term", explode(lit(list(rules.keywords))))
        .withColumn("search_url", concat("site", lit(rules.search_path), "term"))
    )


def build_search_frontier(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each planned search with its count of ``captures`` that returned HTML in the same run."""
    capture_counts = (
        filter_captures_with_html(pages, config.SEARCH_PAGE)
        .groupBy("run_id", col("url").alias("search_url"))
        .agg(count("*").alias("captures"))
    )
    return (
        plan_searches(pages, rules)
        .join(capture_counts, ["run_id", "search_url"], "left")
        .select("run_id", "site", "term", "search_url", "captures")
        .fillna({"captures": 0})
    )


def extract_result_links(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return ``run_id``, ``search_url``, ``fetched_at`` and ``url`` for every search result."""
    return repartition_small_input(
        filter_captures_with_html(pages, config.SEARCH_PAGE), "fetch_id"
    ).select(
        "run_id",
        col("url").alias("search_url"),
        "fetched_at",
        explode(extract_result_hrefs(col("html"), rules)).alias("url"),
    )


def get_planned_search_results(
    pages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per planned search and result ``url``, with ``run_id``, ``term`` and a ``links`` count."""
    # Aggregate before joining, since repeated polls of a search return mostly the same ads.
    counts = (
        extract_result_links(pages, rules)
        .groupBy("run_id", "search_url", "url")
        .agg(count("*").alias("links"))
    )
    searches = plan_searches(pages, rules).drop("site")
    return lookup_join(counts, searches, ["run_id", "search_url"]).select(
        "run_id", "term", "url", "links"
    )


def discover_listings(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the distinct ``run_id`` and ``url`` pairs found by the planned searches."""
    return get_planned_search_results(pages, rules).select("run_id", "url").distinct()


def find_missing_pages(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return discovered ads that have no successful capture in their run, with ``attempts`` and ``last_status``."""
    requests = (
        pages.filter(col("kind") == config.LISTING_PAGE)
        .select(
            "run_id",
            "url",
            "status",
            "fetched_at",
            "fetch_id",
            _is_successful_capture().alias("is_good"),
        )
        .groupBy("run_id", "url")
        .agg(
            count("*").alias("attempts"),
            count_if("is_good").alias("successes"),
            max_by("status", struct("fetched_at", "fetch_id")).alias("last_status"),
        )
    )
    return (
        discover_listings(pages, rules)
        .join(requests, ["run_id", "url"], "left")
        .fillna({"attempts": 0, "successes": 0})
        .filter(col("successes") == 0)
        .select("run_id", "url", "attempts", "last_status")
    )


def find_truncated_searches(
    pages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return pagination links whose ``next_url`` has no successful capture in the run, with an ``attempts`` count.

    ``captures`` counts the captures containing the link, ``urls`` counts their distinct ads, and ``fullest_page``
    is the maximum number of ads in one capture. These help estimate the number of ads on the missing page.
    """
    keys = ["run_id", "search_url", "next_url"]
    parsed = repartition_small_input(
        filter_captures_with_html(pages, config.SEARCH_PAGE), "fetch_id"
    ).select(
        "run_id",
        col("url").alias("search_url"),
        inline(array(extract_search_links(col("html"), rules))),
    )
    next_links = parsed.withColumn(
        "next_url", explode(resolve_hrefs(col("search_url"), col("next")))
    )
    next_links = next_links.filter(col("next_url") != col("search_url"))
    next_links = materialize(
        next_links.select(*keys, array_distinct("results").alias("results")),
        "next-links",
    )
    captures = next_links.groupBy(keys).agg(
        count("*").alias("captures"), F.max(size("results")).alias("fullest_page")
    )
    grouped_results = next_links.withColumn("url", explode_outer("results")).groupBy(
        keys
    )
    requests = pages.filter(col("kind") == config.SEARCH_PAGE).groupBy(
        "run_id", col("url").alias("next_url")
    )
    requests = requests.agg(
        count("*").alias("attempts"),
        count_if(_is_successful_capture()).alias("successes"),
    )
    link_stats = captures.join(
        grouped_results.agg(count_distinct("url").alias("urls")), keys
    )
    return (
        lookup_join(
            link_stats, requests, ["run_id", "next_url"], "left", spread_by="search_url"
        )
        .fillna({"attempts": 0, "successes": 0})
        .filter(col("successes") == 0)
        .select(*keys, "captures", "urls", col("fullest_page").cast("long"), "attempts")
    )


def _is_successful_capture() -> Column:
    return (col("status") == config.HTTP_OK) & (col("html") != "")
