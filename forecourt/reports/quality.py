"""Data quality reports on ads dropped during ingestion and the accuracy of parsing and imputation heuristics."""

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    expr,
    inline,
    lit,
    posexplode,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    when,
)

from forecourt.config import DEFAULT_RULES, Rules
from forecourt.functions.attributes import extract_attribute_lines, is_attribute_line
from forecourt.functions.fields import contains_any, hardtop_flag, url_host
from forecourt.functions.mileage import (
    scale_mileage,
    extract_mileage_from_text,
    text_mileage_rule,
)
from forecourt.functions.text import strip_whitespace
from forecourt.operators import cleaning
from forecourt.operators.discovery import get_planned_search_results
from forecourt.operators.places import normalize_host
from forecourt.operators.preparation import is_tracked_model, parse_ads
from forecourt.operators.relational import first_per_key
from forecourt.operators.skew import lookup_join, repartition_small_input
from forecourt.sources.schemas import PAGE_FIELDS
from forecourt.sources.scratch import materialize


def compute_ingest_funnel(
    raw_listings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each run's raw ads by outcome: dropped by a given rule, seen in an earlier run, or kept."""
    verdict = (
        when(~is_tracked_model(rules), "other_model")
        .when(col("year").isNull(), "no_year")
        .otherwise(col("verdict"))
    )
    parsed = parse_ads(repartition_small_input(raw_listings), rules)
    validated = (
        cleaning.with_verdict(parsed, rules)
        .select("run_id", "url", verdict.alias("verdict"))
        .distinct()
    )
    is_valid = col("verdict") == cleaning.VALID
    first_valid_run = F.min(when(is_valid, col("run_id"))).over(
        Window.partitionBy("url")
    )
    is_duplicate = col("run_id") > first_valid_run
    outcome = (
        when(~is_valid, col("verdict"))
        .when(is_duplicate, "seen_before")
        .otherwise("kept")
    )
    return (
        validated.withColumn("outcome", outcome)
        .groupBy("run_id", "outcome")
        .agg(count("*").alias("ads"))
        .withColumn(
            "share", col("ads") / F.sum("ads").over(Window.partitionBy("run_id"))
        )
    )


def compute_selector_health(extracted: DataFrame) -> DataFrame:
    """Count the listing pages missing each field, and those missing all fields, per run and host."""
    null_checks = {name: col(name).isNull() for name in PAGE_FIELDS.names}
    return extracted.groupBy("run_id", url_host(col("url")).alias("host")).agg(
        count("*").alias("pages"),
        *[
            count_if(is_null).alias(f"no_{name}")
            for name, is_null in null_checks.items()
        ],
        count_if(reduce(and_, null_checks.values())).alias("blank"),
    )


def unmatched_hosts(raw_listings: DataFrame, city_lookup: DataFrame) -> DataFrame:
    """Return hosts missing from the city lookup, with their ad counts and the likely matching lookup row."""
    hosts = raw_listings.groupBy(url_host(col("url")).alias("host")).agg(
        count_distinct("url").alias("ads"),
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
    )
    unmatched = hosts.join(
        city_lookup.select(col("url_string").alias("host")).distinct(),
        "host",
        "left_anti",
    )
    candidates = city_lookup.groupBy(normalize_host("url_string")).agg(
        F.min("sheet_row").alias("near_sheet_row")
    )
    normalized = unmatched.select("*", normalize_host("host"))
    return lookup_join(
        normalized, candidates, ["loose_host"], "left", spread_by="host"
    ).drop("loose_host")


def search_term_yield(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count ``links``, distinct ``urls`` and URLs found by no other term, per run and search term."""
    term_link_counts = [
        F.sum(when(col("term") == term, col("links")).otherwise(0))
        for term in rules.keywords
    ]
    links_per_url = (
        get_planned_search_results(pages, rules)
        .groupBy("run_id", "url")
        .agg(array(*term_link_counts).alias("by_term"), F.sum("links").alias("by_any"))
    )

    def aggregate_term_yield(index: int, term: str) -> Column:
        link_count = col("by_term")[index]
        return struct(
            lit(term).alias("term"),
            F.sum(link_count).alias("links"),
            count_if(link_count > 0).alias("urls"),
            count_if(link_count == col("by_any")).alias("exclusive_urls"),
        )

    yields = array(
        *[
            aggregate_term_yield(index, term)
            for index, term in enumerate(rules.keywords)
        ]
    )
    return (
        links_per_url.groupBy("run_id")
        .agg(yields.alias("yields"))
        .select("run_id", inline("yields"))
    )


def compute_mileage_text_accuracy(
    raw_listings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare mileage extracted from text with the stated mileage where both exist, per extraction rule.

    Each ad is counted once, using its first stated mileage. An extracted value is ``close`` if within 5%.
    """
    ads_with_mileage = parse_ads(repartition_small_input(raw_listings), rules).filter(
        col("stated_miles") > 0
    )
    post_text = col("post_text")
    error = col("error")
    absolute_error = F.abs(
        scale_mileage(extract_mileage_from_text(post_text, rules), rules)
        - col("odometer")
    )
    return (
        first_per_key(ads_with_mileage, ["url"], ["run_id"])
        .select(
            text_mileage_rule(post_text, rules).alias("rule"),
            "odometer",
            absolute_error.alias("error"),
        )
        .groupBy("rule")
        .agg(
            count("*").alias("ads"),
            count_if(error == 0).alias("equal"),
            count_if(20 * error <= col("odometer")).alias("close"),
            avg(error).alias("mean_error"),
        )
    )


def compute_attribute_coverage(
    ads: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count ``lines`` by parsing outcome for each ``name`` in the attribute block.

    A line is ``misplaced`` if it is outside the parsed positions, and ``unrecognised`` if it is within them
    but contains no attribute marker. It has ``collided`` if another parsed line of the same ad matches the
    same marker, which concatenates their values. Otherwise it is ``parsed``.
    """
    line = col("line")
    in_range = is_attribute_line(col("number"), rules)
    markers = [marker for _, marker in rules.attribute_markers]
    has_marker = contains_any(line, markers)
    has_collision = exists("shared", lambda marker: line.contains(marker))
    duplicate_markers = F.filter(
        lit(markers),
        lambda marker: size(F.filter("read", lambda x: x.contains(marker))) > 1,
    )
    return (
        ads.withColumn("read", extract_attribute_lines(col("features"), rules))
        .withColumn("shared", duplicate_markers)
        .select("shared", posexplode(split("features", "\n")).alias("number", "line"))
        .filter(line.contains(":"))
        .groupBy(strip_whitespace(substring_index(line, ":", 1)).alias("name"))
        .agg(
            count("*").alias("lines"),
            count_if(in_range & has_marker & ~has_collision).alias("parsed"),
            count_if(in_range & has_collision).alias("collided"),
            count_if(~in_range).alias("misplaced"),
            count_if(in_range & ~has_marker).alias("unrecognised"),
        )
    )


def summarize_hardtop_evidence(
    listings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the listing count and mean price per generation, hardtop flag and match type (``evidence``).

    Spellings match as substrings, so "perfect" sets the flag. These matches are reported as
    ``inside_word``, separately from ``whole_word`` matches and non-matches (``none``).
    """
    post_text = col("post_text")
    hardtop_pattern = "|".join(map(re.escape, rules.hardtop_spellings))
    match_type = (
        when(~contains_any(post_text, rules.hardtop_spellings), "none")
        .when(
            post_text.rlike(rf"(?<!\p{{L}})(?:{hardtop_pattern})(?!\p{{L}})"),
            "whole_word",
        )
        .otherwise("inside_word")
    )
    flag = hardtop_flag(post_text, rules)
    return listings.groupBy(
        "generation", flag.alias("hardtop_desc"), match_type.alias("evidence")
    ).agg(count("*").alias("listings"), avg("price").alias("mean_price"))


def compute_mileage_estimate_error(
    observations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count listings with ``known`` and ``estimated`` mileage and measure imputation error, per model year.

    ``mean_odometer`` is the value imputed during cleaning. ``rmse`` is its leave-one-out error against
    known mileages, with all of a URL's own readings excluded from the mean.
    """
    readings = (
        cleaning.get_mileage_readings(observations, rules, "url")
        .drop("run_id")
        .distinct()
    )
    url_totals = materialize(
        cleaning.aggregate_mileage(readings, "year", "url"), "mileages"
    )
    year_totals = url_totals.groupBy("year").agg(
        F.sum("donors").alias("all_donors"), F.sum("total_miles").alias("all_miles")
    )
    miles = when(col("odometer") != 0, col("odometer").cast("double"))
    leave_one_out_mean = expr(
        "(all_miles - total_miles) div nullif(all_donors - donors, 0)"
    )
    # Safe to broadcast: at most one row per year within the year bounds.
    listings = (
        cleaning.get_first_valid_observations(observations, rules)
        .join(url_totals, ["year", "url"])
        .join(broadcast(year_totals), "year")
    )
    return listings.groupBy("year").agg(
        count(miles).alias("known"),
        count_if(miles.isNull()).alias("estimated"),
        expr("max(all_miles div nullif(all_donors, 0))").alias("mean_odometer"),
        sqrt(avg((miles - leave_one_out_mean) ** 2)).alias("rmse"),
    )
