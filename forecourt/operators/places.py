"""Join and audit the manually maintained host-to-location lookup sheet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    md5,
    min_by,
    nullif,
    struct,
    substring_index,
    trim,
    when,
)

from forecourt.functions.fields import url_host
from forecourt.operators.relational import first_per_key
from forecourt.operators.skew import lookup_join


def deduplicate_hosts(sheet: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``sheet_row`` for each non-null host."""
    return first_per_key(
        sheet.filter(col("url_string").isNotNull()), ["url_string"], ["sheet_row"]
    )


def with_location(ads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Add the ``location`` and ``state`` of each ad's host; null for unmatched hosts."""
    locations = deduplicate_hosts(sheet).select(
        col("url_string").alias("host"), "location", "state"
    )
    return lookup_join(
        ads.withColumn("host", url_host(col("url"))), locations, ["host"], "left"
    ).drop("host")


def normalize_host(host_col: str) -> Column:
    """Lowercase a host and strip its port and surrounding spaces to tolerate inconsistent sheet entries."""
    return trim(substring_index(lower(host_col), ":", 1)).alias("loose_host")


def fill_missing_locations(listings: DataFrame, sheet: DataFrame) -> DataFrame:
    """Fill null ``location`` and ``state`` by exact host match, falling back to the normalized host.

    Existing values are preserved, and empty sheet cells are treated as null.
    """
    location_cols = ["location", "state"]
    location_struct = struct(
        *[nullif(name, lit("")).alias(name) for name in location_cols]
    )
    exact_lookup = deduplicate_hosts(sheet).select(
        col("url_string").alias("host"), location_struct.alias("exact")
    )
    fallback_lookup = sheet.groupBy(normalize_host("url_string")).agg(
        min_by(location_struct, "sheet_row").alias("loose")
    )
    # Give URLs without a host a hashed placeholder join key to avoid false matches and skew.
    host = coalesce(nullif(url_host(col("url")), lit("")), concat(lit("/"), md5("url")))
    keyed = listings.withColumn("host", host).select("*", normalize_host("host"))
    joined = lookup_join(
        lookup_join(keyed, exact_lookup, ["host"], "left"),
        fallback_lookup,
        ["loose_host"],
        "left",
    )
    fill_exprs = {
        name: coalesce(name, coalesce("exact", "loose")[name]) for name in location_cols
    }
    return joined.withColumns(fill_exprs).select(listings.columns)


def audit_host_locations(sheet: DataFrame) -> DataFrame:
    """Return the first row per host, with its number of ``entries`` and whether they are ``conflicting``."""
    location_struct = struct("location", "state")
    return (
        sheet.filter(col("url_string").isNotNull())
        .groupBy("url_string")
        .agg(
            F.min(struct("sheet_row", "location", "state")).alias("upper"),
            count("*").alias("entries"),
            (F.min(location_struct) != F.max(location_struct)).alias("conflicting"),
        )
        .select("url_string", "upper.*", "entries", "conflicting")
    )


def find_unused_rows(sheet: DataFrame) -> DataFrame:
    """Return the rows dropped by ``deduplicate_hosts``, with a ``reason``: ``no_host`` or ``overruled`` (duplicate)."""
    reason = when(col("url_string").isNull(), "no_host").otherwise("overruled")
    return sheet.join(deduplicate_hosts(sheet), "sheet_row", "left_anti").withColumn(
        "reason", reason
    )
