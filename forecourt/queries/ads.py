"""Queries over raw ad text and the city lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.config import DEFAULT_RULES
from forecourt.functions.dates import split_post_time
from forecourt.functions.mileage import extract_mileage_from_text
from forecourt.operators import preparation
from forecourt.plans import loading
from forecourt.queries.inputs import load_table
from forecourt.reports import quality
from forecourt.sources.csv import write_csv
from forecourt.sources.scratch import create_scratch_folder

DOLLARS_SQL = "try_cast(regexp_extract(trim(translate(price, '$,', ''), ' '), '^[0-9]{1,18}$') AS BIGINT)"
POST_DATE_SQL = (
    "try_cast(regexp_extract(post_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE)"
)
VERDICT_SQL = f"""CASE
    WHEN price IS NULL THEN 'no_price'
    WHEN {DOLLARS_SQL} IS NULL THEN 'unreadable_price'
    WHEN {DOLLARS_SQL} NOT BETWEEN 1001 AND 99999 THEN 'price_range'
    WHEN year NOT BETWEEN 1990 AND 2021 THEN 'year_range'
    WHEN post_time IS NULL THEN 'no_post_time'
    WHEN condition = 'New' THEN 'new_car'
    ELSE 'valid' END
"""


def _mentions_model_sql(column: str) -> str:
    return f"coalesce(regexp_matches(lower({column}), 'miata|mx-5|mx5'), false)"


def _year_sql(column: str) -> str:
    number = f"try_cast(regexp_extract({column}, '^[0-9]+') AS INTEGER)"
    return f"({number} + CASE WHEN {number} < 20 THEN 2000 WHEN {number} < 100 THEN 1900 ELSE 0 END)"


def _trim_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def _attribute_sql(marker: str) -> str:
    lines = f"""list_filter(
        string_split(features, chr(10)), lambda line, n: n % 2 = 0 AND n <= 22 AND contains(line, '{marker}')
    )"""
    value = _trim_sql(f"string_split(array_to_string({lines}, ''), ':')[2]")
    return rf"""list_reduce(
        list_transform(regexp_extract_all({value}, '\pL+|\PL+'), lambda run: upper(run[1]) || lower(run[2:])),
        lambda text, run: text || run, ''
    )"""


def _load_distinct_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.deduplicate_ads(load_table(spark, data_dir, "raw_listings"))


def listing_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each ad names the model, and which model year its title or headline gives."""
    return preparation.compute_relevance(_load_distinct_ads(spark, data_dir))


LISTING_RELEVANCE_SQL = f"""
    SELECT DISTINCT run_id, url,
           {_mentions_model_sql("title")} AS in_title,
           {_mentions_model_sql("url")} AS in_url,
           {_mentions_model_sql("headline")} AS in_headline,
           coalesce({_year_sql("title")}, {_year_sql("headline")}) AS year,
           CASE WHEN {_year_sql("title")} IS NOT NULL THEN 'title'
                WHEN {_year_sql("headline")} IS NOT NULL THEN 'headline' END AS year_source
    FROM raw_listings
"""


def listing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ad's free-form attribute block into ten normalized columns."""
    attribute_names = [name for name, _ in DEFAULT_RULES.attribute_markers]
    return preparation.with_attributes(
        _load_distinct_ads(spark, data_dir), attribute_names
    ).select("run_id", "url", *attribute_names)


LISTING_ATTRIBUTES_SQL = f"""
    SELECT DISTINCT run_id, url,
           {_attribute_sql("condition")} AS condition,
           regexp_extract({_attribute_sql("cylinders")}, '^[0-9]*') AS cylinders,
           {_attribute_sql("drive")} AS drive,
           {_attribute_sql("fuel")} AS fuel,
           {_attribute_sql("transmission")} AS transmission,
           {_attribute_sql("title")} AS title_status,
           coalesce(try_cast(regexp_extract({_attribute_sql("odometer")}, '^[+-]?[0-9]{{1,15}}$') AS BIGINT), 0)
               AS odometer,
           {_attribute_sql("color")} AS paint,
           {_attribute_sql("size")} AS size,
           {_attribute_sql("type")} AS vehicle_type
    FROM raw_listings
"""


def attribute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed and unparsed attribute lines per attribute name."""
    return quality.compute_attribute_coverage(_load_distinct_ads(spark, data_dir))


ATTRIBUTE_COVERAGE_SQL = f"""
    WITH numbered AS (
        SELECT run_id, url, unnest(block) AS line, generate_subscripts(block, 1) AS n
        FROM (SELECT DISTINCT run_id, url, string_split(features, chr(10)) AS block FROM raw_listings)
    ), marked AS (
        SELECT run_id, url, n, count(*) OVER (PARTITION BY run_id, url, marker) AS sharing
        FROM numbered JOIN (
            SELECT unnest(split('condition cylinders drive fuel transmission title odometer color size type', ' '))
        ) markers(marker) ON contains(line, marker)
        WHERE n % 2 = 0 AND n <= 22
    )
    SELECT {_trim_sql("string_split(line, ':')[1]")} AS name, count(*) AS lines,
           count(*) FILTER (sharing = 1) AS parsed, count(*) FILTER (sharing > 1) AS collided,
           count(*) FILTER (n % 2 = 1 OR n > 22) AS misplaced, lines - parsed - collided - misplaced AS unrecognised
    FROM numbered
    LEFT JOIN (SELECT run_id, url, n, max(sharing) AS sharing FROM marked GROUP BY ALL) USING (run_id, url, n)
    WHERE contains(line, ':') GROUP BY name
"""


def mileage_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's cleaned body, stated mileage, text-extracted mileage and resolved odometer value."""
    text_miles = extract_mileage_from_text(col("post_text")).alias("text_miles")
    parsed_df = preparation.parse_ads(_load_distinct_ads(spark, data_dir))
    return parsed_df.select(
        "run_id", "url", "post_text", "stated_miles", text_miles, "odometer"
    )


_MILEAGES_SQL = f"""
    WITH bodies AS (
        SELECT DISTINCT run_id, url,
               replace(replace(coalesce(post_text, ''), chr(10), ''), 'QR Code Link to This Post', '') AS post_text
        FROM raw_listings
    ), figures AS (
        SELECT b.*, a.odometer AS stated_miles,
               try_cast(regexp_extract(post_text, '[0-9]{{6}}') AS BIGINT) AS six,
               try_cast(regexp_extract(post_text, '[0-9]{{5}}') AS BIGINT) AS five,
               try_cast(regexp_extract(post_text, '[0-9]{{4}}') AS BIGINT) AS four,
               try_cast(regexp_extract(post_text, '([0-9]+)k', 1) AS BIGINT) AS thousands
        FROM bodies b JOIN ({LISTING_ATTRIBUTES_SQL}) a USING (run_id, url)
    )
    SELECT *,
           coalesce(six, five, CASE WHEN four > 2030 THEN four WHEN thousands < 999 THEN thousands * 1000 END, 0)
               AS text_miles,
           if(stated_miles = 0, text_miles, stated_miles) AS unscaled,
           if(unscaled < 999, unscaled * 1000, unscaled) AS odometer
    FROM figures
"""
MILEAGE_FROM_TEXT_SQL = f"SELECT run_id, url, post_text, stated_miles, text_miles, odometer FROM ({_MILEAGES_SQL})"


def mileage_text_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often text-extracted mileage matches the stated mileage, per extraction rule."""
    return quality.compute_mileage_text_accuracy(
        load_table(spark, data_dir, "raw_listings")
    )


MILEAGE_TEXT_ACCURACY_SQL = f"""
    SELECT CASE WHEN text_miles = 0 THEN 'none' WHEN six IS NOT NULL THEN 'six_digits'
                WHEN five IS NOT NULL THEN 'five_digits' WHEN four > 2030 THEN 'four_digits'
                ELSE 'k_suffix' END AS rule,
           count(*) AS ads,
           count(*) FILTER (miss = 0) AS equal,
           count(*) FILTER (20 * miss <= odometer) AS close,
           avg(miss) AS mean_error
    FROM (
        SELECT *, abs(if(text_miles < 999, text_miles * 1000, text_miles) - odometer) AS miss
        FROM ({_MILEAGES_SQL}) WHERE stated_miles > 0
        QUALIFY run_id = min(run_id) OVER (PARTITION BY url)
    )
    GROUP BY ALL
"""


def posting_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ad's posting time into date and time strings, and derive its local date, weekday and month."""
    date_text, time_text = split_post_time(col("post_time"))
    return preparation.with_date_parts(_load_distinct_ads(spark, data_dir)).select(
        "run_id",
        "url",
        date_text.alias("posted_date"),
        time_text.alias("posted_time"),
        "post_date",
        "day",
        "month",
    )


POSTING_CALENDAR_SQL = f"""
    SELECT DISTINCT run_id, url,
           {_trim_sql("string_split(post_time, ' ')[1]")} AS posted_date,
           {_trim_sql("string_split(post_time, ' ')[2]")} AS posted_time,
           {POST_DATE_SQL} AS post_date, dayname(post_date) AS day, monthname(post_date) AS month
    FROM raw_listings
"""


def prepare_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ads for the tracked model, enriched with year, location, attributes, cleaned body and mileage."""
    usable_df = preparation.get_usable_ads(load_table(spark, data_dir, "raw_listings"))
    return preparation.prepare_listings(
        usable_df, load_table(spark, data_dir, "city_lookup")
    )


PREPARE_LISTINGS_SQL = f"""
    SELECT run_id, url, title, price, post_time, m.post_text, {_year_sql("title")} AS year,
           location, state, condition, transmission, title_status, m.odometer
    FROM (SELECT DISTINCT * FROM raw_listings)
    JOIN ({LISTING_ATTRIBUTES_SQL}) USING (run_id, url)
    JOIN ({MILEAGE_FROM_TEXT_SQL}) m USING (run_id, url)
    LEFT JOIN (
        SELECT * FROM city_lookup QUALIFY sheet_row = min(sheet_row) OVER (PARTITION BY url_string)
    ) ON url_string = string_split(url, '/')[3]
    WHERE ({_mentions_model_sql("title")} OR {_mentions_model_sql("url")}) AND year IS NOT NULL
"""


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw ads per run by outcome: kept as a listing, or dropped by a specific rule."""
    return quality.compute_ingest_funnel(load_table(spark, data_dir, "raw_listings"))


INGEST_FUNNEL_SQL = f"""
    WITH vetted AS (
        SELECT run_id, url, CASE
            WHEN NOT ({_mentions_model_sql("title")} OR {_mentions_model_sql("url")}) THEN 'other_model'
            WHEN year IS NULL THEN 'no_year'
            ELSE {VERDICT_SQL} END AS verdict
        FROM (SELECT DISTINCT *, {_year_sql("title")} AS year FROM raw_listings)
        JOIN ({LISTING_ATTRIBUTES_SQL}) USING (run_id, url)
    ), outcomes AS (
        SELECT run_id, CASE
            WHEN verdict <> 'valid' THEN verdict
            WHEN run_id > min(run_id) OVER (PARTITION BY url, verdict) THEN 'seen_before'
            ELSE 'kept' END AS outcome
        FROM vetted
    )
    SELECT run_id, outcome, count(*) AS ads, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
    FROM outcomes GROUP BY run_id, outcome
"""


def load_city_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the city lookup to CSV and load it into a table deduplicated by host, flagging conflicts."""
    scratch_dir = create_scratch_folder(spark, "places")
    write_csv(load_table(spark, data_dir, "city_lookup"), f"{scratch_dir}/sheet")
    return loading.load_city_lookup(
        spark, f"{scratch_dir}/sheet", f"{scratch_dir}/places", f"{scratch_dir}/rejects"
    )


LOAD_CITY_LOOKUP_SQL = """
    SELECT url_string, min(sheet_row) AS sheet_row,
           first(nullif(location, '') ORDER BY sheet_row) AS location,
           first(nullif(state, '') ORDER BY sheet_row) AS state,
           count(*) AS entries,
           count(DISTINCT [coalesce(location, ''), coalesce(state, '')]) > 1 AS conflicting
    FROM city_lookup WHERE url_string <> '' GROUP BY url_string
"""


def unmatched_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts with no match in the city lookup, with their ad counts and any near-matching lookup row."""
    return quality.unmatched_hosts(
        load_table(spark, data_dir, "raw_listings"),
        load_table(spark, data_dir, "city_lookup"),
    )


UNMATCHED_HOSTS_SQL = """
    SELECT *, (
        SELECT min(sheet_row) FROM city_lookup
        WHERE trim(string_split(lower(url_string), ':')[1], ' ') = trim(string_split(lower(host), ':')[1], ' ')
    ) AS near_sheet_row
    FROM (
        SELECT string_split(url, '/')[3] AS host, count(DISTINCT url) AS ads,
               min(run_id) AS first_run_id, max(run_id) AS last_run_id
        FROM raw_listings GROUP BY ALL
    )
    WHERE NOT EXISTS (FROM city_lookup WHERE url_string = host)
"""
