"""Queries over the link check log: listing status and time on market."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import links, uptime
from forecourt.queries.inputs import (
    CURRENT_CHECKS_SQL,
    LISTINGS_SQL,
    load_table,
    load_listings,
)
from forecourt.reports import lifecycle, sketches

_DECISIVE_CHECKS_SQL = """
    SELECT url, checked_at, max(status) AS status FROM link_checks WHERE status IN (200, 404) GROUP BY ALL
"""


def link_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest link status of every stored URL, including inconclusive and unchecked ones."""
    return links.get_link_status(
        load_table(spark, data_dir, "finished_history"),
        load_table(spark, data_dir, "link_checks"),
    )


LINK_STATUS_SQL = f"""
    SELECT url, checked_at, status, active_links,
           (SELECT count(DISTINCT c.checked_at) FROM link_checks c WHERE c.url = f.url) AS checks
    FROM (SELECT DISTINCT url FROM finished_history) f LEFT JOIN ({CURRENT_CHECKS_SQL}) USING (url)
"""


def recheck_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored URLs due for a link check: never checked, inconclusive or stale."""
    return links.build_recheck_queue(
        load_table(spark, data_dir, "finished_history"),
        load_table(spark, data_dir, "link_checks"),
    )


RECHECK_QUEUE_SQL = f"""
    SELECT url, CASE
               WHEN checks = 0 THEN 'never_checked'
               WHEN active_links IS NULL THEN 'unclear'
               WHEN status = 200 AND checked_at < newest - INTERVAL 168 HOURS THEN 'stale' END AS reason,
           checked_at, status
    FROM (SELECT *, (SELECT max(checked_at) FROM link_checks) AS newest FROM ({LINK_STATUS_SQL}))
    WHERE reason IS NOT NULL
"""


def link_status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the link check log into active and inactive intervals per ad."""
    return uptime.build_status_intervals(load_table(spark, data_dir, "link_checks"))


LINK_STATUS_SPELLS_SQL = f"""
    WITH marked AS (
        SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY url ORDER BY checked_at) AS changed
        FROM ({_DECISIVE_CHECKS_SQL})
    ), numbered AS (
        SELECT *, sum(changed::INT) OVER (PARTITION BY url ORDER BY checked_at)::BIGINT AS spell FROM marked
    )
    SELECT url, spell, if(status = 200, 'Active Link', 'Inactive Link') AS active_links,
           min(checked_at) AS first_checked, max(checked_at) AS last_checked,
           lead(min(checked_at)) OVER (PARTITION BY url ORDER BY spell) AS ended_at, count(*) AS checks
    FROM numbered GROUP BY url, spell, status
"""


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days on market for each stored listing, including those still active."""
    return lifecycle.time_on_market(
        load_listings(spark, data_dir), load_table(spark, data_dir, "link_checks")
    )


TIME_ON_MARKET_SQL = f"""
    SELECT url, generation, price, active_links = 'Inactive Link' AS gone,
           if(gone, first_checked, last_checked) AS end_at,
           greatest(make_timestamp(epoch_us(end_at))::DATE - post_date, 0)::INT AS days
    FROM ({LISTINGS_SQL}) JOIN ({LINK_STATUS_SPELLS_SQL}) USING (url)
    WHERE post_date IS NOT NULL AND ended_at IS NULL
"""


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per generation, treating active ads as right-censored."""
    return lifecycle.compute_survival_curve(time_on_market(spark, data_dir))


LISTING_SURVIVAL_SQL = f"""
    SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY generation ORDER BY days) AS survival
    FROM (
        SELECT generation, days,
               sum(count(*)) OVER (PARTITION BY generation ORDER BY days DESC)::BIGINT AS at_risk,
               count(*) FILTER (gone) AS ended, count(*) FILTER (NOT gone) AS censored
        FROM ({TIME_ON_MARKET_SQL}) GROUP BY generation, days
    )
"""


def daily_active_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean price of active stored listings per day and state."""
    return lifecycle.daily_active_inventory(
        load_listings(spark, data_dir), load_table(spark, data_dir, "link_checks")
    )


DAILY_ACTIVE_INVENTORY_SQL = f"""
    WITH known AS (
        SELECT url, make_timestamp(epoch_us(checked_at))::DATE + age::INT AS as_of,
               arg_max(status, checked_at) AS status
        FROM (SELECT *, unnest(range(14)) AS age FROM ({_DECISIVE_CHECKS_SQL})) GROUP BY ALL
    )
    SELECT as_of, state, count(*) AS active, avg(price) AS mean_price
    FROM known JOIN ({LISTINGS_SQL}) USING (url)
    WHERE status = 200 AND as_of <= (SELECT make_timestamp(epoch_us(max(checked_at)))::DATE FROM link_checks)
    GROUP BY ALL
"""


def approx_listings_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of active ads per site and month, with totals."""
    return sketches.estimate_listings_per_site(
        load_table(spark, data_dir, "link_checks")
    )
