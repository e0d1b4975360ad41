"""Asking price history for cars reposted under multiple URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, min_by

from forecourt.operators.duplicates import same_car_groups
from forecourt.operators.ranges import with_running_totals
from forecourt.operators.skew import lookup_join
from forecourt.sources.scratch import materialize


def get_repost_price_changes(listings: DataFrame) -> DataFrame:
    """Return the ads of each reposted car, numbered in posting order, with their price changes.

    ``change`` is relative to the previous ad and ``total_change`` to the first. Ads get a global row number
    and are self-joined to the previous row, so a large dealer group never has to fit in one window partition.
    """
    duplicate_groups = same_car_groups(listings).filter(col("ads") > 1).drop("ads")
    reposts = materialize(
        duplicate_groups.join(
            listings.select("url", "run_id", "post_date", "price"), "url"
        ),
        "reposts",
    )
    sort_keys = ["car_url", "run_id", asc_nulls_last("post_date"), "url"]
    ads = materialize(with_running_totals(reposts, sort_keys, place=lit(1)), "numbered")
    row_number, price = col("place"), col("price")
    first_ads = ads.groupBy("car_url").agg(
        F.min(row_number).alias("first_place"),
        min_by(price, row_number).alias("first_price"),
    )
    previous_ads = ads.select("car_url", row_number + 1, "url", price).toDF(
        "car_url", "place", "previous_url", "previous_price"
    )
    joined = lookup_join(ads, first_ads, ["car_url"]).join(
        previous_ads, ["car_url", "place"], "left"
    )
    return joined.select(
        "url",
        "car_url",
        (row_number - col("first_place") + 1).alias("ad_number"),
        "run_id",
        "post_date",
        price,
        "previous_url",
        "previous_price",
        (price - col("previous_price")).alias("change"),
        (price - col("first_price")).alias("total_change"),
    )
