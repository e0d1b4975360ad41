"""Test comparable listing search and duplicate detection against brute-force reference implementations."""

import random
import re
from collections import defaultdict
from datetime import date
from itertools import pairwise

import pytest

from forecourt.operators.comparables import comparable_listings
from forecourt.operators.duplicates import same_car_groups
from forecourt.queries import market
from forecourt.queries.inputs import LISTINGS_SQL
from tests.support import assert_same_rows, make_df, make_listing, run_sql


@pytest.mark.parametrize("band_miles", [1, 7, 64, 10**6])
def test_comparables_are_independent_of_band_width(spark, empty_dir, band_miles):
    rng = random.Random(3)
    rows = [
        make_listing(
            f"{rng.choice('aZé🚗＿')}{i}",
            price=i,
            condition=rng.choice(["Good"] * 20 + ["Fair", None]),
            odometer=rng.choice(
                [
                    50,
                    rng.randrange(-40, 200),
                    rng.randrange(-40, 200),
                    rng.randrange(10**10),
                ]
            ),
        )
        for i in range(400)
    ] + [make_listing("alone", year=2020)]
    result_df = comparable_listings(
        make_df(spark, "finished_history", rows), band_miles=band_miles
    )
    assert_same_rows(
        result_df,
        run_sql(market.COMPARABLE_LISTINGS_SQL, empty_dir, finished_history=rows),
    )


def group_by_flood_fill(listings: list[dict]) -> list[dict]:
    keys_by_url = defaultdict(list)
    urls_by_key = defaultdict(list)
    for row in listings:
        if phone := re.search("[0-9]{3}-[0-9]{3}-[0-9]{4}", row["post_text"]):
            keys_by_url[row["url"]].append((row["year"], phone[0]))
        car_key = (row["title"], row["state"], row["odometer"])
        if (
            row["odometer_imputation"] == "Actual Mileage"
            and None not in car_key
            and row["odometer"] % 1000
        ):
            keys_by_url[row["url"]].append(car_key)
        for key in keys_by_url[row["url"]]:
            urls_by_key[key].append(row["url"])

    assignments = {}
    for url in sorted(keys_by_url):
        if url in assignments:
            continue
        group, frontier = set(), {url}
        while frontier:
            group |= frontier
            frontier = {
                neighbor
                for member in frontier
                for key in keys_by_url[member]
                for neighbor in urls_by_key[key]
            } - group
        assignments |= {
            member: {"url": member, "car_url": url, "ads": len(group)}
            for member in group
        }
    return list(assignments.values())


def test_duplicate_groups_match_reference(spark, odd_dir):
    assert_same_rows(
        market.same_car_groups(spark, odd_dir),
        group_by_flood_fill(run_sql(LISTINGS_SQL, odd_dir)),
    )


def test_duplicate_grouping_handles_long_chain_and_hot_key(spark):
    # Phone numbers are synthetic. Adjacent listings in the chain alternately share a phone number or a mileage.
    listing_ids = random.Random(5).sample(range(1_000), 300)
    chain_rows = [
        make_listing(
            f"chain/{listing_id}",
            post_text=f"555-010-{i // 2:04}",
            odometer=1 + (i + 1) // 2,
        )
        for i, listing_id in enumerate(listing_ids)
    ]
    dealer_rows = [
        make_listing(f"dealer/{n}", post_text="555-019-9999", odometer=5_001 + n)
        for n in range(200)
    ]
    unmatched_rows = [
        make_listing("other year", post_text="555-019-9999", year=2005),
        *[make_listing(f"stateless/{n}", state=None, odometer=777) for n in (1, 2)],
        *[
            make_listing(
                f"guessed/{n}", odometer_imputation="Estimated Mileage", odometer=888
            )
            for n in (1, 2)
        ],
    ]
    rows = chain_rows + dealer_rows + unmatched_rows
    expected = group_by_flood_fill(rows)
    assert {row["ads"] for row in expected} == {300, 200, 1}
    assert_same_rows(
        same_car_groups(make_df(spark, "finished_history", rows)), expected
    )


def test_repost_price_changes_are_chronological_within_each_group(spark, odd_dir):
    listings = {row["url"]: row for row in run_sql(LISTINGS_SQL, odd_dir)}
    ads_by_car, expected = defaultdict(list), []
    for row in group_by_flood_fill(list(listings.values())):
        if row["ads"] > 1:
            ads_by_car[row["car_url"]].append(listings[row["url"]])
    for car_url, ads in ads_by_car.items():
        ads.sort(key=lambda ad: (ad["run_id"], ad["post_date"] or date.max, ad["url"]))
        for row_number, (prev_ad, ad) in enumerate(pairwise([None, *ads]), start=1):
            lag_fields = (
                (prev_ad["url"], prev_ad["price"], ad["price"] - prev_ad["price"])
                if prev_ad
                else (None,) * 3
            )
            ad_fields = (
                ad["url"],
                car_url,
                row_number,
                ad["run_id"],
                ad["post_date"],
                ad["price"],
            )
            expected.append((*ad_fields, *lag_fields, ad["price"] - ads[0]["price"]))
    assert (
        sorted(market.repost_price_changes(spark, odd_dir).collect())
        == sorted(expected)
        != []
    )
