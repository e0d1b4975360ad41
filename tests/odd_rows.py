"""Valid edge-case rows for every table. All data is synthetic, including the malformed text."""

from datetime import date

from tests.support import (
    ad_url,
    make_timestamp,
    make_link_check,
    make_directory_html,
    make_listing,
    make_listing_html,
    make_observation,
    make_page,
    make_city_lookup_row,
    make_raw_ad,
    make_search_html,
)

FIRST_ID = 10**12
SITE = "https://north.example.org/"
SEARCH = SITE + "search/cto?query=mx5"

TEXTS = [
    "",
    " ",
    "null",
    "NA",
    '"',
    '""',
    '"quoted", and \\ back\\"slashed\\',
    "\r",
    "one\r\ntwo\n\nthree\r",
    "\ttabbed\t",
    "# not a comment",
    "été\u00a0naïve\u2003Straße ПРОБЕГ 状態は良好 🚗🚗 e\u0301e",
    "It. it IT'S (a) a/b x_y 7 42",
    "long " * 6_000 + "123456 miles, hardtop, 555-000-1111",
]
PRICES = [
    None,
    "",
    " $6,500 ",
    "$6,500\n",
    "$ 6,500",
    "$6 500",
    "$12.50",
    "$-2,500",
    "6500",
    "$" + "9" * 22,
    "$٦٥٠٠",
]
TITLES = [
    None,
    "",
    "0 mx5",
    "19 MX5",
    "20 mx5",
    "0001999miata",
    " 1999 miata",
    "2147483647 mx5",
    "2147483648 mx5",
]
TIMES = [
    None,
    "",
    " ",
    "2021-02-30T10:00",
    "2020-02-29",
    "2021-3-7 08:00",
    "2021-03-28  04:13",
    "03/28\t 04:13\u00a0",
]
FEATURES = [
    None,
    "",
    "\ncondition\n",
    "\ncondition:\n\ncylinders: other\n\ndrive: 4wd\n\nsize: mid-size\u00a0\n\npaint color: ÉCRU o'neil",
    "\nodometer: -999999999999999\n",
    "\nodometer: +85\n",
    "\nodometer: 1234567890123456\n",
    "\r\ncondition: new\r\n\r\nodometer: 12\r\n",
    "\nx: y\n" * 11 + "\ntransmission: manual\n",
]
URLS = [
    "",
    "miata",
    "https://",
    "https://NORTH.example.org:8080/mx5",
    "https://north.example.org",
    "𝔁/＿/🚗",
]

EDGE_CASE_ROWS = {
    "fetched_pages": [
        make_page(FIRST_ID + i, kind, url, html, **{"run_id": 99} | overrides)
        for i, (kind, url, html, overrides) in enumerate(
            [
                ("directory", "sites", make_directory_html(SITE, SITE, ""), {}),
                ("directory", "sites", None, {"status": None}),
                (
                    "search",
                    SEARCH,
                    "<h2><h2>"
                    + make_search_html(
                        ad_url("odd"), ad_url("odd"), ad_url("lost"), ""
                    ),
                    {},
                ),
                (
                    "search",
                    SEARCH,
                    make_search_html(ad_url("cut"))
                    + '<h2><a class="result-title hdrlnk" href="x',
                    {},
                ),
                ("search", SEARCH, make_search_html(ad_url("odd")), {"run_id": -1}),
                ("listing", ad_url("odd"), None, {"status": None}),
                (
                    "listing",
                    ad_url("odd"),
                    make_listing_html(),
                    {"fetched_at": make_timestamp(hours=6)},
                ),
                (
                    "listing",
                    ad_url("odd"),
                    make_listing_html(),
                    {"fetched_at": make_timestamp(microseconds=-1)},
                ),
                (
                    "listing",
                    ad_url("cut"),
                    make_listing_html()[:-20],
                    {"fetched_at": make_timestamp(hours=6, microseconds=1)},
                ),
                ("listing", ad_url("lost"), "", {}),
                ("", "robots.txt", "", {}),
                ("Listing/=%", ad_url("odd"), make_listing_html(), {}),
            ]
        )
    ],
    "raw_listings": [
        *[make_raw_ad(url, run_id=run_id) for url in URLS for run_id in (15, 15, 16)],
        *[
            make_raw_ad(ad_url(f"{column}-{i}"), run_id=16, **{column: value})
            for column, values in {
                "post_text": TEXTS,
                "price": PRICES,
                "title": TITLES,
                "post_time": TIMES,
                "features": FEATURES,
            }.items()
            for i, value in enumerate(values)
        ],
    ],
    "prep_history": [
        make_observation(
            FIRST_ID + 1_000 * column_index + 2 * i + copy_index,
            ad_url(f"{column}-{i // 2}"),
            **{column: value},
        )
        | {"run_id": 9 - copy_index + i % 2}
        for column_index, (column, values) in enumerate(
            {
                "post_text": TEXTS,
                "price": PRICES,
                "post_time": TIMES,
                "condition": [None, "New", "new", "Salvage"],
                "odometer": [0, -7, 10**15, 1],
                "year": [1989, 1990, 2021, 2022, 0],
            }.items()
        )
        for i, value in enumerate(values)
        for copy_index in (0, 1)
    ],
    "finished_history": [
        *[
            make_listing(url, run_id=run_id, price=run_id * 2_000)
            for url in URLS
            for run_id in (3, 2, 2)
        ],
        *[
            make_listing(ad_url(f"text-{i}"), post_text=text, title=text)
            for i, text in enumerate(TEXTS)
        ],
        make_listing(
            ad_url("blank"), state="", location="", title_status="NA", odometer=0
        ),
        make_listing(
            ad_url("free"),
            price=0,
            generation="NX",
            year=1901,
            odometer=-5,
            post_date=date(2031, 1, 1),
        ),
        make_listing(
            ad_url("gaps"),
            **dict.fromkeys(
                ["post_date", "state", "condition", "odometer", "generation"]
            ),
        ),
    ],
    "link_checks": [
        *[
            make_link_check(url, status, days=1)
            for url in URLS
            for status in (200, None, 200)
        ],
        *[make_link_check(ad_url(f"text-{i}"), 404) for i in range(len(TEXTS))],
        *[
            make_link_check(ad_url("blank"), status, hours=hour)
            for hour, status in [(0, 200), (1, 404), (2, 200), (2, 404)]
        ],
        *[
            make_link_check(ad_url("free"), status, days=day)
            for day, status in [(0, 404), (1, 200), (40, 200)]
        ],
        make_link_check(ad_url("gaps"), 200, microseconds=-1),
        make_link_check(ad_url("gaps"), None),
    ],
    "city_lookup": [
        make_city_lookup_row(FIRST_ID, "north.example.org", None, "NA"),
        make_city_lookup_row(FIRST_ID + 1, "north.example.org"),
        *[
            make_city_lookup_row(FIRST_ID + 2 + i, f"{i}{text}"[:40], text, text)
            for i, text in enumerate(TEXTS)
        ],
    ],
    "stop_words": [{"word": "été"}],
}
