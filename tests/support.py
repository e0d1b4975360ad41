"""Test data builders and assertion helpers. All ads, URLs and phone numbers in the tests are synthetic."""

import hashlib
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.queries.inputs import TABLE_SCHEMAS, get_table_path

BASE_TIME = datetime(2021, 3, 1, tzinfo=UTC)


def make_timestamp(**offset: float) -> datetime:
    return BASE_TIME + timedelta(**offset)


def ad_url(number: int | str, host: str = "north.example.org") -> str:
    return f"https://{host}/cto/d/car/{number}.html"


def is_held_out(url: str) -> bool:
    return int(hashlib.md5(f"42:{url}".encode()).hexdigest()[:8], 16) % 100 < 20


def make_page(
    fetch_id: int, kind: str, url: str, html: str | None, **changes: object
) -> dict:
    row = {
        "fetch_id": fetch_id,
        "run_id": 1,
        "kind": kind,
        "url": url,
        "fetched_at": BASE_TIME,
        "status": 200,
    }
    return row | {"html": html} | changes


def make_directory_html(*sites: str) -> str:
    return '<a name="top"></a>' * 8 + "".join(
        f'<a href="{site}">site</a>' for site in sites
    )


def make_search_html(*urls: str) -> str:
    return "".join(
        f'<h2><a class="result-title hdrlnk" href="{url}">car</a></h2>' for url in urls
    )


def make_listing_html(
    title: str = "1999 Miata", price: str = "$6,500", body: str = "85k miles, hard top."
) -> str:
    return (
        f'<span id="titletextonly">Fun &amp; cheap</span><span class="price">{price}</span>\n'
        '<time class="date timeago" datetime="2020-09-30T23:30:00-0700">today</time>\n'
        f'<p class="attrgroup"><span><b>{title}</b></span></p>\n'
        '<p class="attrgroup">\n<span>condition: <b>like new</b></span>\n<br>\n'
        "<span>title status: <b>clean</b></span>\n<br>\n<span>transmission: <b>other</b></span>\n<br>\n</p>\n"
        f'<section id="postingbody"><div><p>QR Code Link to This Post</p></div>\n{body}</section>'
    )


def make_raw_ad(url: str, **changes: object) -> dict:
    return {
        "run_id": 1,
        "url": url,
        "title": "1999 Miata",
        "price": "$6,500",
        "post_time": "2021-03-01T10:00:00-0500",
        "post_text": "Runs well.",
        "features": "\ncondition: good\n\nodometer: 90000\n\ntitle status: clean\n\ntransmission: manual\n",
        "headline": "Fun car",
    } | changes


def make_observation(row_id: int, url: str, **changes: object) -> dict:
    return {
        "row_id": row_id,
        "run_id": 1,
        "url": url,
        "title": "1999 Miata",
        "price": "$6,500",
        "post_time": "2021-03-01T10:00:00-0500",
        "post_text": "Runs well.",
        "year": 1999,
        "location": "Northtown",
        "state": "Northland",
        "condition": "Good",
        "transmission": "Manual",
        "title_status": "Clean",
        "odometer": 90_000,
    } | changes


def make_listing(url: str, **changes: object) -> dict:
    return {
        "run_id": 1,
        "url": url,
        "title": "1999 Miata",
        "price": 6_500,
        "post_date": date(2021, 3, 1),
        "post_text": "Runs well.",
        "year": 1999,
        "location": "Northtown",
        "state": "Northland",
        "condition": "Good",
        "transmission": "Manual",
        "title_status": "Clean",
        "odometer_imputation": "Actual Mileage",
        "odometer": 90_000,
        "day": "Monday",
        "month": "March",
        "generation": "NB",
        "condition_estimated": "Actual",
        "hardtop_desc": "No",
    } | changes


def make_link_check(url: str, status: int | None, **offset: float) -> dict:
    return {"url": url, "checked_at": make_timestamp(**offset), "status": status}


def make_city_lookup_row(
    sheet_row: int,
    host: str | None,
    location: str | None = "Northtown",
    state: str | None = "Northland",
) -> dict:
    return {
        "sheet_row": sheet_row,
        "url_string": host,
        "location": location,
        "state": state,
    }


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLE_SCHEMAS[table].toNullable())
    )


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, rows), TABLE_SCHEMAS[table].toNullable()
    )


def write_file(path: Path, table: str, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def write_data_dir(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are empty."""
    for name in TABLE_SCHEMAS:
        write_file(Path(get_table_path(str(folder), name)), name, tables.get(name, []))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_url(df: DataFrame, *columns: str) -> dict:
    """Map each URL to the given column values, or to the full row if none are given. URLs must be unique."""
    rows = collect_rows(df)
    assert len({row["url"] for row in rows}) == len(rows)
    if len(columns) == 1:
        return {row["url"]: row[columns[0]] for row in rows}
    return {
        row["url"]: tuple(row[name] for name in columns) if columns else row
        for row in rows
    }


def run_sql(sql: str, data_dir: str, **table_overrides: Iterable[dict]) -> list[dict]:
    """Run SQL in DuckDB against a data directory, optionally overriding tables with the given rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            table = (
                make_arrow_table(name, table_overrides[name])
                if name in table_overrides
                else pq.read_table(get_table_path(data_dir, name))
            )
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats with a 1e-9 tolerance."""

    def normalize_rows(rows: DataFrame | Iterable[dict]) -> list[dict]:
        utc_rows = [
            {
                name: value.astimezone(UTC) if isinstance(value, datetime) else value
                for name, value in row.items()
            }
            for row in (collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        ]
        return sorted(
            utc_rows,
            key=lambda row: [
                repr(row[name]) for name in sorted(row) if type(row[name]) is not float
            ],
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual_rows = normalize_rows(actual)
    expected_rows = normalize_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} instead of {list(expected_row)}"
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} instead of {expected_row}"


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
