"""Tests for batch job outputs, idempotency and failure recovery."""

from collections.abc import Iterable
from datetime import date
from pathlib import Path
from statistics import fmean

import pytest

from forecourt import cli
from forecourt.plans import curate, ingest, loading, score, upkeep
from forecourt.queries import ads, history
from forecourt.queries.inputs import LISTINGS_SQL, get_table_path
from forecourt.sources import files
from forecourt.sources.schemas import DASHBOARD, MODEL_SCORE, SchemaError
from forecourt.sources.store import KeyedTable, Table
from forecourt.sources.tables import get_finished_table, get_prep_table
from forecourt.streaming.listings import PRICE_DROPS_SCHEMA
from tests import plain_html
from tests.support import (
    ad_url,
    assert_same_rows,
    collect_by_url,
    make_link_check,
    make_directory_html,
    is_held_out,
    make_listing,
    make_listing_html,
    make_page,
    make_city_lookup_row,
    make_raw_ad,
    read_rows,
    collect_rows,
    run_sql,
    make_search_html,
    write_file,
    write_data_dir,
)

SITE = "https://north.example.org/"
HARDTOP = "hardtop|Hardtop|RF|rf|PHRT|phrt|hard top|Hard top|Hard Top"
MERGED_SQL = f"""
    SELECT *, false AS is_new FROM ({LISTINGS_SQL})
    UNION ALL BY NAME
    SELECT *, if(regexp_matches(post_text, '{HARDTOP}'), 'Yes', 'No') AS hardtop_desc, true AS is_new
    FROM ({history.CLEAN_LISTINGS_SQL}) WHERE url NOT IN (SELECT url FROM finished_history)
"""


def make_crawl_pages(*urls: str) -> list[dict]:
    return [
        make_page(1, "directory", "sites", make_directory_html(SITE)),
        make_page(
            2, "search", f"{SITE}search/cto?query=miata", make_search_html(*urls)
        ),
        *[
            make_page(10 + index, "listing", url, make_listing_html())
            for index, url in enumerate(urls)
        ],
    ]


def get_refresh_input_paths(data_dir: str) -> dict[str, str]:
    tables = {
        "pages": "fetched_pages",
        "raw": "raw_listings",
        "lookup": "city_lookup",
        "checks": "link_checks",
    }
    tables |= {
        name: name for name in ("stop_words", "prep_history", "finished_history")
    }
    return {
        parameter: get_table_path(data_dir, table)
        for parameter, table in tables.items()
    }


def drop_predicted_values(rows: list[dict]) -> list[dict]:
    """Mask imputed conditions and drop the ``run_id`` and ``predicted_price`` columns."""
    masked_rows = [
        row | {"condition": "?"} if row["condition_estimated"] == "Estimated" else row
        for row in rows
    ]
    return [
        {name: row[name] for name in row.keys() - {"run_id", "predicted_price"}}
        for row in masked_rows
    ]


def assert_prices_beat_the_mean(
    listings: Iterable[dict], scored_rows: Iterable[dict]
) -> None:
    train_prices = [row["price"] for row in listings if not is_held_out(row["url"])]
    pairs = [
        (row["price"], row["predicted_price"])
        for row in scored_rows
        if row["predicted_price"] is not None
    ]
    assert all(
        min(train_prices) <= prediction <= max(train_prices) for _, prediction in pairs
    )
    assert fmean(abs(price - prediction) for price, prediction in pairs) < fmean(
        abs(price - fmean(train_prices)) for price, _ in pairs
    )


def inject_failure_before_commit(monkeypatch: pytest.MonkeyPatch, table: str) -> None:
    """Make the next write to a table fail after its data files are written but before they are committed."""
    create_marker = files.create_marker

    def fail_once(spark, path):
        if f"/{table}/_commits/" in path:
            monkeypatch.setattr(files, "create_marker", create_marker)
            raise InterruptedError(path)
        create_marker(spark, path)

    monkeypatch.setattr(files, "create_marker", fail_once)


def test_ingest_by_run_recovers_from_failure_and_is_idempotent(
    spark, small_dir, tmp_path, monkeypatch
):
    captures = read_rows(small_dir, "fetched_pages")
    *earlier_run_ids, last_run_id = sorted({row["run_id"] for row in captures})
    paths = (
        get_table_path(small_dir, "fetched_pages"),
        get_table_path(small_dir, "city_lookup"),
        str(tmp_path / "prep"),
    )
    expected = run_sql(
        ads.PREPARE_LISTINGS_SQL,
        small_dir,
        raw_listings=plain_html.extract_discovered_raw_listings(captures),
    )

    ingest.ingest_pages(spark, *paths, runs=[last_run_id])
    inject_failure_before_commit(monkeypatch, "prep")
    with pytest.raises(InterruptedError):
        ingest.ingest_pages(spark, *paths, runs=earlier_run_ids)
    after_failure_df = get_prep_table(spark, paths[2]).read().drop("row_id")
    assert_same_rows(
        after_failure_df, [row for row in expected if row["run_id"] == last_run_id]
    )
    assert_same_rows(ingest.ingest_pages(spark, *paths, runs=earlier_run_ids), expected)
    assert_same_rows(ingest.ingest_pages(spark, *paths), expected)


def test_ingest_rejects_invalid_input_schema(spark, small_dir, tmp_path):
    wrong_table_path = get_table_path(small_dir, "raw_listings")
    lookup_path = get_table_path(small_dir, "city_lookup")
    with pytest.raises(SchemaError, match="html should be string but is missing"):
        ingest.ingest_pages(spark, wrong_table_path, lookup_path, str(tmp_path))


def test_load_page_captures_is_idempotent_and_incremental(spark, tmp_path):
    first_path = write_file(
        tmp_path / "first.parquet", "fetched_pages", make_crawl_pages(ad_url(1))
    )
    new_pages = [
        make_page(5, "listing", ad_url(1), make_listing_html()),
        make_page(6, "feed", "x", None),
        make_page(7, "search", "x", None),
    ]
    second_path = write_file(
        tmp_path / "second.parquet",
        "fetched_pages",
        make_crawl_pages(ad_url(1)) + new_pages,
    )
    output_path = str(tmp_path / "captures")
    assert_same_rows(
        loading.load_page_captures(spark, first_path, output_path),
        loading.load_page_captures(spark, first_path, output_path),
    )
    capture_counts = (
        loading.load_page_captures(spark, second_path, output_path)
        .select("kind", "verdict", "captures")
        .collect()
    )
    assert sorted(capture_counts) == [
        ("directory", "accepted", 1),
        ("feed", "bad_kind", 1),
        ("listing", "accepted", 1),
        ("listing", "repeat", 1),
        ("search", "accepted", 1),
        ("search", "no_response", 1),
    ]


def test_retry_queue_counts_quarantined_captures_as_attempts(spark, tmp_path):
    failed_captures = [
        make_page(20 + index, "listing", ad_url(1), None, status=None)
        for index in range(2)
    ]
    pages_path = write_file(
        tmp_path / "pages.parquet",
        "fetched_pages",
        make_crawl_pages(ad_url(1))[:2] + failed_captures,
    )
    loading.load_page_captures(spark, pages_path, str(tmp_path / "captures"))
    queue_df = loading.queue_missing_pages(
        spark, str(tmp_path / "captures"), str(tmp_path / "queue")
    )
    assert queue_df.collect() == [(1, ad_url(1), 2, None)]


def test_cli_processes_single_listing_end_to_end(spark, tmp_path):
    url = ad_url(1)
    input_dir = write_data_dir(
        tmp_path / "data",
        fetched_pages=make_crawl_pages(url),
        link_checks=[make_link_check(url, 200)],
    )
    csv_path = tmp_path / "sheet.csv"
    lines = [
        "sheet_row,url_string,location,state",
        "1,north.example.org,Town,NA",
        "2,north.example.org,,",
        "3,,x,y",
    ]
    csv_path.write_text("\n".join(lines))
    (
        captures_path,
        lookup_path,
        rejects_path,
        prep_path,
        finished_path,
        dashboard_path,
    ) = (str(tmp_path / f"table-{index}") for index in range(6))
    for command in [
        [
            "load-captures",
            "--pages",
            get_table_path(input_dir, "fetched_pages"),
            "--output",
            captures_path,
        ],
        [
            "load-places",
            "--sheet",
            str(csv_path),
            "--output",
            lookup_path,
            "--rejects",
            rejects_path,
        ],
        [
            "ingest",
            "--pages",
            captures_path,
            "--lookup",
            lookup_path,
            "--prep",
            prep_path,
            "--runs",
            "1",
            "2",
        ],
        [
            "curate",
            "--prep",
            prep_path,
            "--stop-words",
            get_table_path(input_dir, "stop_words"),
            "--finished",
            finished_path,
        ],
        [
            "score",
            "--finished",
            finished_path,
            "--checks",
            get_table_path(input_dir, "link_checks"),
            "--output",
            dashboard_path,
            "--trees",
            "3",
        ],
    ]:
        cli.main(command)

    rejected_df = (
        Table(spark, rejects_path, loading.UNUSED_SHEET_ROWS_SCHEMA)
        .read()
        .select("sheet_row", "reason")
    )
    assert sorted(rejected_df.collect()) == [(2, "overruled"), (3, "no_host")]
    assert collect_rows(Table(spark, dashboard_path, DASHBOARD).read()) == [
        {
            "url": url,
            "title": "1999 Miata",
            "price": 6_500,
            "post_date": date(2020, 9, 30),
            "post_text": "85k miles, hard top.",
            "year": 1999,
            "location": "Town",
            "state": "NA",
            "condition": "Excellent",
            "transmission": "Automatic",
            "title_status": "Clean",
            "odometer_imputation": "Actual Mileage",
            "odometer": 85_000,
            "day": "Wednesday",
            "month": "September",
            "generation": "NB",
            "condition_estimated": "Actual",
            "hardtop_desc": "Yes",
            "active_links": "Active Link",
            "predicted_price": 6_500.0,
        }
    ]


def test_cli_runs_stream_with_custom_rules(spark, tmp_path, capsys):
    for run_id, price in enumerate(["$900", "$500"]):
        write_file(
            tmp_path / "in" / f"{run_id}.parquet",
            "raw_listings",
            [make_raw_ad("a", run_id=run_id, price=price)],
        )
    (tmp_path / "rules").write_text('{"price_bounds": [100, 1000]}')
    paths = {
        "folder": "in",
        "checkpoint": "progress",
        "rules": "rules",
        "output": "drops",
    }
    options = [f"--{name}={tmp_path / path}" for name, path in paths.items()]
    cli.main(["stream-price-drops", *options, "--files-per-batch=1", "--percent=40"])
    assert KeyedTable(
        spark, str(tmp_path / "drops"), PRICE_DROPS_SCHEMA, ["url"]
    ).read().collect() == [("a", 0, 900, 1, 500)]
    cli.main(["folders", "--table", str(tmp_path / "drops")])
    assert capsys.readouterr().out.splitlines() == [
        f"live {tmp_path}/drops/commit_id={commit_id}" for commit_id in (1, 2)
    ]


def test_cli_runs_query_and_rejects_unknown_name(spark, small_dir, tmp_path):
    cli.main(
        [
            "query",
            "--name",
            "run_churn",
            "--data-dir",
            small_dir,
            "--output",
            str(tmp_path / "churn"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "churn")),
        run_sql(history.RUN_CHURN_SQL, small_dir),
    )
    with pytest.raises(SystemExit, match="choose from: .*run_churn"):
        cli.main(["query", "--name", "churn", "--data-dir", small_dir])


@pytest.mark.parametrize("job", cli.JOBS)
def test_cli_prints_help_for_every_job(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0 and "_empty" not in capsys.readouterr().out


def test_compaction_recovers_from_failure_and_preserves_listings(
    spark, small_dir, tmp_path, monkeypatch
):
    table = get_finished_table(spark, str(tmp_path / "finished"))
    upkeep.import_finished_history(
        spark, get_table_path(small_dir, "finished_history"), table.path
    )
    inject_failure_before_commit(monkeypatch, "finished")
    with pytest.raises(InterruptedError):
        upkeep.compact_finished_history(spark, table.path)
    assert_same_rows(table.read(), read_rows(small_dir, "finished_history"))
    for _ in range(2):
        upkeep.compact_finished_history(spark, table.path)
        assert_same_rows(table.read(), run_sql(LISTINGS_SQL, small_dir))
        assert (
            spark.read.parquet(table.path).count() == table.read().count()
            and not table.obsolete_folders()
        )


def test_export_has_no_duplicate_urls_after_failure_and_retry(
    spark, small_dir, tmp_path, monkeypatch
):
    paths = (
        get_table_path(small_dir, "finished_history"),
        get_table_path(small_dir, "link_checks"),
        str(tmp_path / "export"),
    )
    urls = sorted(collect_by_url(score.export_dashboard_csv(spark, *paths)))
    inject_failure_before_commit(monkeypatch, "export")
    with pytest.raises(InterruptedError):
        score.export_dashboard_csv(spark, *paths)
    score.export_dashboard_csv(spark, *paths)
    assert (
        sorted(
            collect_by_url(
                spark.read.csv(paths[2], header=True, multiLine=True, escape='"')
            )
        )
        == urls
    )


def test_repair_places_fills_only_nulls_and_preserves_all_rows(
    spark, tmp_path, monkeypatch
):
    lookup_rows = [
        make_city_lookup_row(1, "North.example.org ", "Loose", "L"),
        make_city_lookup_row(2, "north.example.org", "", "NA"),
        make_city_lookup_row(3, ""),
    ]
    urls = [ad_url(1), ad_url(2, "NORTH.example.org:80"), "no host"]
    rows = [make_listing(url, location=None, state=None) for url in urls * 2] + [
        make_listing(ad_url(3), state="")
    ]
    input_dir = write_data_dir(
        tmp_path / "data", finished_history=rows, city_lookup=lookup_rows
    )
    paths = str(tmp_path / "finished"), get_table_path(input_dir, "city_lookup")
    upkeep.import_finished_history(
        spark, get_table_path(input_dir, "finished_history"), paths[0]
    )
    inject_failure_before_commit(monkeypatch, "finished")
    with pytest.raises(InterruptedError):
        upkeep.repair_places(spark, *paths)
    expected_updates = [
        {"state": "NA"},
        {"location": "Loose", "state": "L"},
        {},
    ] * 2 + [{}]
    for _ in range(2):
        assert_same_rows(
            upkeep.repair_places(spark, *paths),
            map(dict.__or__, rows, expected_updates),
        )


def test_backfill_resumes_with_later_runs(spark, small_dir, tmp_path):
    rows = read_rows(small_dir, "prep_history")
    median_run_id = sorted(row["run_id"] for row in rows)[len(rows) // 2]
    early_runs_path = write_file(
        tmp_path / "early.parquet",
        "prep_history",
        [row for row in rows if row["run_id"] <= median_run_id],
    )
    upkeep.backfill_finished_history(spark, early_runs_path, str(tmp_path / "store"))
    backfilled_df = upkeep.backfill_finished_history(
        spark, get_table_path(small_dir, "prep_history"), str(tmp_path / "store")
    )
    assert_same_rows(
        backfilled_df, run_sql(history.BACKFILL_FINISHED_HISTORY_SQL, small_dir)
    )


def test_validation_preserves_rows_and_partitions_by_verdict(spark, odd_dir, tmp_path):
    validated_df = upkeep.validate_prep_history(
        spark, get_table_path(odd_dir, "prep_history"), str(tmp_path)
    )
    assert_same_rows(
        validated_df.drop("dollars", "verdict"), read_rows(odd_dir, "prep_history")
    )
    assert {"verdict=valid", "verdict=no_price"} <= {
        Path(path).parent.name for path in validated_df.inputFiles()
    }


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            upkeep.upsert_current_listings,
            "raw_listings",
            history.UPSERT_CURRENT_LISTINGS_SQL,
        ),
        (upkeep.merge_listing_versions, "prep_history", history.LISTING_VERSIONS_SQL),
    ],
    ids=["current", "versions"],
)
def test_merge_handles_out_of_order_and_replayed_runs(
    spark, data_dir, tmp_path, job, table, sql
):
    run_ids = sorted({row["run_id"] for row in read_rows(data_dir, table)})
    for batch in (run_ids[1::2], run_ids[::2], run_ids[:3]):
        merged_df = job(spark, get_table_path(data_dir, table), str(tmp_path), batch)
    assert_same_rows(merged_df, run_sql(sql, data_dir))
