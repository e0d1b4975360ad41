"""Tests for the classifier that predicts a car's condition from ad text. The sample ads are synthetic."""

from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import desc

from forecourt.models import holdout
from forecourt.models.naive_bayes import naive_bayes_scores
from forecourt.operators import terms
from forecourt.operators.relational import create_small_dataframe
from forecourt.queries import texts
from forecourt.queries.history import CLEAN_LISTINGS_SQL
from forecourt.queries.inputs import load_table, load_listings
from forecourt.sources.scratch import checkpoint
from tests.support import (
    assert_same_rows,
    collect_by_url,
    is_held_out,
    read_rows,
    run_sql,
    settings,
    write_data_dir,
)

DOCUMENTS_SCHEMA = (
    "url string, condition string, condition_role string, terms array<string>"
)


def test_naive_bayes_handles_high_cardinality_labels(spark):
    rows = [
        (str(number), f"garbled {number}", holdout.TRAIN, ["car", f"own{number}"])
        for number in range(1_500)
    ]
    scores_df = naive_bayes_scores(
        create_small_dataframe(
            spark, [*rows, ("new", None, holdout.PREDICT, ["own7"])], DOCUMENTS_SCHEMA
        )
    )
    ranked_scores = scores_df.orderBy(desc("probability")).collect()
    assert len(ranked_scores) == 1_500 and ranked_scores[0].label == "garbled 7"


def test_imputation_fills_only_nulls_and_beats_majority_class_baseline(
    spark, data_dir, tmp_path
):
    true_labels = {
        row["url"]: row["condition"] for row in run_sql(CLEAN_LISTINGS_SQL, data_dir)
    }
    masked_rows = [
        (
            row | {"condition": None}
            if is_held_out(row["url"]) and row["condition"] != "New"
            else row
        )
        for row in read_rows(data_dir, "prep_history")
    ]
    masked_dir = write_data_dir(
        tmp_path, prep_history=masked_rows, stop_words=read_rows(data_dir, "stop_words")
    )
    stated_labels = {
        row["url"]: row["condition"] for row in run_sql(CLEAN_LISTINGS_SQL, masked_dir)
    }
    actual = collect_by_url(texts.impute_condition(spark, masked_dir))
    assert {
        url: row["stated_condition"] for url, row in actual.items()
    } == stated_labels
    assert all(
        row["condition"] == stated_labels[url]
        for url, row in actual.items()
        if stated_labels[url] is not None
    )
    imputed_rows = [row for url, row in actual.items() if stated_labels[url] is None]
    assert {row["condition_estimated"] for row in imputed_rows} == {"Estimated"}
    assert (
        {"Excellent", "Good", "Fair"}
        <= {row["condition"] for row in imputed_rows}
        <= set(stated_labels.values()) - {None}
    )
    majority_label = Counter(filter(None, stated_labels.values())).most_common(1)[0][0]
    labeled_predictions = [
        (row["condition"], true_labels[row["url"]])
        for row in imputed_rows
        if true_labels[row["url"]] is not None
    ]
    assert (
        fmean(
            (prediction == label) - (majority_label == label)
            for prediction, label in labeled_predictions
        )
        > 0.2
    )


def test_stop_word_join_fallback_matches_reference_sql(spark, odd_dir):
    joined_df = terms.with_clean_post(
        load_listings(spark, odd_dir),
        load_table(spark, odd_dir, "stop_words"),
        max_inline=3,
    )
    assert_same_rows(
        joined_df.select("url", "clean_post", "words"),
        run_sql(texts.CLEAN_POST_TEXT_SQL, odd_dir),
    )
