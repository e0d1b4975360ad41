"""Tests for column expressions on individual values. The ads and phone numbers are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from forecourt.config import Rules
from forecourt.functions import attributes, dates, fields, mileage, text
from forecourt.operators.relational import create_small_dataframe


def attribute(name):
    return lambda block: attributes.parse_attribute_columns(
        attributes.extract_attribute_lines(block), [name]
    )[name]


def mileage_in_body(body):
    return mileage.resolve_mileage(
        lit(0), mileage.extract_mileage_from_text(text.strip_boilerplate(body))
    )


TEXT_CASES = {
    "model year": (
        fields.model_year,
        {
            "1999 Miata": 1999,
            "99 miata": 1999,
            "06 mx5": 2006,
            "16 MX-5": 2016,
            "20 mx5": 1920,
            "199 mx5": 199,
            "2147483647": 2147483647,
            "2147483648": None,
            "Miata 1999": None,
            " 1999": None,
            "１９９９": None,
            None: None,
        },
    ),
    "names the model": (
        fields.names_model,
        {"MIATA": True, "an Mx-5": True, "mx 5": False, None: False},
    ),
    "host": (
        fields.url_host,
        {
            "https://A.example.org:80/x/y": "A.example.org:80",
            "https://": "",
            "/cto/d/x": "d",
            "x/y": None,
        },
    ),
    "price": (
        fields.parse_price,
        {
            "$6,500": 6500,
            " $1,001 ": 1001,
            "$12.50": None,
            "$-5": None,
            "$5\n": None,
            "": None,
            "9" * 19: None,
        },
    ),
    "hardtop": (
        fields.hardtop_flag,
        {
            "Hard Top included": "Yes",
            "perfect paint": "Yes",
            "phrt model": "Yes",
            "HARDTOP": "No",
            "soft top": "No",
        },
    ),
    "phone": (
        fields.phone_number,
        {"1555-010-01234 555-010-0199": "555-010-0123", "5550100123": None},
    ),
    "condition recode": (
        lambda value: fields.recode(value, Rules().condition_recodes),
        {"Salvage": "Fair", "Like New": "Excellent", "salvage": "salvage", None: None},
    ),
    "mileage in the body": (
        mileage_in_body,
        {
            "123456 miles": 123456,
            "zip 90210, 123456 miles": 123456,
            "only 8500 miles": 8500,
            "1999 model, 8500 miles": 0,
            "1999 model, 85k miles": 85000,
            "asking 4500, 85k miles": 4500,
            "85K miles": 0,
            "120,000 miles": 0,
            "call 5550100123": 555010,
            "12.5k miles": 5000,
            "998k": 998000,
            "999k": 0,
            "1085k or 85k": 0,
            "2030": 0,
            "2031": 2031,
            "00000 and 85k": 0,
            "00120": 120000,
            "12\n345": 12345,
            None: 0,
        },
    ),
    "mileage rule": (
        mileage.text_mileage_rule,
        {
            "123456": "six_digits",
            "12345": "five_digits",
            "2031": "four_digits",
            "9k": "k_suffix",
            "00000 9k": "none",
        },
    ),
    "condition attribute": (
        attribute("condition"),
        {
            "\ncondition: like new\n": "Like New",
            "condition: good\n": None,
            "\nCondition: good\n": None,
            "\ncondition: good: mostly\n": "Good",
            "\ncondition: good\n\nair conditioning: yes\n": "Goodair Conditioning",
            "\ncondition:\u00a0\t\n": "",
            "\ncondition\n": None,
            "\nx\n" * 10 + "\ncondition: good\n": "Good",
            "\nx\n" * 11 + "\ncondition: good\n": None,
            None: None,
        },
    ),
    "cylinders": (
        attribute("cylinders"),
        {"\ncylinders: 12 cylinders": "12", "\ncylinders: other": "", "": None},
    ),
    "odometer": (
        attribute("odometer"),
        {
            "\nodometer: -12": -12,
            "\nodometer: +7": 7,
            "\nodometer: 1,000": 0,
            "\nodometer: " + "1" * 16: 0,
            None: 0,
        },
    ),
    "title case": (
        text.title_case,
        {"4wd": "4Wd", "mid-SIZE": "Mid-Size", "écru o'neil": "Écru O'Neil", "": ""},
    ),
    "boilerplate": (
        text.strip_boilerplate,
        {"\nQR Code Link\n to This Post\na\nb\r": "ab\r", None: ""},
    ),
    "words": (
        text.words,
        {" A/B\u00a0(It.) [x|y]@{z},; ": ["ab", "it.", "xyz"], "": []},
    ),
    "terms": (text.terms, {"été a b_c 12 x-ray e\u0301e": ["été", "b_c", "12", "ray"]}),
    "post date": (
        dates.post_date,
        {
            "2020-09-30T23:30:00-0700": date(2020, 9, 30),
            "2020-02-29 04:13": date(2020, 2, 29),
            "2021-02-29": None,
            "2021-3-7T08:00": None,
            "0000-01-01": None,
            "yesterday": None,
        },
    ),
}
NUMBER_CASES = {
    "generation": (
        fields.generation,
        {
            1988: None,
            1989: "NA",
            1998: "NA",
            1999: "NB",
            2004: "NB",
            2005: "NC",
            2015: "NC",
            2016: "ND",
            2022: None,
        },
    ),
    "link label": (
        fields.link_label,
        {200: "Active Link", 404: "Inactive Link", 410: None, None: None},
    ),
    "thousands": (
        mileage.scale_mileage,
        {0: 0, 85: 85_000, 998: 998_000, 999: 999, -1: -1_000},
    ),
}


@pytest.mark.parametrize("name", [*TEXT_CASES, *NUMBER_CASES])
def test_expression(spark, name):
    column_fn, expected = (TEXT_CASES | NUMBER_CASES)[name]
    input_df = create_small_dataframe(
        spark,
        [[value] for value in expected],
        "value string" if name in TEXT_CASES else "value int",
    )
    assert dict(input_df.select("value", column_fn(col("value"))).collect()) == expected


def test_parses_long_text_without_truncation(spark):
    word = "a\U0001d4b6" * 100_000
    digits = "1" * 200_000
    input_df = create_small_dataframe(
        spark,
        [[f" {word} ", digits, " " * 200_000 + "85k"]],
        "word string, digits string, far string",
    )
    result_df = input_df.select(
        text.terms(col("word")),
        text.title_case(text.strip_whitespace(col("word"))),
        mileage.extract_mileage_candidates(col("digits"))["k_suffix"],
        mileage.extract_mileage_from_text(col("far")),
    )
    assert result_df.first() == ([word], word.capitalize(), None, 85_000)


def test_custom_rules_support_another_car_model(spark, tmp_path):
    path = tmp_path / "rules.json"
    path.write_text(
        '{"keywords": ["spider"], "generations": [["early", 1966, 1985]], "century_pivot": 30}'
    )
    rules = Rules.from_json(str(path))
    title = col("title")
    year = fields.model_year(title, rules)
    ads_df = create_small_dataframe(
        spark, [["72 Spider"], ["25 miata"]], "title string"
    )
    actual = ads_df.select(
        fields.names_model(title, rules), year, fields.generation(year, rules)
    ).collect()
    assert actual == [(True, 1972, "early"), (False, 2025, None)]
