"""Schemas of the input tables and the intermediate datasets passed between stages."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def required(name: str, data_type: DataType) -> StructField:
    """Define a non-nullable column."""
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    """Define a nullable column."""
    return StructField(name, data_type, nullable=True)


def columns(*fields: StructField) -> StructType:
    """Build a schema from the given fields."""
    return StructType(list(fields))


RUN_ID = required("run_id", BIGINT)
RUN_IDS = required("run_ids", ArrayType(BIGINT))
URL = required("url", STRING)

FETCHED_PAGES = columns(
    required("fetch_id", BIGINT),
    RUN_ID,
    required("kind", STRING),
    URL,
    required("fetched_at", TIMESTAMP),
    optional("status", INT),
    optional("html", STRING),
)

# Raw, unparsed fields extracted from a listing page.
PAGE_FIELDS = columns(
    optional("title", STRING),
    optional("price", STRING),
    optional("post_time", STRING),
    optional("post_text", STRING),
    optional("features", STRING),
    optional("headline", STRING),
)
RAW_LISTINGS = columns(RUN_ID, URL, *PAGE_FIELDS)

# A single observation of a listing, parsed but not yet validated.
OBSERVATION = columns(
    URL,
    required("title", STRING),
    optional("price", STRING),
    optional("post_time", STRING),
    required("post_text", STRING),
    required("year", INT),
    optional("location", STRING),
    optional("state", STRING),
    optional("condition", STRING),
    optional("transmission", STRING),
    optional("title_status", STRING),
    required("odometer", BIGINT),
)
PREPARED = columns(RUN_ID, *OBSERVATION)
# ``row_id`` orders the rows within a single write.
PREP_HISTORY = columns(required("row_id", BIGINT), *PREPARED)

# A curated listing.
LISTING = columns(
    URL,
    required("title", STRING),
    required("price", BIGINT),
    optional("post_date", DATE),
    required("post_text", STRING),
    required("year", INT),
    optional("location", STRING),
    optional("state", STRING),
    optional("condition", STRING),
    optional("transmission", STRING),
    optional("title_status", STRING),
    required("odometer_imputation", STRING),
    optional("odometer", BIGINT),
    optional("day", STRING),
    optional("month", STRING),
    optional("generation", STRING),
    required("condition_estimated", STRING),
    required("hardtop_desc", STRING),
)
FINISHED_HISTORY = columns(RUN_ID, *LISTING)
DASHBOARD_LISTING = columns(*LISTING, optional("active_links", STRING))
DASHBOARD = columns(*DASHBOARD_LISTING, optional("predicted_price", DOUBLE))

# Price model evaluation metrics for one version of the dashboard.
MODEL_SCORE = columns(
    *[
        required(name, BIGINT)
        for name in ("dashboard_commit", "listing_count", "train_count", "test_count")
    ],
    *[
        optional(name, DOUBLE)
        for name in ("test_variance", "baseline_rmse", "rmse", "r2")
    ],
)

LINK_CHECKS = columns(URL, required("checked_at", TIMESTAMP), optional("status", INT))

CITY_LOOKUP = columns(
    required("sheet_row", BIGINT),
    optional("url_string", STRING),
    optional("location", STRING),
    optional("state", STRING),
)

STOP_WORDS = columns(required("word", STRING))


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def check_schema(
    actual_schema: StructType, expected_schema: StructType, source: str
) -> None:
    """Raise ``SchemaError`` on missing columns or type mismatches.

    Extra columns are allowed. An int is accepted for a bigint, because Spark infers int for
    partition values such as ``run_id=7``.
    """
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name, "missing")
        if actual != expected and (actual, expected) != ("int", "bigint"):
            errors.append(f"{field.name} should be {expected} but is {actual}")
    if errors:
        raise SchemaError(f"{source}: " + "; ".join(errors))
