"""The 80/20 train/test split shared by the price and condition models.

The split hashes the URL, so it needs no shuffle and an ad's assignment is stable as the history grows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, conv, lit, md5, substring, when

from forecourt.config import ACTUAL_CONDITION

SEED = 42
TEST_PERCENT = 20

TRAIN = "train"
TEST = "test"
PREDICT = "predict"


def url_hash_bucket() -> Column:
    """Return a deterministic hash bucket from 0 to 99 based only on ``url``."""
    digest = md5(concat(lit(f"{SEED}:"), col("url")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def is_held_out() -> Column:
    """Return whether a listing is held out from training."""
    return url_hash_bucket() < TEST_PERCENT


def with_roles(listings: DataFrame) -> DataFrame:
    """Add ``bucket``, ``price_role`` and ``condition_role``. Only explicitly stated conditions count as labels."""
    split = when(col("bucket") < TEST_PERCENT, TEST).otherwise(TRAIN)
    is_labelled = (col("condition_estimated") == ACTUAL_CONDITION) & col(
        "condition"
    ).isNotNull()
    return listings.withColumn("bucket", url_hash_bucket()).withColumns(
        {
            "price_role": split,
            "condition_role": when(is_labelled, split).otherwise(PREDICT),
        }
    )


def filter_by_role(documents: DataFrame, *roles: str) -> DataFrame:
    """Return the documents whose ``condition_role`` is one of ``roles``."""
    return documents.filter(col("condition_role").isin(*roles))
