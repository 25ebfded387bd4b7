"""Parse third-party owner estimates into numeric ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, regexp_extract, translate, when

from ludomart import schemas
from ludomart.functions.times import parse_instant
from ludomart.operators.dedupe import keep_last

# Matches "20,000 .. 50,000" after removing spaces and commas. 18 digits always fit in a bigint.
_OWNER_RANGE_PATTERN = r"^([0-9]{1,18})\.\.([0-9]{1,18})\z"


def clean_owner_estimates(snapshot: DataFrame) -> DataFrame:
    """Return the last ingested estimate per app, with its distinct non-empty tag names in `tags`.

    A malformed or reversed range yields null bounds; the row is kept for its other columns.
    """
    latest = keep_last(
        snapshot.where(col("appid").isNotNull()), ["appid"], ["ingest_seq"]
    )
    normalized_range = translate("owners", " ,", "")
    low, high = (
        regexp_extract(normalized_range, _OWNER_RANGE_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    derived_cols = {
        "fetched_at": parse_instant(col("extracted_timestamp")),
        "owners_low": when(low <= high, low),
        "owners_high": when(low <= high, high),
        "owners_mid": when(low <= high, (low + high) / 2),
        "tags": array_distinct(F.filter("tags.tag", lambda tag: tag != "")),
    }
    return latest.withColumns(derived_cols).select(*schemas.OWNER_ESTIMATES, "tags")
