"""Phone format profiling and repair of numbers that fail validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from recordlake.functions.phones import (
    VALID_PHONE_MASK,
    is_valid_phone,
    phone_format_mask,
    reformat_phone,
)
from recordlake.schema import KEY, RECORD_ID, SOURCE_PHONE


def profile_phone_formats(history: DataFrame) -> DataFrame:
    """Count rows and distinct customers for each phone format mask."""
    phones = history.filter(isnotnull(SOURCE_PHONE))
    return (
        phones.groupBy(phone_format_mask(SOURCE_PHONE).alias("shape"))
        .agg(count("*").alias("row_count"), count_distinct(KEY).alias("customers"))
        .withColumns(
            {
                "share": col("row_count") / phones.agg(count("*")).scalar(),
                "is_valid": col("shape") == VALID_PHONE_MASK,
            }
        )
    )


def repair_phones(history: DataFrame) -> DataFrame:
    """Return records whose phone would be nulled in Silver, with a reformatted number if its digits are complete."""
    invalid_df = history.filter(~is_valid_phone(col(SOURCE_PHONE)))
    return invalid_df.select(
        RECORD_ID,
        KEY,
        SOURCE_PHONE,
        reformat_phone(SOURCE_PHONE).alias("repaired_phone"),
    )
