"""String column profiling, for exploring a new source before writing validation rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, length

from recordlake.functions.text import strip
from recordlake.sources.dataset import create_small_df


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return one row per string column with null, blank, padded and distinct counts, length range and mode.

    All columns share one scan and one shuffle, and each distinct value is inspected once.
    """
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    counts = (
        df.unpivot([], string_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    placeholder_df = create_small_df(
        df.sparkSession,
        ((name, None, 0) for name in string_columns),
        counts.schema.toNullable(),
    )
    return (
        counts.unionByName(placeholder_df)
        .withColumn("stripped", strip("value"))
        .groupBy("column_name")
        .agg(
            expr("sum(if(value IS NULL, count, 0)) AS null_rows"),
            expr("sum(if(stripped = '', count, 0)) AS blank_rows"),
            expr("sum(if(stripped NOT IN ('', value), count, 0)) AS padded_rows"),
            count("value").alias("distinct_values"),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
            expr(
                "min_by(value, if(value IS NULL, NULL, struct(-count, value))) AS top_value"
            ),
            expr("max(if(value IS NULL, NULL, count)) AS top_rows"),
        )
    )
