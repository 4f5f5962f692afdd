"""Canonical spellings for place names, so that counts are not split by case, accents or padding."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, upper

from recordlake.functions.text import squeeze, without_accents
from recordlake.operators.filters import filter_without_pushdown


def build_canonical_spelling_map(df: DataFrame, column: str) -> DataFrame:
    """Map each spelling to the most frequent variant of its normalized name, breaking ties lexicographically.

    Rows are aggregated first, so accent folding and the window only process distinct spellings.
    """
    spellings = df.groupBy(col(column).alias("spelling")).agg(
        count("*").alias("row_count")
    )
    non_blank_df = filter_without_pushdown(
        spellings.withColumn("name", squeeze("spelling")), col("name") != ""
    )
    name_window = Window.partitionBy("name")
    return non_blank_df.withColumn("name", upper(without_accents(col("name")))).select(
        "spelling",
        min_by("spelling", struct(-col("row_count"), "spelling"))
        .over(name_window)
        .alias("standard_spelling"),
        "row_count",
        F.sum("row_count").over(name_window).alias("name_rows"),
    )
