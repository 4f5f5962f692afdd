"""Customer segmentation by age, income and update frequency."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop

from recordlake.functions.dates import age_years
from recordlake.plans.customers import get_current_with_update_counts, income
from recordlake.plans.models.training import in_fixed_order
from recordlake.schema import BIRTH_DATE, KEY
from recordlake.sources.scratch import materialize
from recordlake.sources.tables import SnapshotTable

NUM_SEGMENTS = 6
FEATURE_COLUMNS = ("age", "log_income", "log_updates")


def build_features(history: DataFrame, run_date: date) -> DataFrame:
    """Build clustering features for customers with a valid birth date and a positive income."""
    return (
        get_current_with_update_counts(history, [BIRTH_DATE, "vl_renda"])
        .select(
            KEY,
            age_years(BIRTH_DATE, run_date).alias("age"),
            log(income()).alias("log_income"),
            log("updates").alias("log_updates"),
        )
        .dropna()
    )


def segment_customers(
    history: DataFrame,
    summary_table: SnapshotTable,
    run_date: date,
    num_segments: int = NUM_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Assign each customer a ``segment`` using k-means on features scaled to unit variance.

    Each segment's size and feature means are written to ``summary_table``.
    """
    customers = materialize(in_fixed_order(build_features(history, run_date), KEY))
    stddevs = customers.agg(*map(stddev_pop, FEATURE_COLUMNS)).first()
    # Round off floating-point noise that depends on task completion order. Skip constant features.
    scaled_features = [
        col(name) / float(f"{stddev:.9g}")
        for name, stddev in zip(FEATURE_COLUMNS, stddevs)
        if stddev and stddev > 1e-9
    ]
    if scaled_features:
        features_df = customers.withColumn(
            "features", array_to_vector(array(*scaled_features))
        )
        model = KMeans(
            k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
        ).fit(features_df)
        segmented_df = model.transform(features_df).drop("features")
    else:
        segmented_df = customers.withColumn("segment", lit(0))
    means = (avg(name).alias(f"mean_{name}") for name in FEATURE_COLUMNS)
    summary_table.replace(
        segmented_df.groupBy("segment").agg(count("*").alias("customers"), *means)
    )
    return segmented_df
