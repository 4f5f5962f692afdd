"""Text report of the five most-updated customers and the mean age in a delivery."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from recordlake.functions.dates import age_days
from recordlake.plans.analysis.measures import UPDATE_COUNT, mean_age, rank_by_updates
from recordlake.schema import BIRTH_DATE, KEY
from recordlake.sources import files
from recordlake.sources.dataset import create_small_df
from recordlake.sources.deliveries import UNCLOSED_QUOTE, open_delivery


@dataclass(frozen=True)
class Analysis:
    """Customer ranking and mean age over all records. ``avg_age`` is None if there are no valid birth dates."""

    run_date: date
    top: list[Row]
    avg_age: float | None

    def text(self) -> str:
        """Render the report as plain text."""
        ranking = [
            f"{row.position:>8}  {row[KEY]:>19}  {row[UPDATE_COUNT]:>16}"
            for row in self.top
        ]
        age = "unknown" if self.avg_age is None else f"{self.avg_age:.2f} years"
        lines = [
            "CUSTOMER ANALYSIS",
            f"Run date: {self.run_date}",
            "",
            "Most-updated customers (every record is one update)",
            f"position  {KEY:>19}  {UPDATE_COUNT}",
            *ranking,
            "",
            f"Mean age (null and future birth dates are ignored): {age}",
        ]
        return "\n".join(lines) + "\n"

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the ranking as a DataFrame, with the mean age repeated on every row."""
        schema = f"position int, {KEY} bigint, {UPDATE_COUNT} bigint, avg_age double"
        return create_small_df(
            spark, ((*row, self.avg_age) for row in self.top), schema
        )


def analyse(records: DataFrame, run_date: date) -> Analysis:
    """Compute the customer ranking and mean age in a single pass over the records."""
    customer_stats = _aggregate_by_customer(records, run_date).persist()
    try:
        return _build_analysis(customer_stats, run_date)
    finally:
        customer_stats.unpersist()


def analyse_files(
    spark: SparkSession,
    input_path: str,
    report_path: str,
    run_date: date,
    by_line: bool = False,
) -> Analysis:
    """Analyse the customer CSV files at ``input_path`` and write the report.

    Records are parsed the same way as during ingestion. Files that ingestion would reject for an unclosed quote are
    also rejected here, leaving the previous report unchanged. With ``by_line``, each line is one record regardless
    of quoting.
    """

    def aggregate(records: DataFrame) -> DataFrame:
        return _aggregate_by_customer(
            records, run_date, bool_or(UNCLOSED_QUOTE).alias(UNCLOSED_QUOTE)
        )

    with open_delivery(spark, input_path, by_line, aggregate) as (customer_stats, _):
        analysis = _build_analysis(customer_stats, run_date)
    files.write_text(spark, report_path, analysis.text())
    return analysis


def _aggregate_by_customer(
    records: DataFrame, run_date: date, *extra_aggs: Column
) -> DataFrame:
    days = age_days(BIRTH_DATE, run_date)
    return records.groupBy(KEY).agg(
        count("*").alias(UPDATE_COUNT),
        F.sum(days).alias("days"),
        count(days).alias("aged"),
        *extra_aggs,
    )


def _build_analysis(customer_stats: DataFrame, run_date: date) -> Analysis:
    avg_age = customer_stats.select(mean_age(F.sum("days"), F.sum("aged"))).first()[0]
    return Analysis(run_date, rank_by_updates(customer_stats).collect(), avg_age)
