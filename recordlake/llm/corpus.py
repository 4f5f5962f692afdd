"""Readers for corpus tables and tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from recordlake.sources import files

# Spark's default batch sizes assume short rows. With full documents, a batch would take tens of megabytes.
_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
_REPARTITION_SIZE_RANGE = range(4 * 2**20, 128 * 2**20)


def use_small_batches(spark: SparkSession) -> None:
    """Reduce the session's Arrow and Parquet batch sizes for long texts, unless they are already configured."""
    for name, value in _BATCH_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``: documents, labels, embeddings or benchmark."""
    use_small_batches(spark)
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    disk_usage = files.get_disk_usage(spark, path)
    # A single small file is read by one task, and processing its texts costs far more than repartitioning them.
    if (
        name == "documents"
        and disk_usage.files == 1
        and disk_usage.size in _REPARTITION_SIZE_RANGE
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return df


def read_tokenizer_file(name: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file from ``directory`` (default: ``$TOKENIZER_DIR``). Only the driver needs access to it."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
