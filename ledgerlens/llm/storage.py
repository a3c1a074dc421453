"""Written tables between the steps of an operator."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import setting, shared_dir
from ledgerlens.sources.storage import new_run_id

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession, size: str = "4m") -> AbstractContextManager[None]:
    """Rows go to Python functions in batches of about ``size`` while this is open.

    Each task holds a batch several times, in Spark and in Python, so the usual size,
    which long texts fill, takes hundreds of megabytes of an executor.
    """
    return setting(spark, BATCH_SETTING, size)


def new_folder(df: DataFrame, name: str) -> str:
    """A folder of its own under the cluster's shared checkpoint folder."""
    return f"{shared_dir(df.sparkSession)}/llm/{name}-{new_run_id()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps and retries don't compute it again."""
    folder = new_folder(df, name)
    with small_batches(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
