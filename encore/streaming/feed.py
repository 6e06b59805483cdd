"""The live sales feed as a streaming DataFrame.

The feed is a folder where files of sales land over time; the file source
picks up new files in arrival order.  The schema is fixed, so nothing is
inferred from the first file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.sources.schemas import RAW_SCHEMAS

# Files of the sales feed inside a table folder: the table itself and any
# further files delivered beside it.
SALES_FILES = "ticket_sales*.parquet"


def sales_stream(spark: SparkSession, feed_dir: str, file_glob: str | None = SALES_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the sales files under ``feed_dir``.

    ``max_files_per_trigger`` bounds each micro-batch, so a backlog is worked
    off in several batches instead of one.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["ticket_sales"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_dir)
