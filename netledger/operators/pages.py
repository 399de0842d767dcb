"""Preprocess a table of HTML pages for extraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netledger.functions.html_tidy import tidy_html
from netledger.session import limit_arrow_batches


def ensure_parallelism(rows: DataFrame, unique_column: str) -> DataFrame:
    """Repartition an input with few partitions across all cores before expensive per-row work.

    Text compresses so well that a single file split can take minutes to parse. Inputs that already
    have enough partitions, as large ones do, are returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= parallelism:
        return rows
    return rows.repartition(parallelism, unique_column)


def tidy_pages(pages: DataFrame, keep_source_in: str | None = None) -> DataFrame:
    """Add ``page``, the normalized form of ``html`` that the functions in ``functions.html`` expect."""
    limit_arrow_batches(pages.sparkSession)
    return ensure_parallelism(pages, "page_id").withColumn(
        "page", tidy_html(F.col("html"), keep_source_in)
    )
