"""Landing folders: following one as a stream, and replaying stored rows through one.

A streaming job is a function ``follow_*(spark, landing_dir, output_dir)`` that gives a ``DataStreamWriter``
with its checkpoint set. Start it with any trigger, or call :func:`run_available` from a scheduler.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from netledger.operators.combine import union_all
from netledger.operators.ordering import split_by_range
from netledger.operators.pages import ensure_parallelism
from netledger.session import run_concurrently
from netledger.sources.tables import SCHEMAS, SITES, read_table, table_path
from netledger.storage import exists, join_path, make_folder, publish_folder


def stream_table(
    spark: SparkSession, landing_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """The Parquet files that arrive in or below ``landing_dir/<name>.parquet``, under the table's schema."""
    path = table_path(landing_dir, name)
    make_folder(spark, path)
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    ).parquet(path)


def stream_site_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Both sites' pages as one stream, with the column ``site``."""
    return union_all(
        stream_table(spark, landing_dir, f"{site}_pages").withColumn(
            "site", F.lit(site)
        )
        for site in SITES
    )


def with_checkpoint(
    writer: DataStreamWriter, output_dir: str, name: str
) -> DataStreamWriter:
    """Save the stream's progress beside its output: batch numbers mean something only while both stay together."""
    return writer.option("checkpointLocation", join_path(output_dir, "progress", name))


def run_available(writer: DataStreamWriter) -> None:
    """Resume from the saved progress, process all that has landed, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Mapping[str, str],
    output_dir: str,
    job: Callable[[SparkSession, str, str], DataStreamWriter],
    deliveries: int,
) -> None:
    """Bring a new streaming job up to date by landing stored tables in it, a delivery at a time.

    ``tables`` maps each table to the column whose rising ranges make its deliveries. The job is built
    anew for each delivery and resumes from its saved progress, just as it does under a scheduler.
    """
    landing_dir = join_path(output_dir, "landing", job.__name__)
    if exists(spark, landing_dir):
        raise ValueError(
            f"{landing_dir} has been replayed into before; a second replay would land every row twice."
        )
    batches = {
        (name, str(number)): rows
        for name, column in tables.items()
        for number, rows in enumerate(
            split_by_range(read_table(spark, data_dir, name), column, deliveries)
        )
    }
    waiting = join_path(landing_dir, "_waiting")

    def pack(name: str, number: str) -> None:
        ensure_parallelism(batches[name, number], tables[name]).write.parquet(
            join_path(waiting, name, number)
        )

    run_concurrently(spark, [partial(pack, *batch) for batch in batches])
    for number in map(str, range(deliveries)):
        if names := [name for name in tables if (name, number) in batches]:
            for name in names:
                landed = join_path(table_path(landing_dir, name), number)
                publish_folder(spark, join_path(waiting, name, number), landed)
            run_available(job(spark, landing_dir, output_dir))
