"""Read every file in a folder in full. Spark's built-in readers skip empty files and names that start with _ or a dot."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.operators.combine import union_all
from netledger.storage import Scratch, arrow_uri

_ENTRY_SCHEMA = "path string, name string, is_folder boolean, modified_micros long"
_ARROW_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "name": pa.string(),
        "is_folder": pa.bool_(),
        "modified_micros": pa.int64(),
    }
)


def list_files(spark: SparkSession, folder: str, scratch: Scratch) -> DataFrame:
    """Recursively list each file's ``path``, ``name`` and ``modified_at``, breadth-first on the executors."""
    uri = arrow_uri(spark, folder)

    def list_folder_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            file_infos = file_system.get_file_info(FileSelector(path or root))
            entries = [
                (
                    info.path,
                    info.base_name,
                    info.type == FileType.Directory,
                    (info.mtime_ns or 0) // 1000,
                )
                for info in file_infos
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(_ARROW_ENTRY_SCHEMA))
            )

    level_dfs = []
    folders_df = spark.range(1, numPartitions=1).selectExpr("'' AS path")
    while not folders_df.isEmpty():
        level_dfs.append(
            scratch.stage(folders_df.mapInArrow(list_folder_entries, _ENTRY_SCHEMA))
        )
        folders_df = (
            level_dfs[-1]
            .filter("is_folder")
            .repartition(spark.sparkContext.defaultParallelism, "path")
        )
    files_df = union_all(level_dfs).filter("NOT is_folder")
    return files_df.selectExpr(
        "path", "name", "timestamp_micros(modified_micros) AS modified_at"
    )


def with_file_text(files_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``text`` column with the exact contents of each file that :func:`list_files` found in the folder."""
    spark = files_df.sparkSession
    uri = arrow_uri(spark, folder)

    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, _ = FileSystem.from_uri(uri)
        for path in (path for paths in batches for path in paths.to_pylist()):
            with file_system.open_input_stream(path, compression=None) as stream:
                yield pa.array([stream.read()], pa.binary())

    repartitioned_df = files_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return repartitioned_df.withColumn(
        "text", F.arrow_udf(read_contents, "binary")("path").cast("string")
    )
