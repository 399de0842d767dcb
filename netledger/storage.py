"""Helpers for managing folders on the cluster's shared file system and staging tables there to truncate lineage.

A staged table survives executor loss, supports column pruning, and gives the planner accurate size statistics.
"""

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_RENAMES = 16

_shared_folder_lock = threading.Lock()


def join_path(folder: str, *names: str) -> str:
    return posixpath.join(folder, *names)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    with _shared_folder_lock:
        if (
            folder := spark.conf.get(CHECKPOINT_SETTING, None)
            or context.getCheckpointDir()
        ):
            return folder
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="netledger-"))
        return context.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path under the shared folder."""
    return join_path(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for the job output ``name``: under ``output_dir`` if given, otherwise a new folder."""
    return join_path(output_dir, name) if output_dir else new_folder(spark, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark resolves it."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an Arrow file system URI, for tasks that open files directly."""
    return qualify_path(spark, path).replace("s3a://", "s3://", 1)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under the folder that match a glob pattern, including hidden ones."""
    file_system, hadoop_path = _get_fs_and_path(spark, join_path(folder, pattern))
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file unless it exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def _rename(file_system, source, target) -> None:
    if not file_system.rename(source, target):
        raise OSError(f"Cannot publish {source} as {target}.")


def publish_folder(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staging folder ``draft`` to ``path``, which must not exist, so that all its files appear at once."""
    file_system, target = _get_fs_and_path(spark, path)
    if file_system.exists(target):
        raise FileExistsError(path)
    file_system.mkdirs(target.getParent())
    _rename(file_system, _get_fs_and_path(spark, draft)[1], target)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created in this run."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.delete(hadoop_path, True)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new Parquet folder and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the rows in the shared folder. Use :class:`Scratch` for intermediate data that no result reads."""
    return write_and_read(rows, new_folder(rows.sparkSession, "staged"))


def new_staging_path(folder: str) -> str:
    """Return a unique staging path in the folder that is hidden from readers."""
    return join_path(folder, f"_draft-{uuid.uuid4().hex}")


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> bool:
    """Populate the folder ``path`` using ``write`` unless it exists. Return whether this call wrote it.

    Output goes to a hidden staging folder that is renamed on completion, so a failed attempt
    leaves nothing at ``path``.
    """
    if exists(spark, path):
        return False
    staging_path = new_staging_path(posixpath.dirname(path))
    write(staging_path)
    publish_folder(spark, staging_path, path)
    return True


def _publish_subfolder(
    spark: SparkSession, draft: str, path: str, name: str
) -> list[tuple[str, str]]:
    """Move a staged subfolder into ``path``. If the target exists, return the (source, target) file moves instead."""
    file_system, target = _get_fs_and_path(spark, join_path(path, name))
    source = join_path(draft, name)
    if not file_system.exists(target):
        # If a concurrent writer creates the target first, the rename nests the folder inside it, so use a hidden name.
        hidden_path = new_staging_path(draft)
        _rename(
            file_system,
            _get_fs_and_path(spark, source)[1],
            _get_fs_and_path(spark, hidden_path)[1],
        )
        _rename(file_system, _get_fs_and_path(spark, hidden_path)[1], target)
        nested_path = target.suffix(f"/{posixpath.basename(hidden_path)}")
        if not file_system.exists(nested_path):
            return []
        _rename(file_system, nested_path, _get_fs_and_path(spark, source)[1])
    return [
        (join_path(source, file_name), join_path(path, name, file_name))
        for file_name in list_names(spark, source)
    ]


def _move_file(spark: SparkSession, move: tuple[str, str]) -> None:
    _rename(*_get_fs_and_path(spark, move[0]), _get_fs_and_path(spark, move[1])[1])


def add_files(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call ``write`` on a staging folder, then move the files in its subfolders to the same subfolders of ``path``.

    A new subfolder takes one rename regardless of file count. Files for existing subfolders are moved concurrently.

    Spark's built-in appends share one temporary folder per table, so a job that commits discards the
    files of a concurrent job and publishes those left by a killed one.
    """
    staging_path = new_staging_path(path)
    write(staging_path)
    subfolders = [
        name for name in list_names(spark, staging_path) if not name.startswith("_")
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        moves = chain.from_iterable(
            pool.map(partial(_publish_subfolder, spark, staging_path, path), subfolders)
        )
        list(pool.map(partial(_move_file, spark), moves))
    remove_owned_folder(spark, staging_path)


class Scratch:
    """Context manager that stages temporary tables in dedicated folders and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: dict[str, DataFrame] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.keep_only()

    def stage(self, rows: DataFrame) -> DataFrame:
        folder = new_folder(self._spark, "scratch")
        self._tables[folder] = write_and_read(rows, folder)
        return self._tables[folder]

    def stage_by(self, rows: DataFrame, *partition_columns: str) -> DataFrame:
        """Stage the rows partitioned by low-cardinality columns, so that filters on them can prune partitions."""
        folder = new_folder(self._spark, "scratch")
        rows.write.partitionBy(*partition_columns).parquet(folder)
        self._tables[folder] = (
            self._spark.read.schema(rows.schema).parquet(folder).select(rows.columns)
        )
        return self._tables[folder]

    def stage_and_count(
        self, rows: DataFrame, condition: str = "true"
    ) -> tuple[DataFrame, int]:
        """Stage the rows and count those matching the condition during the write."""
        observation = Observation()
        return self.stage(
            rows.observe(observation, F.expr(f"count_if({condition}) AS n"))
        ), observation.get.get("n", 0)

    def keep_only(self, *retained_dfs: DataFrame) -> None:
        """Delete all tables staged by this instance except the given ones, e.g. to clean up earlier iterations."""
        for folder, staged_df in list(self._tables.items()):
            if not any(staged_df is retained_df for retained_df in retained_dfs):
                remove_owned_folder(self._spark, folder)
                del self._tables[folder]
