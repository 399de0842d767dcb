"""Write one named file per row, which Spark's built-in writers do not support."""

import uuid
from urllib.parse import quote

from pyspark.sql import Column, DataFrame

from netledger.storage import arrow_uri


def write_text_files(
    rows: DataFrame, root: str, subfolder: Column, name: Column, content: Column
) -> None:
    """Write each row's ``content`` as UTF-8 to ``root/subfolder/name`` from the executors.

    Each file is written to a hidden temporary path and then renamed, so retried or speculative tasks
    produce the same complete files. File names are percent-encoded to prevent path traversal.
    """
    root_uri = arrow_uri(rows.sparkSession, root)

    def write_batches(batches):
        from pyarrow.fs import FileSystem

        file_system, root_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            folders, names, contents = (column.to_pylist() for column in batch.columns)
            for folder in set(folders):
                file_system.create_dir(f"{root_path}/{folder}")
            for folder, file_name, data in zip(folders, names, contents):
                temp_path = f"{root_path}/{folder}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(data)
                file_system.move(
                    temp_path, f"{root_path}/{folder}/{quote(file_name, safe='')}"
                )
            yield batch.select(["name"])

    files_df = rows.select(
        subfolder.alias("folder"),
        name.alias("name"),
        content.cast("binary").alias("content"),
    )
    files_df.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()
