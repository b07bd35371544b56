"""Concatenate Spark part files into a single file."""

from collections.abc import Sequence
from shutil import copyfileobj
from urllib.parse import quote
from uuid import uuid4

import pyarrow.fs
from pyspark.sql import SparkSession

from tacticmap.filesystem import FileSystem

_BUFFER_BYTES = 8 << 20


def concat_files(
    spark: SparkSession, base_dir: str, file_groups: Sequence[list[str]]
) -> list[str]:
    """Concatenate each group of files (relative to ``base_dir``) and return the output paths.

    HDFS does this by relinking blocks. On other file systems, one task per group streams the bytes
    through a fixed-size buffer, using the storage credentials in the executor's environment.
    """
    fs = FileSystem(spark, base_dir)
    if fs.can_splice(base_dir):
        return [
            fs.splice([f"{base_dir}/{name}" for name in group]) for group in file_groups
        ]
    scheme, _, location = fs.resolve(base_dir).partition(":")

    def concat_group(group: list[str]) -> str:
        if scheme == "file":
            arrow_fs = pyarrow.fs.LocalFileSystem()
            root = location
        else:
            uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
            arrow_fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        # Each task attempt writes to a unique file, and only a successful one returns its path.
        output_name = uuid4().hex
        with arrow_fs.open_output_stream(
            f"{root}/{output_name}", compression=None
        ) as sink:
            for part_file in group:
                with arrow_fs.open_input_stream(
                    f"{root}/{part_file}", compression=None
                ) as source:
                    copyfileobj(source, sink, _BUFFER_BYTES)
        return f"{base_dir}/{output_name}"

    return (
        spark.sparkContext.parallelize(file_groups, len(file_groups))
        .map(concat_group)
        .collect()
    )
