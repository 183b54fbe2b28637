"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable
from contextlib import closing
from itertools import batched

from pyspark.sql import SparkSession

_FRAGMENTS_PER_WRITE = 50_000


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the paths under ``base_dir`` that match a glob, or [] if the directory is missing."""
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", base_dir)
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether a path exists and is a file rather than a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


class TemporaryFolder:
    """A uniquely named directory that is deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.path = f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._made_here = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._made_here)
        self._file_system.deleteOnExit(self._made_here)

    def remove(self) -> None:
        """Delete the directory and all of its contents."""
        self._file_system.delete(self._made_here, True)
        self._file_system.cancelDeleteOnExit(self._made_here)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, fragments: Iterable[str]) -> None:
    """Stream text into a single UTF-8 file, creating parent directories as needed.

    The text is written to a temporary file and renamed, so a failure leaves any old file intact.
    """
    file_system, target_path = _resolve_hadoop_path(spark, path)
    if file_system.isDirectory(target_path):
        raise FileExistsError(f"{path} is a folder; choose another path.")
    parent_dir = file_system.makeQualified(target_path).getParent().toString()
    temp_dir = TemporaryFolder(spark, parent_dir, ".unfinished")
    try:
        _, temp_path = _resolve_hadoop_path(spark, f"{temp_dir.path}/text")
        with closing(file_system.create(temp_path)) as stream:
            for chunk in batched(fragments, _FRAGMENTS_PER_WRITE):
                stream.write("".join(chunk).encode())
        # Some file systems only rename over an existing file through FileContext with an explicit
        # OVERWRITE option.
        if not file_system.rename(temp_path, target_path):
            hadoop = spark._jvm.org.apache.hadoop.fs
            options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            file_context = hadoop.FileContext.getFileContext(
                file_system.getUri(), file_system.getConf()
            )
            file_context.rename(temp_path, target_path, options)
    finally:
        temp_dir.remove()
