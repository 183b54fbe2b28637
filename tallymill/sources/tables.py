"""Batch and streaming readers for Parquet tables and whole files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallymill.errors import DataError
from tallymill.operators.columns import conform_types
from tallymill.schemas import TABLES
from tallymill.workspace import materialize

FILES_PER_BATCH = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the shop's tables with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the shop's tables as a file stream."""
    # A streaming source must be a directory or a glob; the braces turn a single file into a glob.
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", TABLES[name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory, at most ``files_per_batch`` per micro-batch."""
    return build_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def build_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Build a stream reader that ingests files of any age in bounded micro-batches."""
    # By default, Spark ignores files that are more than a week older than the newest file.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet written by another tool and cast its columns to the declared types."""
    source_df = spark.read.parquet(path)
    require_columns(source_df.columns, schema.names, path)
    return conform_types(source_df, schema)


def require_columns(
    actual_columns: Sequence[str], required_columns: Sequence[str], path: str
) -> None:
    """Raise `DataError` if the data read from ``path`` is missing any required columns."""
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise DataError(f"{path} lacks the columns {', '.join(missing_columns)}.")


def scan_whole_files(
    spark: SparkSession, path: str, max_bytes: int | None = None
) -> DataFrame:
    """Read each non-empty UTF-8 file of at most ``max_bytes`` as ``file_name`` and ``body``."""
    files_df = spark.read.load(path, "binaryFile")
    return _decode_file_content(
        files_df if max_bytes is None else files_df.filter(f"length <= {max_bytes}")
    )


def scan_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return zero-byte files, such as failed uploads, with the schema of `scan_whole_files`.

    Spark lists these files but skips them when scanning. To find them, the file listing is
    distributed to the executors and anti-joined against the scanned files.
    """
    files_df = spark.read.load(path, "binaryFile")
    scanned_df = _decode_file_content(files_df)
    input_files = files_df._jdf.inputFiles()
    if len(input_files) == files_df.count():
        return scanned_df.limit(0)
    jvm = spark._jvm
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    input_files_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        input_files
    )
    java_dataset = spark._jsparkSession.createDataset(input_files_seq, string_encoder)
    file_names_df = DataFrame(java_dataset.toDF(), spark).toDF("file_name")
    return materialize(
        file_names_df.join(scanned_df, "file_name", "left_anti")
    ).withColumn("body", lit(""))


def stream_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream non-empty files from a directory, with the schema of `scan_whole_files`."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return _decode_file_content(
        build_stream_reader(spark).load(path, "binaryFile", schema)
    )


def _decode_file_content(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "input_file_name() AS file_name", "string(content) AS body"
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a small scan so that expensive parsing uses all cores.

    Streams and scans that already have enough partitions are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism)
