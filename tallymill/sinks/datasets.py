"""Writers for datasets: directories of files written in parallel and overwritten on rerun."""

import re

from pyspark.sql import DataFrame, SparkSession

from tallymill import storage
from tallymill.operators.ranking import SortOrder, sort_rows

_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d+.*\.(parquet|json)|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc|\w+=.*"
)


def write_dataset(
    df: DataFrame, path: str, *, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Write a DataFrame as ``parquet`` or ``json`` lines without repartitioning; read it back."""
    spark = df.sparkSession
    require_safe_overwrite(spark, path)
    df.write.save(path, file_format, "overwrite", ignoreNullFields="false", **options)
    return spark.read.load(path, file_format, df.schema)


def write_sorted(
    df: DataFrame, path: str, order: SortOrder, **options: str
) -> DataFrame:
    """Like `write_dataset`, but rows are globally sorted when files are read in name order."""
    return write_dataset(sort_rows(df, order), path, **options)


def write_uncompressed_parquet(df: DataFrame, path: str) -> DataFrame:
    """Like `write_dataset`, but write uncompressed Parquet for readers without codec support."""
    return write_dataset(df, path, compression="none")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_column: str,
    *,
    keep_other_folders: bool = False,
    rebalance: bool = True,
) -> None:
    """Write Parquet partitioned by a column.

    ``rebalance`` writes each small partition as one file and splits large ones across tasks.
    ``keep_other_folders`` enables dynamic overwrite, replacing only the partitions in ``df``.
    """
    require_safe_overwrite(df.sparkSession, path)
    mode = "dynamic" if keep_other_folders else "static"
    output_df = df.hint("rebalance", partition_column) if rebalance else df
    writer = output_df.write.option("partitionOverwriteMode", mode)
    writer.parquet(path, mode="overwrite", partitionBy=partition_column)


def write_and_read_partitioned(
    df: DataFrame, path: str, partition_column: str, **options: bool
) -> DataFrame:
    """Write with `write_partitioned` and read the whole table back."""
    write_partitioned(df, path, partition_column, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the path holds anything but a dataset, so a typo cannot destroy unrelated files."""
    names = (entry.rsplit("/", 1)[-1] for entry in storage.glob_paths(spark, path, "*"))
    if storage.is_file(spark, path) or not all(
        map(_SPARK_OUTPUT_PATTERN.fullmatch, names)
    ):
        raise FileExistsError(
            f"{path} holds something other than a dataset; choose another path."
        )
