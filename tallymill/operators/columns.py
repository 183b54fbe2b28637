"""Schema operators for selecting, adding, renaming and casting columns."""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnotnull, struct
from pyspark.sql.types import DataType, StructType


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, such as parsed text, evaluating each once per row.

    With ``withColumns``, the optimizer copies an expression into every filter on its result.
    A generator acts as an optimization barrier, so the columns are emitted by a one-row ``inline``.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name not in columns]
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_cols, inline(array(computed)))


def filter_computed_not_null(df: DataFrame, name: str) -> DataFrame:
    """Drop rows where an expensive column is null, without evaluating it twice."""
    return with_computed(df, **{name: col(name)}).filter(isnotnull(name))


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using an old-to-new name ``mapping``, in mapping order."""
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in mapping.items())
    )


def ensure_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any columns of ``schema`` that are missing from ``df``, filled with nulls."""
    missing = [field for field in schema if field.name not in df.columns]
    nulls = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
        for f in missing
    )
    return df.selectExpr("*", *nulls)


def conform_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them, making different sources comparable."""
    return df.selectExpr(
        *(
            f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in schema
        )
    )


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into one column per leaf field. Arrays are left unchanged."""

    def iter_leaves(column: Column, name: str, data_type: DataType) -> Iterator[Column]:
        if not isinstance(data_type, StructType):
            yield column.alias(name)
            return
        for field in data_type:
            yield from iter_leaves(
                column[field.name], name + separator + field.name, field.dataType
            )

    return df.select(
        *(
            leaf
            for f in df.schema
            for leaf in iter_leaves(col(quoted(f.name)), f.name, f.dataType)
        )
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any union or join."""
    return ensure_columns(spark.range(0).select(), schema).limit(0)


def union_all(dfs: Iterable[DataFrame], *, fill_lacking: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_lacking``, missing columns become null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_lacking), dfs)
