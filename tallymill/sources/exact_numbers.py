"""Lossless parsing and arithmetic for numeric strings of varying decimal scale."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, raise_error, when
from pyspark.sql.types import DataType, DecimalType, StringType, StructType

from tallymill.errors import DataError
from tallymill.functions.numbers import decimals_needed, parse_as, parse_number
from tallymill.operators.columns import with_computed
from tallymill.session import session_settings

# A product's scale is the sum of its factors' scales. Reserve 10 of 38 digits for the integer part.
MAX_DECIMALS = 28

# Exclude this AQE rule because it prunes empty stages along with their observed metrics.
_OBSERVATION_SETTINGS = {
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
}


@contextmanager
def exact_arithmetic(spark: SparkSession) -> Iterator[None]:
    """Temporarily make decimal results that do not fit raise an error instead of being rounded."""
    settings = {
        "spark.sql.ansi.enabled": "true",
        "spark.sql.decimalOperations.allowPrecisionLoss": "false",
    }
    with session_settings(spark, settings):
        yield


def compute_with_exact_types[T](
    raw_df: DataFrame,
    schema: StructType,
    compute: Callable[[DataFrame], T],
    *,
    lenient: bool = False,
) -> T:
    """Cast string columns losslessly and return the result of ``compute`` on all rows.

    The first attempt uses the schema's types and observes any values that do not fit, such as 1.5
    in an integer column. If there are any, ``compute`` is rerun with decimals of the required
    scale. A number that cannot be represented exactly fails the job. Non-numeric values also fail
    it, unless ``lenient`` is set, in which case they become null. ``compute`` must consume the
    entire DataFrame exactly once and have no side effects.
    """
    column_types = {
        field.name: field.dataType for field in schema if field.dataType != StringType()
    }
    scale_observation = Observation()
    observed_df = _parsed(raw_df, column_types, lenient).observe(
        scale_observation,
        *(
            F.max(decimals_needed(col(f"_misfit_{name}"))).alias(name)
            for name in column_types
        ),
    )
    with (
        exact_arithmetic(raw_df.sparkSession),
        session_settings(raw_df.sparkSession, _OBSERVATION_SETTINGS),
    ):
        result = compute(observed_df.select(schema.names))
        required_scales = {
            name: scale
            for name, scale in scale_observation.get.items()
            if scale is not None
        }
        if not required_scales:
            return result

        scales = {
            name: max(getattr(dtype, "scale", 0), required_scales.get(name, 0))
            for name, dtype in column_types.items()
        }
        if sum(scales.values()) > MAX_DECIMALS:
            raise DataError(
                f"The {' and '.join(required_scales)} have too many decimals to be kept exactly."
            )
        widened_df = _parsed(
            raw_df,
            {name: DecimalType(38, int(scale)) for name, scale in scales.items()},
            lenient,
        )
        checked_columns = {name: _raise_on_lossy_cast(name) for name in column_types}
        return compute(
            with_computed(widened_df, **checked_columns).select(schema.names)
        )


def _parsed(
    raw_df: DataFrame, column_types: dict[str, DataType], lenient: bool
) -> DataFrame:
    """Cast each column to its type, storing numbers that do not fit in ``_misfit_<name>``."""
    renamed_df = raw_df.withColumnsRenamed(
        {name: f"_misfit_{name}" for name in column_types}
    )
    typed_df = with_computed(
        renamed_df,
        **{
            name: parse_as(col(f"_misfit_{name}"), dtype)
            for name, dtype in column_types.items()
        },
    )

    def get_uncastable_number(name: str) -> Column:
        raw_value = col(f"_misfit_{name}")
        error_expr = raise_error(concat(lit(f"A {name} is no number: "), raw_value))
        numeric_text = when(parse_number(raw_value).isNotNull(), raw_value).otherwise(
            None if lenient else error_expr
        )
        return when(isnull(name) & raw_value.isNotNull(), numeric_text)

    return with_computed(
        typed_df,
        **{f"_misfit_{name}": get_uncastable_number(name) for name in column_types},
    )


def _raise_on_lossy_cast(name: str) -> Column:
    error_expr = raise_error(
        concat(lit(f"A {name} cannot be kept exactly: "), f"_misfit_{name}")
    )
    return when(isnull(f"_misfit_{name}"), col(name)).otherwise(error_expr)
