"""Column expression helpers shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, shiftrightunsigned, transform, xxhash64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda references it for every element."""
    return transform(array(value), body)[0]


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns of ``df``, quoted so that special characters in their names are safe."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]
