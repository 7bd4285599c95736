"""Register user-defined SQL functions."""

from pyspark.sql import SparkSession


def create_function(
    spark: SparkSession, signature: str, body: str, database: str | None = None
) -> None:
    """Create a persistent SQL function in ``database``, or a temporary one if no database is given."""
    function_clause = f"FUNCTION {database}." if database else "TEMPORARY FUNCTION "
    spark.sql(f"CREATE OR REPLACE {function_clause}{signature} RETURN {body}")
