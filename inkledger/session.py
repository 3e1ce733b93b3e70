"""Spark session configuration for command-line runs. The jobs themselves never change a session's settings."""

from pyspark.sql import SparkSession


def session_builder() -> SparkSession.Builder:
    """Return a builder that leaves the master and resource settings to ``spark-submit`` or the caller."""
    return (
        SparkSession.builder.appName("inkledger").config("spark.ui.enabled", "false")
        # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # The nightly run and each streaming micro-batch use more generated classes than the default cache size of 100.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
    )
