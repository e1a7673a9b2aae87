"""Spark session setup for running jobs from the command line."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance and storage tuning only; these settings do not affect results.
SETTINGS = {
    # Clean up unreferenced checkpoints, which would accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches reuse more generated code than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session from :data:`SETTINGS` and ``settings``; ``spark-submit`` sets the rest."""
    builder = SparkSession.builder.appName("doorstep").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
