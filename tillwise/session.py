"""SparkSession setup with configuration tuned for these jobs. The jobs also run in any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configuration that must be set before the session starts.
START_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs repeat the same stages, so keep their compiled code in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# The default 10,000-row Arrow batches suit narrow tables but use a lot of off-heap memory with text columns.
ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
SQL_DEFAULTS = {
    **ARROW_DEFAULTS,
    # Broadcasting a catalogue of a few million products is far cheaper than shuffling all order lines.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # A best-selling product skews the join whenever the catalogue is too large to broadcast.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark renders the plan as text after every stage, even though the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
}
# In local mode the input may be only a few megabytes, which Spark would otherwise process on a single core.
LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Both ``settings`` and ``spark-submit`` options override the SQL defaults."""
    builder = SparkSession.builder.appName("tillwise").config(
        map={**START_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(
        spark, {**SQL_DEFAULTS, **(LOCAL_DEFAULTS if is_local(spark) else {})}
    )
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply defaults for config keys that are not already set. Call this from applications, never from operators."""
    current_conf = spark.conf.getAll
    for key, value in defaults.items():
        if key not in current_conf:
            spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that AQE cannot size, capped at one per core in local mode."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else partitions
    )
