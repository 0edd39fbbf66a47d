"""SparkSession builders tuned for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Java's built-in case mapping is sufficient here, and loading ICU's takes seconds per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a Python call site for each column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_cluster_session() -> SparkSession:
    """Get or create the session for a submitted job. Master, sizing and shared folder come from the submission."""
    return SparkSession.builder.appName("duewise").config(map=SETTINGS).getOrCreate()


def get_local_session(
    cores: int = 8, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for tests and experiments."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        # Allows tables of a few megabytes to be split across cores, if they have enough row groups.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("duewise")
    return builder.config(
        map={**SETTINGS, **local_settings, **(settings or {})}
    ).getOrCreate()
