"""SparkSession setup for running the library locally."""

from pyspark.sql import SparkSession


def create_local_session(
    cores: int = 8, memory: str = "8g", **settings: str
) -> SparkSession:
    """Start a local session. On a cluster, configure the session with ``spark-submit`` instead.

    The defaults are tuned for small inputs on a few cores and do not affect query results.
    """
    defaults = {
        "spark.driver.memory": memory,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("daybook")
    return builder.config(map=defaults | settings).getOrCreate()
