"""SparkSession setup with the configuration that the jobs expect."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Defaults only: values from spark-submit or spark-defaults.conf take precedence.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "railtally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override all other configuration."""
    config = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(settings or {}),
    }
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
