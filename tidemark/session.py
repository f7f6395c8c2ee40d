"""SparkSession helpers. The library works with any session; these defaults are optional tuning."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run reuses a few plans many times, and their generated code exceeds the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and cluster size are left to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_DEFAULTS | dict(settings or {})
    )
    return builder.getOrCreate()


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, str], *, override: bool = False
) -> Iterator[None]:
    """Temporarily apply session-only Spark settings, restoring the previous values on exit.

    Settings already configured on the session are left unchanged unless `override` is true.
    """
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if override or previous_values[key] is None]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if previous_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_values[key])
