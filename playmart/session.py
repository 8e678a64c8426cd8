"""A SparkSession with the settings these jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    # Runtime re-planning: coalesce small shuffles, turn joins whose measured
    # side is small into broadcasts, and split the partitions of hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Reports are labelled in UTC; the expressions do not depend on it, but
    # displayed timestamps do.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def create_session(
    app_name: str = "playmart", master: str | None = None, **conf: str
) -> SparkSession:
    """Get or create a session with ``DEFAULTS`` overridden by ``conf``.

    Keys in ``conf`` use underscores for dots (``spark_sql_shuffle_partitions``)
    or are passed as a dict via ``**{"spark.x": "y"}``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULTS)
    settings.update({k.replace("_", ".") if "." not in k else k: v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
