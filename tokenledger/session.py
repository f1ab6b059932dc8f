"""Session settings these jobs are planned for, applied only where a session leaves them unset.

* Adaptive execution re-plans joins and coalesces small shuffle partitions at run time, and
  splits skewed partitions of sort-merge joins.
* ANSI mode makes an amount that overflows 38 digits an error instead of a NULL.
* UTC session time; days are computed from Unix seconds in any case.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(spark: SparkSession, keep_configured: bool = True) -> SparkSession:
    """Set the recommended options; with ``keep_configured``, options given in the
    application's configuration are left as they are."""
    configured = dict(spark.sparkContext.getConf().getAll())
    for key, value in RECOMMENDED.items():
        if keep_configured and key in configured:
            continue
        spark.conf.set(key, value)
    return spark
