"""Session settings the jobs are designed for.

The jobs leave physical choices to Spark; these settings make that work at scale:
adaptive execution re-plans joins from measured sizes (broadcasting a dimension
only when it is small, splitting a skewed key such as one very large customer),
and sizes shuffle partitions from the data instead of a fixed count.
"""

from __future__ import annotations

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Dimensions below this size are broadcast at run time; larger ones are shuffled.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(builder, shuffle_partitions: int | None = None):
    """Apply the recommended settings to a ``SparkSession.Builder``.

    ``shuffle_partitions`` is the initial partition count before adaptive
    coalescing; on a large cluster set it to a few times the total cores.
    """
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
