"""SparkSession setup for the CLI and tests."""

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply unless spark-submit or the caller overrides them.
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet stores statistics for this type, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_CLUSTER_DEFAULTS = {
    # Use RocksDB because streaming state may exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(local_cores: int | None = None, **settings: str) -> SparkSession:
    """Build a session in local mode if ``local_cores`` is set, else on the spark-submit master."""
    builder = SparkSession.builder.appName("tillwatch")
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={
                "spark.sql.shuffle.partitions": local_cores,
                "spark.driver.host": "127.0.0.1",
                "spark.driver.memory": "8g",
                "spark.ui.showConsoleProgress": "false",
            }
        )
    spark = builder.config(map=_STARTUP_CONFIG | settings).getOrCreate()

    conf = spark.sparkContext.getConf()
    is_local = spark.sparkContext.master.startswith("local")
    for key, value in (
        _DEFAULTS if is_local else _DEFAULTS | _CLUSTER_DEFAULTS
    ).items():
        if key not in settings and not conf.contains(key):
            spark.conf.set(key, value)
    return spark
