"""Streaming export of labelled series from raw StatsD lines."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.metrics.mapping import map_names, standard_mappings
from tillwatch.metrics.statsd import merge_into_series, parse_lines, partial_aggregates
from tillwatch.operators.ranking import last_row
from tillwatch.sources.revising import MergeOnReadTable
from tillwatch.streaming.jobs import StatefulJob

_STATE_KEYS = ["exporter", "raw_name", "kind"]


class SeriesUpdates(StatefulJob):
    """Maintains the current value of every counter, gauge and timer.

    The state holds one running aggregate per exporter, name and kind. Updated aggregates are mapped
    to series and appended. Reads select the version with the most observations for each key.
    """

    input_table = "statsd_lines"

    def __init__(
        self, spark: SparkSession, folder: str, mappings: DataFrame | None = None
    ):
        self.series = MergeOnReadTable(
            spark,
            f"{folder}/series",
            lambda df: last_row(df, _STATE_KEYS, "observations"),
        )
        self._mappings = standard_mappings(spark) if mappings is None else mappings
        super().__init__(spark, folder, [self.series])

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return (
            parse_lines(stream)
            .where("kind IS NOT NULL")
            .groupBy(*_STATE_KEYS)
            .agg(*partial_aggregates())
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates = map_names(batch, self._mappings).where("metric IS NOT NULL")
        self.series.append(updates.drop("buckets"))

    def read(self) -> DataFrame:
        return merge_into_series(self.series.read())
