"""Emit lineage run events for this library's own builds."""

import json
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import from_micros
from tillwatch.sources.files import Folder
from tillwatch.sources.inputs import SCHEMAS


class EventFolder:
    """A folder of JSON files, one per event, using the ``lineage_events`` schema."""

    def __init__(self, spark: SparkSession, path: str, namespace: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._namespace = namespace

    def read(self) -> DataFrame:
        """Read all emitted events as input for the lineage jobs."""
        return self._spark.read.schema(SCHEMAS["lineage_events"]).json(
            self._folder.path
        )

    @contextmanager
    def run(self, job: str, inputs: Sequence[str]) -> Iterator[dict]:
        """Emit START, then COMPLETE or FAIL, around the build of the dataset named ``job``.

        Entries added to the yielded dict are reported as output statistics in the COMPLETE event.
        """
        statistics: dict = {}
        run = {"runId": str(uuid.uuid4())}
        output = self._named(job)
        common_fields = {
            "job": output,
            "inputs": [self._named(name) for name in inputs],
        }
        self._emit("START", run=run, outputs=[output], **common_fields)
        try:
            yield statistics
        except Exception as error:
            failed_run = run | {"facets": {"errorMessage": {"message": str(error)}}}
            self._emit("FAIL", run=failed_run, outputs=[output], **common_fields)
            raise
        output_with_stats = output | {"outputFacets": {"outputStatistics": statistics}}
        self._emit("COMPLETE", run=run, outputs=[output_with_stats], **common_fields)

    def _named(self, name: str) -> dict:
        return {"namespace": self._namespace, "name": name}

    def _emit(self, event_type: str, **fields) -> None:
        event_id = time.time_ns()
        now = from_micros(event_id // 1000).isoformat()
        payload = json.dumps({"eventType": event_type, "eventTime": now, **fields})
        record = {"event_id": event_id, "received_at": now, "payload": payload}
        self._folder.create_json(f"{event_id}.json", record)
