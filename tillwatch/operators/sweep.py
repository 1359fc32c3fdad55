"""Sequential per-group processing for logic that window functions cannot express."""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 10_000


def sweep_groups(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    func: Callable[..., Iterator[tuple]],
    output_schema: str,
    **kwargs,
) -> DataFrame:
    """Apply the generator ``func(tuples, **kwargs)`` to each group.

    It receives tuples of ``columns``, sorted by the first column, and yields tuples matching
    ``output_schema``. Rows are streamed in Arrow batches, so no group is held in memory. Each group
    is still processed by a single task, so pass pre-aggregated rows rather than raw events.
    """
    schema = StructType(
        [*(rows.schema[key] for key in keys), *StructType.fromDDL(output_schema)]
    )
    arrow_schema = to_arrow_schema(schema)
    num_keys = len(keys)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tuples = (
            row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))
        )
        results = (
            key + result
            for key, group in groupby(tuples, lambda row: row[:num_keys])
            for result in func((row[num_keys:] for row in group), **kwargs)
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    # Pickle the function's module by value so executors don't need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    partitioned = rows.select(*keys, *columns).repartition(*keys)
    return partitioned.sortWithinPartitions(*keys, columns[0]).mapInArrow(
        process_partition, schema
    )
