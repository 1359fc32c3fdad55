"""Replay a stored table through a streaming job for backfills or testing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros, zeroifnull

from tillwatch.functions.columns import ColumnOrName, as_column
from tillwatch.functions.times import from_micros, timestamp_literal
from tillwatch.sources.scratch import scratch_folder
from tillwatch.streaming.jobs import StreamJob


def replay(
    job: StreamJob, df: DataFrame, arrival_col: ColumnOrName, num_intervals: int = 2
) -> None:
    """Feed ``df`` to the job unchanged as files, split into equal intervals of ``arrival_col``.

    Arrival times must be non-null. The job is started and stopped for each interval, so it resumes
    from its checkpoint just as it would after an outage.
    """
    bound_exprs = (
        zeroifnull(unix_micros(agg_fn(arrival_col))) for agg_fn in (F.min, F.max)
    )
    min_micros, max_micros = df.select(*bound_exprs).first()
    step = (max_micros - min_micros) // num_intervals + 1
    input_dir = scratch_folder(job.spark, "inbox")
    for start in range(min_micros, max_micros + 1, step):
        bounds = (
            timestamp_literal(from_micros(micros))
            for micros in (start, start + step - 1)
        )
        df.where(as_column(arrival_col).between(*bounds)).write.parquet(
            input_dir, mode="append"
        )
        job.start(input_dir).awaitTermination()
