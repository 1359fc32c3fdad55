"""Model expected task durations to flag slow attempts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    get,
    lit,
    ln,
    zeroifnull,
)

from tillwatch.functions.sketches import approximate_median
from tillwatch.functions.times import timestamp_literal, seconds_between, utc_date
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.scratch import materialize_measured

SLOW_FACTOR = 3

# Shrinkage prior: a weekday with this many attempts has its observed effect halved.
_WEEKDAY_PRIOR_ATTEMPTS = 30

_TASK_KEYS = ["dag_id", "task_id"]


def predict_durations(attempts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return actual and expected seconds for successful attempts scheduled at or after ``cutoff``.

    The model is additive in log seconds: a baseline per workflow and task, plus a weekday effect
    shared by all tasks. Both are medians over earlier attempts, making the model robust to the slow
    outliers it detects. A task new to a workflow falls back to its baseline in other workflows, and
    an unseen task falls back to the global baseline.
    """
    durations = attempts.where(
        "task_state = 'success' AND ended_at > started_at"
    ).select(
        "attempt_id",
        *_TASK_KEYS,
        "scheduled_at",
        F.weekday(utc_date("scheduled_at")).alias("weekday"),
        seconds_between("started_at", "ended_at").alias("actual_seconds"),
    )
    is_recent = col("scheduled_at") >= timestamp_literal(cutoff)
    training = durations.where(~is_recent)
    log_seconds = ln("actual_seconds")
    effect = _weekday_effect(
        lookup_join(training, _fit_task_baselines(training, log_seconds), _TASK_KEYS)
    )
    baselines, stats = materialize_measured(
        _fit_task_baselines(training, log_seconds - effect),
        level=zeroifnull(avg("level")),
    )
    fallbacks = baselines.groupBy("task_id").agg(
        approximate_median("level").alias("level_elsewhere")
    )

    recent = lookup_join(durations.where(is_recent), baselines, _TASK_KEYS, "left")
    baseline = coalesce("level", "level_elsewhere", lit(stats["level"]))
    return (
        lookup_join(recent, fallbacks, ["task_id"], "left")
        .select(
            "attempt_id",
            "actual_seconds",
            exp(baseline + effect).alias("expected_seconds"),
        )
        .withColumn(
            "is_slow", col("actual_seconds") > SLOW_FACTOR * col("expected_seconds")
        )
    )


def _fit_task_baselines(training: DataFrame, log_seconds: Column) -> DataFrame:
    return training.groupBy(*_TASK_KEYS).agg(
        approximate_median(log_seconds).alias("level")
    )


def _weekday_effect(with_baselines: DataFrame) -> Column:
    """Return each row's weekday effect: that weekday's median residual, shrunk toward zero."""
    median_residual = approximate_median(ln("actual_seconds") - col("level"))
    shrunk_effect = median_residual / (1 + _WEEKDAY_PRIOR_ATTEMPTS / count("*"))
    effects = dict(with_baselines.groupBy("weekday").agg(shrunk_effect).collect())
    return get(lit([effects.get(weekday, 0.0) for weekday in range(7)]), "weekday")
