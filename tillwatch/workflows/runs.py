"""Reports on workflow run SLOs, task retries, and failure alert latency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    max_by,
    unix_date,
    unix_micros,
    when,
)

from tillwatch.functions.columns import is_true
from tillwatch.functions.times import (
    DAY,
    HOUR,
    MICROS,
    MINUTE,
    seconds_between,
    add_seconds,
    slot_floor,
    slot_time,
    utc_date,
)
from tillwatch.operators.joins import union_all
from tillwatch.operators.running import running

RUN_LIMIT_SECONDS = 5 * MINUTE
DEADLINE_HOUR = 6
MAX_TRIES = 3

FAILURE_ALERT = "AirflowDagFailed"
ALERT_LATENCY_SLO_SECONDS = 30
ALERT_TIMEOUT_SECONDS = 5 * MINUTE

_RUN_KEYS = ["dag_id", "run_id"]


def build_run_slo_report(
    attempts: DataFrame,
    limit_seconds: float = RUN_LIMIT_SECONDS,
    deadline_hour: int = DEADLINE_HOUR,
) -> DataFrame:
    """Report each run's state and duration against the duration limit and next daily deadline."""
    timestamp_aggs = [
        F.min("scheduled_at").alias("scheduled_at"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    tasks = attempts.groupBy(*_RUN_KEYS, "task_id").agg(
        _final_state_in("failed", "upstream_failed").alias("failed"),
        _final_state_in("success").alias("succeeded"),
        *timestamp_aggs,
    )
    state_agg = (
        when(bool_or("failed"), "failed")
        .when(bool_and("succeeded"), "success")
        .otherwise("running")
    )
    runs = tasks.groupBy(*_RUN_KEYS).agg(state_agg.alias("run_state"), *timestamp_aggs)

    run_state = col("run_state")
    offset_seconds = deadline_hour * HOUR
    ended_at = when(run_state != "running", col("ended_at"))
    duration = seconds_between("started_at", ended_at)
    due_day = slot_floor(add_seconds("scheduled_at", -offset_seconds), DAY) + 1
    deadline = add_seconds(slot_time(due_day, DAY), offset_seconds)
    return runs.select(
        *_RUN_KEYS,
        "run_state",
        "started_at",
        ended_at.alias("ended_at"),
        duration.alias("duration_seconds"),
        is_true(duration > limit_seconds).alias("over_limit"),
        deadline.alias("deadline"),
        is_true((run_state == "success") & (ended_at < deadline)).alias("met_deadline"),
    )


def compute_slo_attainment(runs: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Count the finished runs that met every SLO, per workflow and deadline date.

    ``runs`` is the output of :func:`build_run_slo_report`. ``attainment`` is the fraction of good
    runs in the trailing window, which reveals degradation long before a workflow's mean duration
    triggers an alert.
    """
    meets_slo = col("met_deadline") & ~col("over_limit")
    date_window = Window.partitionBy("dag_id").orderBy(unix_date("due_date"))
    trailing_window = date_window.rangeBetween(1 - trailing_days, Window.currentRow)
    return (
        runs.where("run_state != 'running'")
        .groupBy("dag_id", utc_date("deadline").alias("due_date"))
        .agg(
            count("*").alias("runs"),
            count_if(col("run_state") == "failed").alias("failed_runs"),
            count_if("over_limit").alias("slow_runs"),
            count_if(meets_slo).alias("good_runs"),
        )
        .withColumn(
            "attainment",
            F.sum("good_runs").over(trailing_window)
            / F.sum("runs").over(trailing_window),
        )
    )


def build_retry_report(attempts: DataFrame, max_tries: int = MAX_TRIES) -> DataFrame:
    """Report per task how often retries succeed or are exhausted, and the time lost to failures."""
    has_failed = col("task_state") == "failed"
    duration_micros = greatest(
        unix_micros("ended_at") - unix_micros("started_at"), lit(0)
    )
    task_run_stats = (
        attempts.where("try_number >= 1")
        .groupBy(*_RUN_KEYS, "task_id")
        .agg(
            count("*").alias("attempts"),
            count_if(has_failed).alias("failures"),
            (_final_state_in("success") & bool_or(has_failed)).alias("recovered"),
            (_final_state_in("failed") & (F.max("try_number") >= max_tries)).alias(
                "exhausted"
            ),
            F.sum(when(has_failed, duration_micros).otherwise(0))
            .cast("double")
            .alias("lost_micros"),
        )
    )
    return task_run_stats.groupBy("dag_id", "task_id").agg(
        count("*").alias("runs"),
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failed_attempts"),
        count_if("recovered").alias("recovered_runs"),
        count_if("exhausted").alias("exhausted_runs"),
        (F.sum("lost_micros") / MICROS).alias("lost_seconds"),
    )


def compute_alert_latency(attempts: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute the latency from each run failure to its workflow's next failure alert, if any.

    Uses a forward as-of join to avoid a many-to-many join between a busy workflow's runs and posts.
    """
    failed_at = when(col("task_state") == "failed", col("ended_at"))
    failures = (
        attempts.groupBy(*_RUN_KEYS, "task_id")
        .agg(max_by(failed_at, "try_number").alias("at"))
        .where("at IS NOT NULL")
        .groupBy(*_RUN_KEYS)
        .agg(F.min("at").alias("at"))
    )
    alerts = (
        posts.where(
            (col("alertname") == FAILURE_ALERT) & (col("post_status") == "firing")
        )
        .selectExpr("subject AS dag_id", "received_at AS at")
        .distinct()
    )
    event_time = col("at")
    next_alert = col("next_alert")
    with_next_alert = running(
        union_all([failures, alerts]),
        ["dag_id"],
        -unix_micros(event_time),
        HOUR * MICROS,
        next_alert=(F.min, when(isnull("run_id"), event_time)),
    )

    alerted_at = when(
        next_alert <= add_seconds(event_time, ALERT_TIMEOUT_SECONDS), next_alert
    )
    latency = seconds_between(event_time, alerted_at)
    slo_status = (
        when(alerted_at.isNull(), "missed")
        .when(latency <= ALERT_LATENCY_SLO_SECONDS, "on_time")
        .otherwise("late")
    )
    return with_next_alert.where("run_id IS NOT NULL").select(
        *_RUN_KEYS,
        event_time.alias("failed_at"),
        alerted_at.alias("alerted_at"),
        latency.alias("latency_seconds"),
        slo_status.alias("verdict"),
    )


def _final_state_in(*states: str) -> Column:
    """Return whether a task's latest attempt ended in one of ``states``."""
    return max_by(is_true(col("task_state").isin(*states)), "try_number")
