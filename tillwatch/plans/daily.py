"""Daily pipeline that builds, tests and documents the marts from the source table."""

import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from tillwatch.lineage.emitting import EventFolder
from tillwatch.operators.joins import union_all
from tillwatch.operators.ranking import last_row
from tillwatch.plans.run_state import RunState
from tillwatch.quality.suite import check_models, raise_on_failure
from tillwatch.retail.models import MARTS, MODELS, STAGING, Model, with_tags
from tillwatch.retail.warehouse import Warehouse
from tillwatch.sources.inputs import create_local_dataframe

RETRY_DELAY_SECONDS = 120

_TEST_RESULTS_SCHEMA = (
    "run_id string, tested_at timestamp, model string, column_name string, test string, "
    "failures bigint, status string"
)


class DailyRun:
    """Load the product list, build and test staging, build and test the marts, and write docs.

    Each test stage is a quality gate: if staging fails its tests, the published marts are unchanged.
    ``tags`` limits the run to models with at least one of the given tags.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        products: DataFrame | None = None,
        tags: Collection[str] | None = None,
        run_id: str | None = None,
    ):
        self.warehouse = warehouse
        self.run_id = run_id or uuid.uuid4().hex
        self._products = products
        self._models = with_tags(MODELS, tags)
        spark, folder = warehouse.spark, warehouse.folder
        self.state = RunState(spark, f"{folder}/runs")
        self.events = EventFolder(
            spark, f"{folder}/lineage_events", warehouse.schema.name
        )
        self.test_results = warehouse.table("test_results", schema=_TEST_RESULTS_SCHEMA)
        self.docs = warehouse.table("docs", file_format="json")
        self._built: dict[str, dict] = {}

    def run(
        self, retry_delay_seconds: float = RETRY_DELAY_SECONDS, take_over: bool = False
    ) -> None:
        """Run the pipeline, or resume it if this ``run_id`` was already started.

        Raises :class:`~tillwatch.quality.suite.QualityError` if a quality gate fails.
        """
        self.state.carry_out(self.run_id, self._steps(), retry_delay_seconds, take_over)

    def build(self, model: Model) -> None:
        """Build and publish a model, emitting lineage events before and after."""
        with self.events.run(model.name, [model.parent.name]) as statistics:
            self._built[model.name] = self.warehouse.build(
                model, *_model_aggregates(model)
            )
            statistics["rowCount"] = self._built[model.name]["row_count"]

    def summary(self) -> DataFrame:
        """Return each published model's current totals and its test results for this run."""
        # A restart can rerun tests, so keep only the latest result of each.
        results = self.test_results.read().where(col("run_id") == self.run_id)
        test_summary = (
            last_row(results, ["model", "column_name", "test"], "tested_at")
            .groupBy("model")
            .agg(
                count("*").cast("int").alias("tests_run"),
                count_if(col("status") == "fail").cast("int").alias("tests_failed"),
                F.max(when(col("test") == "unique", col("failures"))).alias(
                    "repeated_ids"
                ),
            )
        )
        status = (
            when(col("tests_run") == 0, "skipped")
            .when(col("tests_failed") > 0, "failed")
            .otherwise("passed")
        )
        return (
            union_all(map(self._contents, self._published()))
            .join(test_summary, "model", "left")
            .fillna(0, ["tests_run", "tests_failed"])
            .withColumn("status", status)
        )

    def _steps(self) -> dict[str, Callable[[], None]]:
        steps = {}
        if self._products is not None:
            table = self.warehouse.table("product_master")
            steps["load_reference"] = partial(table.replace, self._products)
        for stage, stage_models in {"staging": [STAGING], "marts": MARTS}.items():
            if models := [model for model in stage_models if model in self._models]:
                steps[f"run_{stage}"] = partial(self._build_all, models)
                steps[f"test_{stage}"] = partial(self._test, models)
        steps["generate_docs"] = self._document
        return steps

    def _build_all(self, models: Sequence[Model]) -> None:
        for model in models:
            self.build(model)

    def _test(self, models: Sequence[Model]) -> None:
        spark = self.warehouse.spark
        run_metadata = (self.run_id, datetime.now(UTC))
        test_rows = check_models(models, self.warehouse.read).collect()
        results = create_local_dataframe(
            spark, (run_metadata + row for row in test_rows), _TEST_RESULTS_SCHEMA
        )
        self.test_results.append(results.coalesce(1))
        raise_on_failure(results)

    def _document(self) -> None:
        self.docs.replace(self.warehouse.describe(self._published()).coalesce(1))

    def _published(self) -> list[Model]:
        return [
            m
            for m in MODELS
            if m.built_as == "view" or self.warehouse.table(m.name).exists()
        ]

    def _contents(self, model: Model) -> DataFrame:
        """Return a model's row count and revenue, scanning it if this instance did not build it."""
        if metrics := self._built.get(model.name):
            totals = create_local_dataframe(
                self.warehouse.spark,
                [(metrics["row_count"], metrics["revenue"])],
                "row_count bigint, revenue decimal(38, 2)",
            )
        else:
            totals = self.warehouse.read(model).select(*_model_aggregates(model))
        model_cols = lit(model.name).alias("model"), lit(model.built_as).alias(
            "built_as"
        )
        return totals.select(*model_cols, "*")


def _model_aggregates(model: Model) -> list[Column]:
    revenue = zeroifnull(F.sum("total_amount" if model is STAGING else "total_revenue"))
    return [
        count("*").alias("row_count"),
        revenue.cast("decimal(38, 2)").alias("revenue"),
    ]
