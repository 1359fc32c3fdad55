"""The manifest of declared tables: selection by tag, build order and documentation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    flatten,
    isnull,
    lit,
    substring_index,
    transform,
    trim,
    when,
    zeroifnull,
)

from tillwatch.catalog.fields import get_field_by_name, distinct_field_names
from tillwatch.functions.arithmetic import percentage
from tillwatch.functions.columns import distinct_values
from tillwatch.operators.graphs import longest_path_depths
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.scratch import materialize


def get_declared_edges(nodes: DataFrame) -> DataFrame:
    """Return one upstream-to-downstream edge per declared dependency, including self-references."""
    inputs = explode(distinct_values("depends_on"))
    return nodes.select(inputs.alias("upstream"), col("table_fqn").alias("downstream"))


def select_by_tag(nodes: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Return each tag's models, with counts of their tests and of inputs in and outside the selection."""
    selected = nodes.where("node_kind = 'model'").select(
        explode(array_intersect("tags", lit(list(tags)))).alias("tag"),
        "table_fqn",
        "built_as",
        array_size(_declared_tests()).alias("test_count"),
        distinct_values("depends_on").alias("inputs"),
    )
    tag_members = selected.selectExpr("tag", "table_fqn AS input", "true AS is_inside")
    dependencies = selected.withColumn("input", explode_outer("inputs")).drop("inputs")
    return (
        lookup_join(dependencies, tag_members, ["tag", "input"], "left")
        .groupBy("tag", "table_fqn", "built_as", "test_count")
        .agg(
            count("is_inside").cast("int").alias("inputs_inside"),
            (count("input") - count("is_inside")).cast("int").alias("inputs_outside"),
        )
    )


def compute_build_order(nodes: DataFrame) -> DataFrame:
    """Assign build waves in topological order. Tables in or downstream of a cycle are blocked."""
    declared_tables = nodes.selectExpr("table_fqn AS upstream")
    edges = materialize(
        lookup_join(get_declared_edges(nodes), declared_tables, ["upstream"])
    )
    waves = longest_path_depths(nodes.selectExpr("table_fqn AS node"), edges).toDF(
        "table_fqn", "wave"
    )
    parent_counts = edges.groupBy(col("downstream").alias("table_fqn")).count()
    unknown_inputs = array_size(distinct_values("depends_on")) - zeroifnull("count")
    return (
        nodes.join(waves, "table_fqn", "left")
        .join(parent_counts, "table_fqn", "left")
        .select(
            "table_fqn",
            "wave",
            isnull("wave").alias("blocked"),
            unknown_inputs.cast("int").alias("unknown_inputs"),
        )
    )


def build_documentation(nodes: DataFrame, tables: DataFrame) -> DataFrame:
    """Document every declared or scanned field of the declared tables, preferring manifest descriptions."""
    declared = col("declared")
    scanned = col("scanned")
    description = coalesce(_field_description(declared), _field_description(scanned))
    status = (
        when(scanned.isNull(), "not_in_database")
        .when(description.isNull(), "undocumented")
        .otherwise("documented")
    )
    return (
        nodes.select("table_fqn", "field_docs")
        .join(tables.select("table_fqn", "table_fields"), "table_fqn", "left")
        .withColumn(
            "field_name", explode(distinct_field_names("field_docs", "table_fields"))
        )
        .withColumn("declared", get_field_by_name("field_docs", "field_name"))
        .withColumn("scanned", get_field_by_name("table_fields", "field_name"))
        .select(
            "table_fqn",
            "field_name",
            "scanned.data_type",
            description.alias("description"),
            array_size(distinct_values("declared.tests")).alias("test_count"),
            status.alias("status"),
        )
    )


def compute_docs_coverage(docs: DataFrame) -> DataFrame:
    """Compute description and test coverage per ``service.schema`` from :func:`build_documentation`."""
    in_database = col("status") != "not_in_database"
    return (
        docs.groupBy(substring_index("table_fqn", ".", 2).alias("schema_name"))
        .agg(
            count_distinct("table_fqn").alias("tables"),
            count_if(in_database).alias("fields"),
            count_if(col("status") == "documented").alias("documented_fields"),
            count_if(in_database & (col("test_count") > 0)).alias("tested_fields"),
            count_if(~in_database).alias("vanished_fields"),
        )
        .withColumn("documented_pct", percentage("documented_fields", "fields"))
    )


def _declared_tests() -> Column:
    """Return the distinct (field name, test) pairs in ``field_docs``."""

    def get_field_tests(field: Column) -> Column:
        name = field["field_name"]
        tests = distinct_values(when(name.isNotNull(), field["tests"]))
        return transform(tests, lambda test: array(name, test))

    return distinct_values(flatten(transform("field_docs", get_field_tests)))


def _field_description(field: Column) -> Column:
    """Return the field's description, or null if it is blank."""
    return when(trim(field["description"]) != "", field["description"])
