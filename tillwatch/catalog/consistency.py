"""Consistency checks on scanned schemas: schema drift, foreign keys and mirror mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    equal_null,
    explode,
    inline,
    instr,
    isnotnull,
    isnull,
    left,
    length,
    lower,
    struct,
    substr,
    substring_index,
    unix_micros,
    when,
)

from tillwatch.catalog.fields import (
    get_field_by_name,
    distinct_field_names,
    deduplicate_fields,
)
from tillwatch.functions.times import DAY, MICROS
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.running import running
from tillwatch.sources.scratch import materialize


def detect_schema_changes(scans: DataFrame) -> DataFrame:
    """Return the columns added, dropped or retyped between consecutive scans of each table."""
    names_and_types = arrays_zip("table_fields.field_name", "table_fields.data_type")
    versions = (
        scans.where("table_fields IS NOT NULL")
        .select("table_fqn", "scanned_at", names_and_types.alias("fields"))
        .distinct()
    )
    with_previous = running(
        versions,
        ["table_fqn"],
        unix_micros("scanned_at"),
        DAY * MICROS,
        inclusive=False,
        previous=(F.max, struct("scanned_at", "fields")),
    )

    old_field = get_field_by_name("previous.fields", "field_name")
    new_field = get_field_by_name("fields", "field_name")
    change_kind = (
        when(old_field.isNull(), "added")
        .when(new_field.isNull(), "dropped")
        .when(~old_field["data_type"].eqNullSafe(new_field["data_type"]), "retyped")
    )
    return (
        with_previous.where("previous.fields != fields")
        .withColumn(
            "field_name", explode(distinct_field_names("previous.fields", "fields"))
        )
        .select(
            "table_fqn",
            "scanned_at",
            "field_name",
            col("previous.scanned_at").alias("previous_scan"),
            change_kind.alias("change_kind"),
            old_field["data_type"].alias("old_type"),
            new_field["data_type"].alias("new_type"),
        )
        .where("change_kind IS NOT NULL")
    )


def validate_foreign_keys(tables: DataFrame) -> DataFrame:
    """Report whether each foreign key in the current tables references a field of the same type."""
    tables = materialize(
        tables.select("table_fqn", deduplicate_fields("table_fields").alias("fields"))
    )
    target_field = substring_index("refers_to", ".", -1)
    target_table = left("refers_to", length("refers_to") - length(target_field) - 1)
    foreign_keys = (
        tables.select("table_fqn", inline("fields"))
        .where("refers_to IS NOT NULL")
        .select(
            "table_fqn",
            "field_name",
            "data_type",
            target_table.alias("target_table"),
            target_field.alias("target_field"),
        )
    )

    # Resolve each target once, regardless of how many foreign keys reference it.
    target_columns = ["target_table", "target_field"]
    targets = (
        foreign_keys.select(*target_columns)
        .distinct()
        .join(
            tables.withColumnRenamed("table_fqn", "target_table"),
            "target_table",
            "left",
        )
        .select(
            *target_columns,
            isnotnull("fields").alias("table_exists"),
            get_field_by_name("fields", "target_field").alias("found"),
        )
    )
    status = (
        when(~col("table_exists"), "missing_table")
        .when(isnull("found"), "missing_field")
        .when(~equal_null("found.data_type", "data_type"), "type_mismatch")
        .otherwise("ok")
    )
    resolved = lookup_join(foreign_keys, targets, target_columns)
    return resolved.select(
        "table_fqn", "field_name", *target_columns, status.alias("status")
    )


def find_mirror_mismatches(tables: DataFrame) -> DataFrame:
    """Return the fields that are missing or differ in type among a table's copies across services.

    Uses aggregate counts rather than pairwise comparisons.
    """
    copies = materialize(
        tables.where("table_fields IS NOT NULL").select(
            substr("table_fqn", instr("table_fqn", ".") + 1).alias("local_name"),
            deduplicate_fields("table_fields").alias("fields"),
        )
    )
    mirror_counts = (
        copies.groupBy("local_name")
        .agg(count("*").cast("int").alias("copies"))
        .where("copies > 1")
    )
    field_stats = (
        copies.select("local_name", inline("fields"))
        .fillna({"data_type": ""})
        .groupBy("local_name", "field_name")
        .agg(
            count("*").cast("int").alias("copies_with_field"),
            count_distinct(lower("data_type")).cast("int").alias("distinct_types"),
        )
    )
    return (
        lookup_join(field_stats, mirror_counts, ["local_name"])
        .where("copies_with_field < copies OR distinct_types > 1")
        .select(
            "local_name", "field_name", "copies", "copies_with_field", "distinct_types"
        )
    )
