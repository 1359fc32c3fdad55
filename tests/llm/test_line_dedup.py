from pyspark.sql.functions import col, explode, sequence

from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_tuples, values
from tillwatch.llm.line_dedup import remove_boilerplate_lines, find_cross_site_lines
from tillwatch.sources.inputs import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark):
    long_text = "\n".join(f"line {i}\nSign in" for i in range(5000))
    rows = [
        (1, "a", "Sign in\nfirst\n\nours\nours\n Sign in\r"),
        (2, "a", "ours\non two sites"),
        (2, "a", "ours\non two sites"),
        (3, "b", "on two sites\n\nSign in\n"),
        (4, "", "Sign in"),
        (5, None, "on two sites\n\nsign in\nSign in"),
        (6, "c", None),
        (7, "c", ""),
        (8, "a", long_text),
        (None, "d", "on two sites"),
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    )
    cleaned_df = remove_boilerplate_lines(docs, min_sites=3)
    assert collect_tuples(
        cleaned_df, "doc_id", "text", "n_lines", "n_removed", "original.cut"
    ) == [
        (1, "first\n\nours\nours", 6, 2, "extra"),
        (2, "ours\non two sites", 2, 0, "extra"),
        (3, "on two sites\n\n", 4, 1, "extra"),
        (4, "", 1, 1, "extra"),
        (5, "on two sites\n\nsign in", 4, 1, "extra"),
        (6, None, 0, 0, "extra"),
        (7, "", 1, 0, "extra"),
        (8, long_text.replace("\nSign in", ""), 10_000, 5000, "extra"),
    ]


def test_site_threshold_is_exact_despite_sketch_error(spark, without_broadcasts):
    line_hashes_df = spark.range(20, 700).select(col("id").alias("line_hash"))
    site_col = explode(sequence(col("line_hash") * 1000 + 1, col("line_hash") * 1001))
    lines_df = line_hashes_df.select("line_hash", site_col.alias("site"))
    result_df = find_cross_site_lines(
        lines_df.union(lines_df), min_sites=300, sketch_bits=7
    )
    assert values(result_df, "line_hash") == list(range(300, 700))


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate_lines(
        create_local_dataframe(spark, [], DOCUMENTS_SCHEMA)
    ).isEmpty()
