import pytest

from tests.support import read_input_records, collect_records, values
from tillwatch.quality import queries
from tillwatch.quality.profiles import profile_columns


def test_feed_profile_matches_exact_counts(spark, data_dir):
    feed = read_input_records(data_dir, "pos_feed")
    profile = collect_records(queries.feed_column_profile(spark, data_dir))
    assert [row["column_name"] for row in profile] == list(feed[0])
    for row in profile:
        non_null_values = [
            record[row["column_name"]]
            for record in feed
            if record[row["column_name"]] is not None
        ]
        assert (row["row_count"], row["null_count"]) == (
            len(feed),
            len(feed) - len(non_null_values),
        )
        assert row["approx_distinct"] == pytest.approx(
            len(set(non_null_values)), rel=0.05
        )
        is_string = isinstance(non_null_values[0], str)
        string_stats = (
            (non_null_values.count(""), max(map(len, non_null_values)))
            if is_string
            else (None, None)
        )
        assert (row["empty_count"], row["max_length"]) == string_stats


def test_profile_handles_high_cardinality_and_all_null_columns(spark):
    df = spark.range(400_000).selectExpr("id", "CAST(NULL AS string) AS `no.text`")
    id_profile, null_profile = collect_records(profile_columns(df))
    assert id_profile["approx_distinct"] == pytest.approx(400_000, rel=0.03)
    assert list(null_profile.values()) == ["no.text", 400_000, 400_000, 0, 0, None]
