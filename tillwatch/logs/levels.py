"""Audit the collector's log levels and predict levels for unlabelled lines."""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_sort,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    upper,
)

from tillwatch.functions.columns import map_lookup
from tillwatch.functions.times import timestamp_literal
from tillwatch.logs.collecting import LEVEL_WORDS
from tillwatch.sources.scratch import materialize_measured

_WHOLE_WORD = rf"(?i)(?<!\w)(?:WARNING|{LEVEL_WORDS})(?!\w)"
_WORD_WITH_LEVEL = rf"(?i)(?<!\S)\S*?(?:{LEVEL_WORDS})\S*"
_SYNONYMS = {"FATAL": "ERROR", "CRITICAL": "ERROR"}

# Words are hashed to this many features, which fixes the model size at 2 MB.
_NUM_FEATURES = 2**16


def audit_levels(lines: DataFrame) -> DataFrame:
    """Count lines by the collector's level and the level found by whole-word matching."""
    matched_word = upper(regexp_extract("line", _WHOLE_WORD, 0))
    word_level = replace(matched_word, lit("WARNING"), lit("WARN"))
    return (
        lines.fillna({"level": ""})
        .groupBy("level", word_level.alias("word_level"))
        .agg(
            count("*").alias("lines"),
            count_distinct("container_name").alias("containers"),
            F.min("log_id").alias("first_log_id"),
        )
    )


def predict_levels(lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the log level of each line received at or after ``cutoff`` from its text.

    A naive Bayes model is trained on earlier lines that have a level. Numbers and words containing
    a level name are excluded from the features; lines that differ only in their numbers form one
    weighted training example. Without training data, every prediction defaults to INFO.
    """
    is_recent = col("received_at") >= timestamp_literal(cutoff)
    lines = lines.withColumn(
        "known_level", map_lookup(upper("level"), _SYNONYMS, upper("level"))
    )
    train_df, stats = materialize_measured(
        lines.where(~is_recent & isnotnull("level"))
        .groupBy("known_level", regexp_replace("line", "[0-9]+", "0").alias("line"))
        .count()
        .select("known_level", "count", _distinct_words()),
        levels=array_sort(collect_set("known_level")),
    )
    levels = lit(stats["levels"] or ["INFO"])
    recent_df = lines.where(is_recent).select(
        "log_id", "known_level", _distinct_words()
    )
    if len(stats["levels"]) < 2:
        return recent_df.drop("words").withColumn("predicted_level", levels[0])

    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_FEATURES
    )
    labelled_df = train_df.withColumn(
        "label", array_position(levels, col("known_level")) - 1
    )
    classifier = NaiveBayes(
        weightCol="count", smoothing=0.001, rawPredictionCol="", probabilityCol=""
    )
    predictions = classifier.fit(hashing_tf.transform(labelled_df)).transform(
        hashing_tf.transform(recent_df)
    )
    level = get(levels, col("prediction").cast("int"))
    return predictions.select("log_id", "known_level", level.alias("predicted_level"))


def _distinct_words() -> Column:
    cleaned_text = lower(regexp_replace("line", _WORD_WITH_LEVEL, ""))
    words = regexp_extract_all(cleaned_text, lit(r"[\p{L}\p{M}]+"), 0)
    return array_distinct(words).alias("words")
