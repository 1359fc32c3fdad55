"""Log message analysis: frequent error detection and template mining."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    inline,
    lit,
    posexplode,
    reduce,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sha1,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
)

from tillwatch.functions.columns import with_columns_computed_once
from tillwatch.logs.collecting import LEVEL_WORDS
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.scratch import materialize

WILDCARD = "<*>"

_DELIMITERS = r"""\s=,;:./()\[\]{}"'"""
_WORD_WITH_DIGIT = rf"(?<![^{_DELIMITERS}])[^{_DELIMITERS}\d]*+\d[^{_DELIMITERS}]*+"
_WORD_OR_DELIMITER = rf"[^{_DELIMITERS}]+|[{_DELIMITERS}]+"
_NEVER_VARIABLE = rf"(?i)\A(?:[{_DELIMITERS}]|\W?(?:{LEVEL_WORDS}))"


def find_frequent_errors(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the messages that account for at least roughly ``min_share`` of all error lines.

    A message is a line up to its first newline, with numbers masked. A single pass builds a
    fixed-size frequent-items sketch whose error is below a tenth of ``min_share``, so no message
    at the threshold is missed and none below half of it is reported.
    """
    message = regexp_replace(substring_index("line", "\n", 1), "[0-9]+", "#")
    top_k = lit(round(2 / min_share))
    max_items_tracked = lit(round(40 / min_share))
    return (
        lines.where(upper("level").isin("ERROR", "FATAL", "CRITICAL"))
        .select(
            inline(call_function("approx_top_k", message, top_k, max_items_tracked)),
            count("*").alias("total_lines"),
        )
        .toDF("message", "approx_lines", "total_lines")
        .where(col("approx_lines") >= 0.75 * min_share * col("total_lines"))
    )


def mine_templates(lines: DataFrame, min_variants: int = 4) -> DataFrame:
    """Count lines per service and template, with variable words masked as ``<*>``.

    A word is variable if it contains a digit, or if at least ``min_variants`` distinct words occur
    at its position in otherwise identical text. A word that mostly occurs at such positions is
    masked everywhere, which also generalises messages too rare to have enough variants.

    Each row of a multi-line entry is mined separately and repeated rows are deduplicated, so stack
    traces that differ only in depth share a template.
    """
    # Pre-aggregate lines that differ only in their numbers before the more expensive steps.
    entries = materialize(
        lines.groupBy("service", regexp_replace("line", "[0-9]+", "0").alias("text"))
        .agg(count("*").alias("lines"), F.min("log_id").alias("first_log_id"))
        .withColumn("text_id", sha1("text"))
    )
    templates = _infer_text_templates(
        entries.select("text_id", "text").distinct(), min_variants
    )
    return (
        lookup_join(entries.drop("text"), templates, ["text_id"])
        .groupBy("template", "service")
        .agg(F.sum("lines").alias("lines"), F.min("first_log_id").alias("first_log_id"))
        .select(xxhash64("template").alias("template_id"), "*")
    )


def _infer_text_templates(texts: DataFrame, min_variants: int) -> DataFrame:
    """Split texts into masked rows (*shapes*), infer a template per shape, and reassemble them."""
    masked_text = regexp_replace(rtrim("text", lit("\n")), _WORD_WITH_DIGIT, WILDCARD)
    indexed_shapes = posexplode(array_distinct(split(masked_text, "\n"))).alias(
        "row_no", "shape"
    )
    rows = materialize(
        texts.select("text_id", indexed_shapes).withColumn("shape_id", sha1("shape"))
    )
    shape_templates = _infer_shape_templates(
        rows.select("shape_id", "shape").distinct(), min_variants
    )
    ordered_templates = sort_array(collect_list(struct("row_no", "template")))[
        "template"
    ]
    return (
        lookup_join(rows.drop("shape"), shape_templates, ["shape_id"])
        .groupBy("text_id")
        .agg(array_join(array_distinct(ordered_templates), "\n").alias("template"))
    )


def _infer_shape_templates(shapes: DataFrame, min_variants: int) -> DataFrame:
    def mask_if_variable(token: Column, position: Column) -> Column:
        return when(array_contains("places", position), WILDCARD).otherwise(token)

    tokenized_df = shapes.withColumn(
        "tokens", regexp_extract_all("shape", lit(_WORD_OR_DELIMITER), 0)
    )
    variable_words = _find_variable_words(_words_in_context(tokenized_df), min_variants)
    variable_positions = variable_words.groupBy("shape_id").agg(
        collect_set("place").alias("places")
    )
    template = array_join(transform("tokens", mask_if_variable), "")
    return tokenized_df.join(variable_positions, "shape_id", "left").select(
        "shape_id", template.alias("template")
    )


def _words_in_context(tokenized_df: DataFrame) -> DataFrame:
    """Return each word with its ``context``: the row hash with that word's hash XORed out.

    This keeps the cost linear in row length and avoids pairwise row comparisons.
    """
    token_hashes = transform(
        "tokens", lambda token, position: xxhash64(position, token)
    )
    row_hash = reduce(
        token_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    context_hash = col("row_hash").bitwiseXOR(xxhash64("place", "word"))
    return materialize(
        with_columns_computed_once(tokenized_df, row_hash=row_hash)
        .select("shape_id", "row_hash", posexplode("tokens").alias("place", "word"))
        .where(~col("word").rlike(_NEVER_VARIABLE))
        .select("shape_id", "place", "word", context_hash.alias("context"))
    )


def _find_variable_words(words: DataFrame, min_variants: int) -> DataFrame:
    has_enough_variants = (count_distinct("word") >= min_variants).alias("place_varies")
    variable_contexts = (
        words.groupBy("context").agg(has_enough_variants).where("place_varies")
    )
    flagged_words = lookup_join(words, variable_contexts, ["context"], "left")

    is_mostly_variable = (count("place_varies") * 2 > count("*")).alias("is_value")
    value_words = (
        flagged_words.groupBy("word").agg(is_mostly_variable).where("is_value")
    )
    return lookup_join(flagged_words, value_words, ["word"], "left").where(
        "place_varies OR is_value"
    )
