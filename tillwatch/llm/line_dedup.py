"""Remove boilerplate lines shared by many sites, such as menus, notices and licence texts.

Counting distinct sites rather than occurrences preserves lines repeated within a single site, as
well as pages that have been crawled many times.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    col,
    collect_list,
    count_distinct,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillwatch.llm.steps import stored_step, join_document_results
from tillwatch.llm.tables import deduplicate_by_key
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.scratch import materialize

# ASCII whitespace except the line feed, which is the line delimiter.
_WHITESPACE = " \t\r\f\v"

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6


def remove_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = 10,
    site_column: str = "source",
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove every line that appears on at least ``min_sites`` distinct sites.

    Text is split on line feeds and lines are trimmed for comparison. Blank lines are always kept,
    and null sites are not counted. Returns ``doc_id``, the remaining ``text``, ``n_lines``,
    ``n_removed``, and the input row, nested in the struct ``original`` to avoid name collisions.

    Null text stays null and has zero lines. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the maximum text.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be positive")
    docs = deduplicate_by_key(docs)
    docs_with_site = docs.select("doc_id", "text", col(site_column).alias("site"))
    boilerplate = _boilerplate_by_document(docs_with_site, min_sites, sketch_bits)
    joined = join_document_results(
        docs.select("doc_id", struct("*").alias("original")), boilerplate, "left"
    )
    lines, removed = col("lines"), col("cut")
    # Slice between the removed lines, which takes linear time regardless of how many there are.
    lower = array_prepend(removed, 0)
    upper = array_append(removed, size(lines) + 1)
    kept_lines = flatten(
        zip_with(lower, upper, lambda a, b: F.slice(lines, a + 1, b - a - 1))
    )
    text = when(removed.isNull(), col("original.text")).otherwise(
        array_join(kept_lines, "\n")
    )
    return joined.withColumn("lines", split("original.text", "\n")).select(
        "doc_id",
        text.alias("text"),
        zeroifnull(array_size(lines)).cast("bigint").alias("n_lines"),
        zeroifnull(array_size(removed)).cast("bigint").alias("n_removed"),
        "original",
    )


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Return each ``line_hash`` with at least ``min_sites`` distinct ``site`` values.

    HyperLogLog sketches of ``2**sketch_bits`` registers are merged before and after the shuffle, so
    a line on millions of sites costs one sketch per task. Only lines whose estimate is within the
    error margin of the threshold are counted exactly, and those have few sites.
    """
    lines = lines.where("site IS NOT NULL").select("line_hash", "site")
    margin = max(
        2, math.ceil(_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites)
    )
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("site"), sketch_bits))
    site_count = col("sites")
    candidates = materialize(
        lines.groupBy("line_hash")
        .agg(estimate.alias("sites"))
        .where(site_count >= min_sites - margin)
    )
    borderline = candidates.where(site_count <= min_sites + margin).select("line_hash")
    grouped = lookup_join(lines, borderline, ["line_hash"]).groupBy("line_hash")
    confirmed = grouped.agg(count_distinct("site").alias("sites")).where(
        site_count >= min_sites
    )
    return (
        candidates.where(site_count > min_sites + margin)
        .unionByName(confirmed)
        .select("line_hash")
    )


@stored_step
def _boilerplate_by_document(
    docs: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each affected document's sorted, 1-based boilerplate line numbers as ``cut``."""
    lines = materialize(
        docs.select(
            "doc_id", "site", posexplode(split("text", "\n")).alias("index", "line")
        )
        .withColumn("line", btrim("line", lit(_WHITESPACE)))
        .where("line != ''")
        .select("doc_id", "site", "index", _hash_line("line").alias("line_hash"))
    )
    boilerplate = lookup_join(
        lines.drop("site"),
        find_cross_site_lines(lines, min_sites, sketch_bits),
        ["line_hash"],
    )
    line_numbers = sort_array(collect_list(col("index") + 1))
    return boilerplate.groupBy("doc_id").agg(line_numbers.alias("cut"))


def _hash_line(line_column: str) -> Column:
    """Hash a line to 128 bits, since 64-bit hashes would collide at corpus scale."""
    return unhex(md5(line_column))
