"""Benchmark decontamination with spaced seeds, using only built-in Spark functions.

A mask such as ``##-#`` hashes the tokens at its ``#`` positions and ignores the rest, so it still
matches when an ignored token is substituted. Matching hashes generate candidate alignments between
a benchmark item and a document, which are then verified token by token.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_prepend,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.functions.columns import make_struct, with_columns_computed_once
from tillwatch.llm.steps import stored_step
from tillwatch.llm.tables import deduplicate_by_key, valid_utf8_text
from tillwatch.operators.joins import lookup_join, materialize_lookup
from tillwatch.sources.scratch import materialize_measured

# Maximum size, in 64-bit words, of the Bloom filter over the benchmark seeds.
_BLOOM_FILTER_WORDS = 2**20


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria, and seed masks guaranteed to detect every overlap.

    An overlap is ``window`` consecutive tokens of an item that appear in a document with at most
    ``substitutions`` mismatches. Shorter items use their own length as the window, and the limit is
    scaled proportionally and rounded down: by default, one for 7 or more tokens and zero otherwise.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###-#-###", "###-#----###")

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window or not all(self.offsets):
            raise ValueError(
                "substitutions must be fewer than the window, and masks must hold a #"
            )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"no mask would hit with the tokens at {mismatches} replaced"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The token offsets hashed by each mask."""
        return [
            [i for i, char in enumerate(mask) if char == "#"] for mask in self.masks
        ]

    def piece_length(self, item_length: int) -> int:
        """Return the seed length, in tokens, for an item shorter than the window.

        The item is split into more segments than allowed substitutions, so one must match exactly.
        """
        return item_length // (item_length * self.substitutions // self.window + 1)


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per alignment at which a document overlaps a ``benchmark`` item.

    Tokens are lowercased runs of letters and digits, so punctuation and whitespace are ignored.
    Each row has ``doc_id`` and ``item_id``, and describes the longest span within the substitution
    limit: ``first_token`` (zero-based position in the document), ``n_tokens`` and ``n_substituted``.

    Null and empty texts never match. Items are deduplicated, and those with a null id are included.
    Documents with a null id are dropped, duplicate ids keep the row with the greatest text, and
    other columns are ignored.
    """
    return _overlaps(
        deduplicate_by_key(docs.select("doc_id", "text")), benchmark, seeds
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return a contamination flag, matched item count and longest overlap per ``doc_id``.

    See :func:`find_benchmark_overlaps` for the matching rules.
    """
    overlaps_by_doc = find_benchmark_overlaps(docs, benchmark, seeds).groupBy("doc_id")
    overlaps_by_doc = overlaps_by_doc.agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("n_tokens").alias("longest"),
    )
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(overlaps_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "zeroifnull(n_items) AS n_items",
            "zeroifnull(longest) AS longest_overlap",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents matched by :func:`find_benchmark_overlaps`, preserving all columns."""
    docs = deduplicate_by_key(docs)
    contaminated, _, _ = materialize_lookup(
        _overlaps(docs, benchmark, seeds).select("doc_id")
    )
    return docs.join(contaminated, docs["doc_id"] == contaminated["doc_id"], "anti")


@stored_step
def _overlaps(docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", _token_hashes().alias("tokens")).distinct()
    length = size("tokens")
    items, metrics = materialize_measured(
        items.withColumn("item", monotonically_increasing_id()),
        short_lengths=collect_set(when(length.between(1, seeds.window - 1), length)),
    )
    index, masks = _build_seed_index(items, seeds, metrics["short_lengths"])
    probes = _explode_seeds(docs.withColumn("tokens", _token_hashes()), masks)
    seed_matches = lookup_join(
        _apply_bloom_filter(probes.select("doc_id", "position", "seed"), index),
        index,
        ["seed"],
    )
    alignment = expr("struct(item, length, position - item_position AS shift)")
    alignments = seed_matches.groupBy("doc_id").agg(
        collect_set(alignment).alias("found")
    )
    alignments, _, _ = materialize_lookup(alignments)

    start = greatest("shift", lit(0))
    aligned_tokens = F.slice("tokens", start + 1, col("shift") + col("length") - start)
    candidates = (
        with_columns_computed_once(
            docs.join(alignments, "doc_id"), tokens=_token_hashes()
        )
        .select("doc_id", "tokens", inline("found"))
        .select(
            "doc_id",
            "item",
            "shift",
            start.alias("start"),
            aligned_tokens.alias("written"),
        )
    )
    return _verify_overlaps(lookup_join(candidates, items, ["item"]), seeds)


def _token_hashes() -> Column:
    tokens = split(lower(valid_utf8_text()), r"[^\p{L}\p{M}\p{N}]+")
    return transform(array_remove(tokens, ""), lambda token: xxhash64(token))


def _build_seed_index(
    items: DataFrame, seeds: SpacedSeeds, short_lengths: list[int]
) -> tuple[DataFrame, list[list[int]]]:
    """Return the seed index and the masks to probe it, adding masks for short items as needed."""
    length, masks = size("tokens"), seeds.offsets
    item_seeds = _explode_seeds(items.where(length >= seeds.window), masks)
    for seed_length in sorted(set(map(seeds.piece_length, short_lengths))):
        item_lengths = [
            n for n in short_lengths if seeds.piece_length(n) == seed_length
        ]
        masks.append(list(range(seed_length)))
        short_seeds = _explode_seeds(items.where(length.isin(item_lengths)), masks[-1:])
        item_seeds = item_seeds.unionByName(
            short_seeds.where(col("position") % seed_length == 0)
        )
    index = item_seeds.selectExpr(
        "seed", "item", "position AS item_position", "size(tokens) AS length"
    )
    return index, masks


def _explode_seeds(df: DataFrame, masks: list[list[int]]) -> DataFrame:
    """Explode ``tokens`` into one ``seed`` row per ``position`` and mask that fits there."""
    tokens = col("tokens")
    position = col("position")
    hashes = [
        when(
            position + offsets[-1] < size(tokens),
            xxhash64(xxhash64(lit(offsets)), *(tokens[position + i] for i in offsets)),
        )
        for offsets in masks
    ]
    # Use posexplode_outer so Catalyst does not tokenise a second time to filter out empty arrays.
    exploded = df.select("*", posexplode_outer(tokens).alias("position", "token"))
    return exploded.withColumn("seed", explode(array(*hashes))).where(
        "seed IS NOT NULL"
    )


def _apply_bloom_filter(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Use a blocked Bloom filter to drop nearly all unmatched seeds before any shuffle."""
    word_index = pmod("seed", _BLOOM_FILTER_WORDS)
    bitmask = expr(
        " | ".join(f"shiftleft(1L, int((seed >> {n}) & 63))" for n in (40, 46, 52))
    )
    bloom = index.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask).alias("set_bits")
    )
    joined = probes.withColumn("word", word_index).join(broadcast(bloom), "word")
    return joined.where(bitmask.bitwiseAND(col("set_bits")) == bitmask).select(
        *probes.columns
    )


def _verify_overlaps(candidates: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Compare document tokens (``written``) with item tokens and keep the true overlaps."""
    doc_tokens = col("written")
    item_tokens = col("tokens")
    mismatches = col("misses")
    item_offset = col("start") - col("shift")
    n_compared = size(doc_tokens)
    mismatch_positions = F.filter(
        sequence(lit(0), n_compared - 1),
        lambda i: doc_tokens[i] != item_tokens[item_offset + i],
    )
    window = least(size(item_tokens), lit(seeds.window))
    max_substitutions = floor(window * seeds.substitutions / seeds.window).cast("int")

    def span_after_mismatch(position: Column, index: Column) -> Column:
        end = coalesce(get(mismatches, index + max_substitutions), n_compared)
        n_substituted = least(max_substitutions, size(mismatches) - index)
        return make_struct(
            n_tokens=end - position - 1,
            first_token=col("start") + position + 1,
            n_substituted=n_substituted,
        )

    longest_span = array_max(
        transform(array_prepend(mismatches, -1), span_after_mismatch)
    )
    return (
        with_columns_computed_once(
            with_columns_computed_once(candidates, misses=mismatch_positions),
            longest=longest_span,
        )
        .where(col("longest.n_tokens") >= window)
        .select("doc_id", "item_id", "longest.*")
        .select("doc_id", "item_id", "first_token", "n_tokens", "n_substituted")
    )
