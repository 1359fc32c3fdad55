"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

1. Identical shingle sets are deduplicated, with the lowest ``doc_id`` as the representative.
2. A prefix filter assigns the sets to *blocks*, so that any two similar sets share a block.
3. Large blocks are split into tiles. Each tile pair is a bounded unit of work in which two
   signature trees are traversed together.
4. Each tile pair emits a spanning forest and edge counts instead of the matching pairs, and the
   forests are merged into connected components.

Shingles are compared by 64-bit hashes.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.llm.arrays import (
    Batches,
    to_binary_column,
    flatten_bytes,
    flatten_lists,
    to_list_column,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
    split_batches_by_size,
    rebatch_by_group,
    window_hashes,
)
from tillwatch.llm.shared_keys import KeyedSpans, spans_with_shared_keys
from tillwatch.llm.signature_trees import (
    Level,
    build_shared_token_bitmaps,
    find_similar_pairs,
)
from tillwatch.llm.spans import Spans, total_length
from tillwatch.llm.steps import (
    stored_step,
    join_document_results,
    with_salted_aggregates,
)
from tillwatch.llm.tables import deduplicate_by_key, text_bytes
from tillwatch.llm.words import Words
from tillwatch.operators.graphs import connected_components
from tillwatch.operators.joins import lookup_join, materialize_lookup
from tillwatch.sources.scratch import materialize

# Approximate shingle budget per document, used to size tiles.
_SHINGLES_PER_DOCUMENT = 512

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, prefix array<bigint>, certain bigint"


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_documents: int = 512,
) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least ``threshold``.

    Documents are compared as sets of shingles of ``shingle_words`` words, with A-Z lowercased. A
    shorter text yields one shingle; a null or blank text yields none and never matches. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the lowest ``doc_id`` in the component) and
    ``n_links`` (the number of directly linked documents). ``tile_documents`` sets the size of each
    unit of work and does not affect the result.

    Rows with a null id are dropped, duplicate ids keep the row with the greatest text, and other
    columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    texts = deduplicate_by_key(docs.select("doc_id", text_bytes()))
    exact_threshold = Fraction(threshold).limit_denominator()
    return _components(texts, shingle_words, exact_threshold, tile_documents)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest ``doc_id`` per :func:`find_jaccard_components` group, with all columns."""
    components = find_jaccard_components(docs, shingle_words, threshold)
    duplicates, _, _ = materialize_lookup(
        components.where("doc_id != component_id").select("doc_id")
    )
    docs = deduplicate_by_key(docs)
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


@stored_step
def _components(
    texts: DataFrame, width: int, threshold: Fraction, tile: int
) -> DataFrame:
    sketches = _sketches(texts, width, threshold)
    blocks = _blocks(sketches.where("doc_id = first AND n_shingles > 0"))
    forests = _links(texts, _assign_tiles(blocks, tile), width, threshold)

    edges = forests.where("doc_id != root").selectExpr(
        "root AS upstream", "doc_id AS downstream"
    )
    components = materialize(connected_components(edges))
    component_ids = components.groupBy("label").agg(F.min("node").alias("component"))
    degrees = forests.groupBy(col("doc_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    node_results = lookup_join(components, component_ids, ["label"]).join(
        degrees, "node"
    )
    node_results = node_results.selectExpr("node AS first", "component", "links")
    members = sketches.select("doc_id", "n_shingles", "first", "copies")
    return lookup_join(members, node_results, ["first"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, first) AS component_id",
        "copies - 1 + zeroifnull(links) AS n_links",
    )


@stored_step
def _sketches(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Build a sketch for each document.

    ``first`` and ``copies`` are the lowest id and the count of documents with the same shingle set.
    """
    sketches = materialize(
        texts.mapInArrow(partial(_sketch_batches, width, threshold), _SKETCH_SCHEMA)
    )
    duplicate_groups = (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = lookup_join(sketches, duplicate_groups, ["digest"], "left").drop("digest")
    return joined.withColumn("first", coalesce("first", "doc_id")).fillna({"copies": 1})


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    words = Words.of(texts, fold_ascii_case=True)
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)
    doc_shingles = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= width:
            doc_shingles.append(np.sort(shingles[start : stop - width + 1]))
        else:
            doc_shingles.append(window_hashes(hashes[start:stop], stop - start))
    values = np.concatenate(doc_shingles)
    row_indices = parent_indices(lengths_to_offsets(list(map(len, doc_shingles))))
    distinct_indices = run_offsets(values, row_indices)[:-1]
    offsets = np.searchsorted(
        row_indices[distinct_indices], np.arange(len(doc_shingles) + 1)
    )
    return values[distinct_indices].view(np.int64), offsets


def _sketch_batches(width: int, threshold: Fraction, batches: Batches) -> Batches:
    """Compute each set's digest, ``prefix`` and minimum prefix overlap (``certain``).

    A set of ``size`` tokens shares at least ``min_overlap`` with any similar set. Its first
    ``size - min_overlap + k`` tokens therefore contain the first ``k`` shared tokens, where ``k``
    is the prefix extension. The same holds for the other set.
    """

    def prefix_extension(size: np.ndarray) -> np.ndarray:
        return 16 + size // 16

    for batch in split_batches_by_size(batches):
        tokens, offsets = _shingle_sets(batch["text"], width)
        size = np.diff(offsets)
        min_overlap = -(-size * threshold.numerator // threshold.denominator)
        prefix_length = np.minimum(size, size - min_overlap + prefix_extension(size))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": size,
                "digest": [
                    xxhash.xxh3_128_digest(tokens[a:b]) for a, b in pairwise(offsets)
                ],
                "prefix": to_list_column(
                    tokens[ranges(offsets[:-1], prefix_length)],
                    lengths_to_offsets(prefix_length),
                ),
                "certain": np.minimum(min_overlap, prefix_extension(min_overlap)),
            }
        )


def _prefix_tokens(batches: Batches) -> KeyedSpans:
    for batch in batches:
        for start_row in range(0, batch.num_rows, 1024):
            tokens, offsets = flatten_lists(batch["prefix"].slice(start_row, 1024))
            positions = ranges(0, np.diff(offsets))
            spans = Spans(start_row + parent_indices(offsets), positions, positions + 1)
            yield batch["doc_id"].to_numpy(), spans, tokens.to_numpy().view(np.uint64)


@stored_step
def _blocks(sketches: DataFrame) -> DataFrame:
    """Return one row per set and ``block``, such that any two similar sets share a block.

    A similar pair shares at least ``certain`` prefix tokens, so each set can skip its
    ``certain - 1`` most frequent ones, which filters out boilerplate. A token's blocking key is the
    lowest ``doc_id`` containing it, so a cluster of near-duplicates maps to one or a few blocks.
    """
    prefixes = sketches.select("doc_id", "prefix")
    set_columns = ["doc_id", "n_shingles", "copies"]
    n_prefix_tokens = prefixes.select(zeroifnull(F.sum(F.size("prefix")))).first()[0]
    shared_spans = spans_with_shared_keys(
        prefixes, "doc_id", _prefix_tokens, n_prefix_tokens
    )
    shared_slices = transform(
        "spans", lambda span: F.slice("prefix", span.start + 1, span.stop - span.start)
    )
    tokens = materialize(
        join_document_results(sketches, shared_spans)
        .where(total_length("spans") >= col("certain"))
        .select(*set_columns, "certain", explode(flatten(shared_slices)).alias("token"))
    )
    token_stats = with_salted_aggregates(
        tokens, "token", "doc_id", sets=(F.sum, lit(1)), block=(F.min, col("doc_id"))
    )
    by_frequency = sort_array(collect_list(struct("sets", "block")))
    rarest_tokens = F.slice(by_frequency, 1, count("*") - col("certain") + 1)
    blocks = array_distinct(
        F.filter(rarest_tokens, lambda token: token.sets > 1)["block"]
    )
    by_set = token_stats.repartition("doc_id").groupBy(*set_columns, "certain")
    return by_set.agg(blocks.alias("blocks")).select(
        *set_columns, explode("blocks").alias("block")
    )


def _assign_tiles(members: DataFrame, tile_documents: int) -> DataFrame:
    """Collect each document's blocks and their tile counts into the ``places`` column."""
    n_sets = count("*")
    weight = F.sum(greatest("n_shingles", lit(_SHINGLES_PER_DOCUMENT)))
    n_tiles = least(n_sets, ceil(weight / (tile_documents * _SHINGLES_PER_DOCUMENT)))
    tile_counts = (
        members.groupBy("block").agg(when(n_sets > 1, n_tiles).alias("tiles")).dropna()
    )
    assignments = collect_list(struct("block", "tiles")).alias("places")
    return (
        lookup_join(members, tile_counts, ["block"])
        .groupBy("doc_id", "copies")
        .agg(assignments)
    )


@stored_step
def _links(
    texts: DataFrame, placed: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``(doc_id, root, links)``: each set's component root and degree per tile pair."""

    def add_shingles(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches):
            tokens = to_binary_column(*_shingle_sets(batch["text"], width))
            yield batch.select(["doc_id", "copies", "places"]).append_column(
                "tokens", tokens
            )

    schema = (
        "doc_id bigint, copies bigint, places array<struct<block bigint, tiles bigint>>"
    )
    shingle_sets = join_document_results(texts, placed).mapInArrow(
        add_shingles, f"{schema}, tokens binary"
    )
    tile = pmod(xxhash64("doc_id"), "tiles")
    block = col("block")
    tile_pairs = (
        shingle_sets.select("*", inline("places"))
        .withColumn(
            "earlier_blocks", F.filter("places.block", lambda other: other < block)
        )
        .withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns({"low": least(tile, "partner"), "high": greatest(tile, "partner")})
        .withColumn("is_low", tile == col("low"))
        .drop("places", "tiles", "partner")
        .repartition("block", "low", "high")
        .sortWithinPartitions("block", "low", "high", "doc_id")
    )
    return tile_pairs.mapInArrow(
        partial(_join_tile_pairs, threshold), "doc_id bigint, root bigint, links bigint"
    )


def _join_tile_pairs(threshold: Fraction, batches: Batches) -> Batches:
    for batch, offsets in rebatch_by_group(
        split_batches_by_size(batches, "tokens"), "block", "low", "high"
    ):
        tile_pairs = (
            batch.slice(start, stop - start) for start, stop in pairwise(offsets)
        )
        results = np.hstack(
            [_join_tile_pair(tile_pair, threshold) for tile_pair in tile_pairs]
        )
        yield pa.record_batch(list(results), ["doc_id", "root", "links"])


def _join_tile_pair(tile_pair: pa.RecordBatch, threshold: Fraction) -> np.ndarray:
    """Join two tiles, or self-join one. Each match is counted only in its first shared block."""
    data, offsets = flatten_bytes(tile_pair["tokens"])
    bitmaps = build_shared_token_bitmaps(data.view(np.int64), offsets // 8)
    sizes = np.diff(offsets) // 8
    earlier_blocks, earlier_offsets = flatten_lists(tile_pair["earlier_blocks"])
    exclusion_bitmaps = build_shared_token_bitmaps(
        earlier_blocks.to_numpy(), earlier_offsets
    )

    by_size = np.argsort(sizes, kind="stable")
    is_low = tile_pair["is_low"].to_numpy(zero_copy_only=False)[by_size]
    sides = (
        [by_size]
        if tile_pair["low"][0] == tile_pair["high"][0]
        else [by_size[is_low], by_size[~is_low]]
    )
    leaves = [
        Level(bitmaps[side], exclusion_bitmaps[side], sizes[side], sizes[side])
        for side in sides
    ]
    left, right = find_similar_pairs(leaves[0], leaves[-1], threshold)
    left, right = sides[0][left], sides[-1][right]
    left, right = left[left != right], right[left != right]

    doc_ids = tile_pair["doc_id"].to_numpy()
    copies = tile_pair["copies"].to_numpy()
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    degrees = np.bincount(src, copies[dst], len(sizes)).astype(np.int64)
    roots = _find_component_roots(len(sizes), src, dst)
    return np.stack([doc_ids, doc_ids[roots], degrees])[:, degrees > 0]


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while np.any(roots[src] != roots[dst]):
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    return roots
