from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    generate_overlapping_texts,
    create_dirty_documents,
)
from tests.llm.plain import jaccard_groups
from tests.support import collect_tuples
from tillwatch.llm.arrays import lengths_to_offsets
from tillwatch.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from tillwatch.llm.signature_trees import (
    Level,
    build_shared_token_bitmaps,
    find_similar_pairs,
)


def test_components_and_link_counts_match_brute_force_across_tiles(
    spark, without_broadcasts
):
    words = [f"w{i}" for i in range(23)]
    # Sharing 17 of 20 shingles is exactly at the threshold; 16 of 20 only connects transitively.
    boundary_cases = {901: words, 902: words[:20], 903: words[:19], 904: words[5:]}
    texts = generate_overlapping_texts(seed=3) | {
        doc_id: " ".join(doc_words) for doc_id, doc_words in boundary_cases.items()
    }
    actual = collect_tuples(
        find_jaccard_components(
            create_dirty_documents(spark, texts), 4, 0.85, tile_documents=8
        )
    )
    assert actual == jaccard_groups(texts, 4, "0.85")
    assert {
        (901, 20, 901, 1),
        (902, 17, 901, 2),
        (903, 16, 901, 1),
        (904, 15, 904, 0),
    } < set(actual)


def test_empty_input_returns_no_rows_and_preserves_columns(spark):
    result_df = drop_near_duplicates(create_dirty_documents(spark, {}))
    assert (
        result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
        and result_df.isEmpty()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=40),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_tree_traversal_returns_exactly_the_similar_pairs(token_sets, threshold):
    sizes = np.array([len(tokens) for tokens in token_sets])
    bitmaps = build_shared_token_bitmaps(
        np.array([t for tokens in token_sets for t in tokens]),
        lengths_to_offsets(sizes),
    )
    leaves = Level(bitmaps, np.zeros((len(token_sets), 1), np.uint64), sizes, sizes)
    assert sorted(
        (i, j) for i, j in zip(*find_similar_pairs(leaves, leaves, threshold)) if i != j
    ) == [
        (i, j)
        for i, left in enumerate(token_sets)
        for j, right in enumerate(token_sets)
        if i < j and len(left & right) >= threshold * len(left | right)
    ]
