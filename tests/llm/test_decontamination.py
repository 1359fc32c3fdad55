import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_dirty_documents,
    vocabulary,
    with_conflicting_columns,
)
from tests.llm.plain import overlaps
from tests.support import collect_tuples, values
from tillwatch.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    build_contamination_report,
    drop_contaminated,
)
from tillwatch.sources.inputs import create_local_dataframe


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_local_dataframe(spark, items, "item_id bigint, text string")
    )


def test_contamination_report_matches_brute_force(spark, without_broadcasts):
    rng, words = random.Random(4), vocabulary(4)
    items = [rng.choices(words, k=length) for length in (3, 7, 12, 13, 14, 20, 30)] + [
        ["la"] * 15
    ]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(200):
        item, substitution_rate = rng.choice(items), rng.choice([0, 0.1, 0.2, 0.3])
        leaked_words = [
            "other" if rng.random() < substitution_rate else word
            for word in item[rng.randint(0, 1) :]
        ]
        prefix, suffix = (rng.choices(words, k=rng.choice([0, 9])) for _ in range(2))
        texts.append(rng.choice([" ", ",\n"]).join(prefix + leaked_words + suffix))
    items = [" ".join(item) for item in items] + [None, ""]
    benchmark_df = create_benchmark_df(spark, [*enumerate(items), *enumerate(items)])

    report_df = build_contamination_report(
        create_dirty_documents(spark, dict(enumerate(texts))), benchmark_df
    )
    expected_counts = [sum(overlaps(text, item) for item in items) for text in texts]
    assert 30 < sum(map(bool, expected_counts)) < 170
    assert collect_tuples(report_df, "doc_id", "contaminated", "n_items") == [
        (doc_id, count > 0, count) for doc_id, count in enumerate(expected_counts)
    ]


def test_locates_overlap_at_end_of_long_text(spark):
    item = "Q one two three four five six seven eight nine ten eleven twelve thirteen fourteen?"
    leaked_text = item.upper().replace("FIVE", "5").replace("TEN", "10")
    docs = create_dirty_documents(spark, {1: "filler " * 50_000 + leaked_text})
    assert collect_tuples(
        find_benchmark_overlaps(docs, create_benchmark_df(spark, [(None, item)]))
    ) == [(1, None, 50_000, 15, 2)]


def test_short_items_match_whole_with_proportional_substitution_limit(spark):
    # The benchmark items and their corrupted copies are synthetic.
    items = {
        length: [f"w{length}x{i}" for i in range(length)] for length in range(1, 14)
    }
    texts, expected = [], []
    for length, item in items.items():
        max_substitutions = 0 if length < 7 else 1 if length < 13 else 2
        for replaced_positions in (
            positions
            for count in range(3)
            for positions in combinations(range(length), count)
        ):
            if len(replaced_positions) <= max_substitutions:
                expected.append(
                    (len(texts), length, 1, length, len(replaced_positions))
                )
            leaked_words = [
                "other" if i in replaced_positions else word
                for i, word in enumerate(item)
            ]
            texts.append(" ".join(["before", *leaked_words]))
    benchmark_df = create_benchmark_df(
        spark, [(length, " ".join(item)) for length, item in items.items()]
    )
    docs = create_dirty_documents(spark, dict(enumerate(texts)))
    assert collect_tuples(find_benchmark_overlaps(docs, benchmark_df)) == expected


def test_empty_benchmark_drops_no_documents(spark):
    docs = create_dirty_documents(spark, dict(enumerate(EDGE_CASE_TEXTS)))
    result_df = drop_contaminated(docs, create_benchmark_df(spark, []))
    assert result_df.columns == docs.columns and values(result_df, "doc_id") == list(
        range(len(EDGE_CASE_TEXTS))
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask would hit"):
        SpacedSeeds(masks=("#######",))
    assert SpacedSeeds(substitutions=0, masks=("#######",))
