"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby
from operator import ne


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def find_duplicate_positions(
    sequences: dict[int, bytes | tuple], window_size: int
) -> dict[int, set[int]]:
    """Map each document id to the positions covered by windows also found under a smaller id."""
    seen_windows, duplicate_positions = set(), {}
    for doc_id, symbols in sorted(sequences.items()):
        windows = [
            symbols[i : i + window_size] for i in range(len(symbols) - window_size + 1)
        ]
        starts = [i for i, window in enumerate(windows) if window in seen_windows]
        duplicate_positions[doc_id] = {
            i for start in starts for i in range(start, start + window_size)
        }
        seen_windows.update(windows)
    return duplicate_positions


def positions_to_spans(positions: set[int]) -> list[dict]:
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    runs = ([position for _, position in run] for _, run in runs)
    return [{"start": run[0], "stop": run[-1] + 1} for run in runs]


def jaccard_groups(
    texts: dict[int, str | None], width: int, threshold: str
) -> list[tuple]:
    """Find the connected components of the Jaccard similarity graph.

    Returns one (id, shingle count, smallest id in the component, degree) tuple per document.
    """
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = [word.lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[i : i + width]) for i in starts}
    adjacency = defaultdict(set)
    min_similarity = Fraction(threshold)
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets.items(), 2
    ):
        n_shared = len(left_shingles & right_shingles)
        if n_shared and n_shared >= min_similarity * (
            len(left_shingles) + len(right_shingles) - n_shared
        ):
            adjacency[left_id].add(right_id)
            adjacency[right_id].add(left_id)
    component_ids = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += adjacency[doc_id]
    return [
        (node, len(shingle_sets[node]), component_ids[node], len(adjacency[node]))
        for node in sorted(shingle_sets)
    ]


def overlaps(
    text: str | None,
    item: str | None,
    window_size: int = 13,
    max_substitutions: int = 2,
) -> bool:
    """Return whether ``text`` contains a token window of ``item``, within ``max_substitutions``.

    Items shorter than the window are matched whole, with proportionally fewer substitutions.
    """
    text_tokens, item_tokens = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    if len(item_tokens) < window_size:
        window_size, max_substitutions = (
            len(item_tokens),
            len(item_tokens) * max_substitutions // window_size,
        )
    return window_size > 0 and any(
        sum(map(ne, text_tokens[i : i + window_size], item_tokens[j : j + window_size]))
        <= max_substitutions
        for i in range(len(text_tokens) - window_size + 1)
        for j in range(len(item_tokens) - window_size + 1)
    )
