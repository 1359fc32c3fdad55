"""Small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.sources.inputs import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count spans votes starts piece bucket digest first block lines cut site tokens seed original "
    "score position row host wrapper _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "X",
    "a b",
    "naïve 東京 🙂\x00\xa0end",
    "!!! ??? 123",
]


def vocabulary(
    seed: int, alphabet: str = "abcdefghiklmnoprstuéß", size: int = 400
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 8))) for _ in range(size)]


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    """Return a copy of ``words`` with up to ``n_edits`` substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"new{rng.randrange(999)}"
        ] * rng.randint(0, 1)
    return words


def generate_overlapping_texts(seed: int) -> dict[int, str | None]:
    """Generate texts keyed by shuffled document ids.

    Includes exact duplicates, near-duplicates, shared passages, periodic texts and edge cases.
    """
    rng, words = random.Random(seed), vocabulary(seed)

    def sample_words(length: int) -> list[str]:
        return rng.choices(words, k=length)

    shared_passage, base_doc, long_doc = (
        sample_words(70),
        sample_words(120),
        sample_words(20_000),
    )
    word_lists = [sample_words(rng.randint(1, 150)) for _ in range(30)]
    word_lists += [
        apply_random_edits(source, rng.randint(0, 4), rng)
        for source in word_lists
        if len(source) > 9
    ]
    word_lists += [
        sample_words(rng.randint(0, 30))
        + shared_passage
        + sample_words(rng.randint(0, 30))
        for _ in range(30)
    ]
    word_lists += [
        apply_random_edits(base_doc, rng.randint(0, 3), rng) for _ in range(70)
    ]
    word_lists += [
        long_doc,
        apply_random_edits(long_doc, 40, rng),
        sample_words(60) * 3,
    ]
    word_lists += [
        ["la"] * 49,
        ["la"] * 50,
        ["la"] * 3000,
        ["tra", "la"] * 80,
        ["la", "tra"] * 90,
    ]
    for _ in range(25):
        word_lists.append(base_doc := apply_random_edits(base_doc, 2, rng))
    texts = [
        rng.choice([" ", " ", " ", "\n", "  "]).join(doc_words)
        for doc_words in word_lists
    ]
    texts += [texts[0].upper(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    doc_ids = [-(2**62), 2**62, *rng.sample(range(-500, 500), len(texts) - 2)]
    return dict(zip(rng.sample(doc_ids, len(doc_ids)), texts))


def create_dirty_documents(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Build a DataFrame of texts with duplicate rows, duplicate and null ids, and conflicting columns."""
    rows = list(texts.items())
    rows += (
        rows[:5]
        + [(doc_id, None) for doc_id, _ in rows[5:8]]
        + [(None, "no id")] * bool(rows)
    )
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
