"""Table search: substring matching and relevance-ranked full-text search."""

import unicodedata
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    array_union,
    avg,
    col,
    concat_ws,
    contains,
    count,
    desc,
    explode,
    length,
    levenshtein,
    lit,
    log1p,
    lower,
    overlay,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.functions.columns import (
    ColumnOrName,
    is_true,
    explode_records,
    make_struct,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ranking import top_rows
from tillwatch.sources.scratch import materialize, materialize_measured
from tillwatch.sources.tables import StoredTable

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75

# Term frequency weight for each section of a document.
_WEIGHTS = {"name": 3.0, "summary": 2.0, "columns": 1.0}

# Score multiplier for a fuzzy match (one typo away).
_FUZZY_MATCH_WEIGHT = 0.6

_MAX_NAMED_WORDS = 200

# Accent folding: map accented Latin letters to their base letter and drop combining accents.
_BASE_LETTERS = {
    chr(code): base
    for code in (*range(0xE0, 0x250), *range(0x1E00, 0x1F00))
    if (base := unicodedata.normalize("NFD", chr(code))[0]).isascii() and base.islower()
} | {"đ": "d"}
_COMBINING_ACCENTS = "".join(map(chr, range(0x300, 0x370)))


def search_tables(tables: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return the tables whose name, description or fields contain a term, ignoring case."""

    def contains_term(text: ColumnOrName) -> Column:
        return is_true(contains(lower(text), "term"))

    matching_fields = F.filter(
        "table_fields",
        lambda field: contains_term(field["field_name"])
        | contains_term(field["description"]),
    )
    return (
        tables.withColumn(
            "term", explode(lit(sorted({term.lower() for term in terms})))
        )
        .select(
            "term",
            "table_fqn",
            "engine_name",
            contains_term("table_fqn").alias("in_name"),
            contains_term("description").alias("in_description"),
            zeroifnull(array_size(matching_fields)).alias("matching_fields"),
        )
        .where("in_name OR in_description OR matching_fields > 0")
    )


class SearchIndex:
    """A case- and accent-insensitive inverted index of the catalog, scored with BM25.

    Words of at least ``min_fuzzy_length`` characters tolerate one typo. Shorter words have too
    many near matches for fuzzy matching to be useful.
    """

    def __init__(self, spark: SparkSession, folder: str, min_fuzzy_length: int = 4):
        self._min_fuzzy_length = min_fuzzy_length
        self.postings = StoredTable(spark, f"{folder}/postings", sort_by=["word"])
        self.vocabulary = StoredTable(spark, f"{folder}/vocabulary")

    def build(self, tables: DataFrame, nodes: DataFrame) -> None:
        """Index the current ``tables``, enriched with descriptions from the manifest ``nodes``."""
        documents, corpus_stats = materialize_measured(
            _build_documents(tables, nodes),
            tables=count("*"),
            mean_length=avg("length"),
        )
        sections = (
            make_struct(weight=weight, words=col(section))
            for section, weight in _WEIGHTS.items()
        )
        term_freq = F.sum("weight")
        length_norm = _K1 * (
            1 - _B + _B * col("length") / (corpus_stats["mean_length"] or 1)
        )
        self.postings.replace(
            documents.select("table_fqn", "length", explode_records(*sections))
            .withColumn("word", explode("words"))
            .groupBy("word", "table_fqn", "length")
            .agg((term_freq * (_K1 + 1) / (term_freq + length_norm)).alias("strength"))
            .drop("length")
        )
        doc_freq = count("*")
        idf = log1p((corpus_stats["tables"] - doc_freq + 0.5) / (doc_freq + 0.5))
        self.vocabulary.replace(
            self.postings.read().groupBy("word").agg(idf.alias("rarity"))
        )

    def search(self, questions: DataFrame, limit: int = 10) -> DataFrame:
        """Return the top ``limit`` tables by relevance for each ``question``."""
        tokens = explode(array_distinct(_tokenize("question")))
        query_terms = (
            questions.select("question").distinct().withColumn("asked", tokens)
        )
        resolved_terms = materialize(
            query_terms.join(
                self._readings(query_terms.select("asked").distinct()), "asked"
            )
        )
        scores = (
            lookup_join(self._postings_of(resolved_terms), resolved_terms, ["word"])
            .groupBy("question", "table_fqn", "asked")
            .agg(F.max(col("rarity") * col("strength")).alias("score"))
            .groupBy("question", "table_fqn")
            .agg(
                F.round(F.sum("score"), 6).alias("score"),
                count("*").cast("int").alias("matched_words"),
            )
        )
        top_results = top_rows(
            scores, ["question"], [desc("score"), "table_fqn"], limit, "table_fqn"
        )
        return top_results.select(
            "question", "position", "table_fqn", "score", "matched_words"
        )

    def _postings_of(self, resolved_terms: DataFrame) -> DataFrame:
        """Read the postings. For short term lists, push down a filter to skip most of the sorted data."""
        postings = self.postings.read()
        word_rows = resolved_terms.select("word").take(_MAX_NAMED_WORDS + 1)
        if len(word_rows) > _MAX_NAMED_WORDS:
            return postings
        return postings.where(col("word").isin([row.word for row in word_rows]))

    def _readings(self, query_terms: DataFrame) -> DataFrame:
        """Resolve each ``asked`` term to its exact vocabulary match, or else to words one typo away.

        Such words share a single-character deletion variant, so the fuzzy match is an equi-join.
        """
        variant_hashes = partial(
            _deletion_variant_hashes, min_length=self._min_fuzzy_length
        )
        vocabulary_variants = self.vocabulary.read().withColumn(
            "spelling", explode(variant_hashes("word"))
        )
        is_anagram = sort_array(split("asked", "")) == sort_array(split("word", ""))
        candidates = materialize(
            query_terms.withColumn("spelling", explode(variant_hashes("asked")))
            .join(vocabulary_variants, "spelling")
            .where((levenshtein("asked", "word") <= 1) | is_anagram)
            .drop("spelling")
            .distinct()
        )
        exact_matches = candidates.where("asked = word")
        fuzzy_matches = candidates.join(exact_matches, "asked", "anti")
        return exact_matches.unionByName(
            fuzzy_matches.withColumn("rarity", col("rarity") * _FUZZY_MATCH_WEIGHT)
        )


def _build_documents(tables: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build one document per table, with the tokens of each section and the weighted token count."""
    declared = nodes.selectExpr("table_fqn", "description AS declared", "field_docs")
    field_text_columns = [
        "table_fields.field_name",
        "table_fields.description",
        "field_docs.description",
    ]
    return (
        tables.join(declared, "table_fqn", "left")
        .select(
            "table_fqn",
            _tokenize("table_fqn").alias("name"),
            _tokenize(array_distinct(array("description", "declared"))).alias(
                "summary"
            ),
            _tokenize(*field_text_columns).alias("columns"),
        )
        .withColumn(
            "length",
            sum(weight * size(section) for section, weight in _WEIGHTS.items()),
        )
    )


def _tokenize(*texts: ColumnOrName) -> Column:
    accented = "".join(_BASE_LETTERS) + _COMBINING_ACCENTS
    bases = "".join(_BASE_LETTERS.values())
    normalized = translate(lower(concat_ws(" ", *texts)), accented, bases)
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _deletion_variant_hashes(word: str, min_length: int) -> Column:
    """Hash the word and, if it is at least ``min_length`` long, each single-character deletion of it."""
    positions = sequence(lit(1), length(word))
    word_hash = array(xxhash64(word))
    deletion_hashes = transform(
        positions, lambda pos: xxhash64(overlay(word, lit(""), pos, 1))
    )
    return when(
        length(word) >= min_length, array_union(word_hash, deletion_hashes)
    ).otherwise(word_hash)
