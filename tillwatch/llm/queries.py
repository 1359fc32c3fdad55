"""Queries that run each operator with standard parameters on the full tables in a data directory.

Long outputs are reported as SHA-256 digests, which makes runs cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from tillwatch.llm.decontamination import build_contamination_report
from tillwatch.llm.html_extraction import extract_main_text
from tillwatch.llm.jaccard_join import find_jaccard_components
from tillwatch.llm.language_id import identify_languages, train_language_model
from tillwatch.llm.line_dedup import remove_boilerplate_lines
from tillwatch.llm.neighbours import find_nearest_neighbours
from tillwatch.llm.quality import score_quality, train_quality_rules
from tillwatch.llm.spans import total_length
from tillwatch.llm.substring_dedup import remove_repeated_passages
from tillwatch.llm.suffix_dedup import remove_repeated_bytes
from tillwatch.llm.tables import is_held_out, read_table
from tillwatch.llm.text_statistics import compute_text_statistics
from tillwatch.llm.tokenization import Tokenizer, encode_documents
from tillwatch.sources.scratch import materialize


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that nearly match 13 tokens of a benchmark item, or all of a shorter item."""
    docs, benchmark = (
        read_table(spark, sf_dir, table) for table in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def texts_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    return remove_boilerplate_lines(read_table(spark, sf_dir, "documents")).drop(
        "original"
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    return encode_documents(docs, Tokenizer.load(spark), decode_again=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return find_jaccard_components(docs, shingle_words=4, threshold=0.85)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth vector among all vectors."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize, per document, the removal of 50-byte windows found in an earlier document."""
    return remove_repeated_bytes(
        read_table(spark, sf_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        total_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize, per document, the removal of 50-word windows found in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window=50
    ).select(
        "doc_id",
        "n_words",
        total_length("removed").alias("n_removed"),
        sha2("text", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out()))
    )
    return predictions.withColumn("doc_id", col("original.doc_id")).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with rules trained without the 20% holdout set's labels."""
    statistics = materialize(
        compute_text_statistics(read_table(spark, sf_dir, "documents"))
    )
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    scored = score_quality(
        statistics, train_quality_rules(statistics, labels), min_score=0.3
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
