"""Pipeline that cleans, deduplicates, decontaminates and tokenizes a raw document corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Every stage except the last returns the retained documents with the input schema unchanged.
"""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, sha2

from tillwatch.llm.command_line import run_from_command_line
from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.jaccard_join import drop_near_duplicates
from tillwatch.llm.language_id import identify_languages, train_language_model
from tillwatch.llm.line_dedup import remove_boilerplate_lines
from tillwatch.llm.tables import read_table
from tillwatch.llm.tokenization import Tokenizer, encode_documents
from tillwatch.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language classifier trained on the corpus's own labels.

    Documents with null text or no letters are also dropped. A null ``lang`` is filled with the
    predicted language.
    """
    accepted_df = identify_languages(docs, train_language_model(docs)).where(
        "NOT rejected"
    )
    return _with_updated_columns(
        accepted_df, lang=coalesce("original.lang", "lang_pred")
    )


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, and drop documents that are left blank."""
    non_blank_df = remove_boilerplate_lines(docs).where(col("text").rlike(r"\S"))
    return _with_updated_columns(
        non_blank_df, text=col("text"), n_chars=length("text").cast("bigint")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap any item of the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids and the SHA-256 digest of their decoded text."""
    encoded_df = encode_documents(docs, Tokenizer.load(spark), decode_again=True)
    return encoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _with_updated_columns(df: DataFrame, **updates: Column) -> DataFrame:
    """Apply ``updates`` to the ``original`` struct in an operator's output and flatten it."""
    document = col("original")
    for name, value in updates.items():
        document = document.withField(name, value)
    return df.select(document.alias("document")).select("document.*")


if __name__ == "__main__":
    run_from_command_line({"pipeline": run}, ["pipeline", *sys.argv[1:]])
