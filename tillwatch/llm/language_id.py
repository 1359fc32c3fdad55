"""Language identification: train on a labelled corpus and predict each document's language."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, pmod, struct, xxhash64

from tillwatch.llm.arrays import (
    Batches,
    flatten_lists,
    matrix_to_list_array,
    lengths_to_offsets,
    split_batches_by_size,
)
from tillwatch.llm.subword_model import SubwordModel, hash_subwords
from tillwatch.llm.tables import deduplicate_by_key, valid_utf8_text
from tillwatch.llm.words import Words
from tillwatch.operators.ranking import top_rows
from tillwatch.sources.shipping import ship_package

UNDETERMINED = "und"

# Each training example has _RUNS runs of _RUN_LENGTH consecutive subwords, evenly spaced in a text.
_RUNS, _RUN_LENGTH = 32, 32

# Sample a few documents per shard first, so no single task processes an entire language.
_SHARDS = 256

_CALIBRATION_SHARE = 8
_MIN_CALIBRATION_EXAMPLES = 10


@dataclass(frozen=True)
class LanguageModel:
    """The trained ``languages`` and their classifier, which is ``None`` if there are no languages."""

    languages: tuple[str, ...]
    classifier: SubwordModel | None

    def best_guesses(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top language and probability, or ``und`` and 0 if it has no letters."""
        if not self.classifier:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        probs = self.classifier.probabilities(Words.of(texts))[:, :-1]
        has_letter = [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        predictions = np.array(self.languages, object)[probs.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, probs.max(axis=1), 0
        )


def train_language_model(
    docs: DataFrame,
    per_language: int = 1000,
    max_examples: int = 20_000,
    buckets: int = 2**17,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` of at most ``max_examples`` documents.

    Documents are sampled by a hash of ``doc_id``, balanced across languages where possible and
    capped at ``per_language`` each. Each example takes 4 KB on the driver. One eighth is held out
    for calibration if the sample is large enough. Documents with no id, language or letters are
    excluded, and the input is deduplicated by id.
    """
    ship_package(docs.sparkSession)
    labelled = deduplicate_by_key(
        docs.select("doc_id", "lang", "text").where("lang IS NOT NULL")
    )
    sort_keys = [xxhash64("doc_id", "lang"), "doc_id"]
    sharded_ids = labelled.select(
        "doc_id", "lang", pmod(xxhash64("doc_id"), _SHARDS).alias("shard")
    )
    candidates = top_rows(
        sharded_ids, ["lang", "shard"], sort_keys, 4 * per_language // _SHARDS + 1
    )
    ranked = top_rows(
        candidates.select("doc_id", "lang"), ["lang"], sort_keys, per_language
    )
    sampled_ids = ranked.orderBy("position", "lang").limit(max_examples).drop("lang")
    sample = (
        labelled.join(broadcast(sampled_ids), "doc_id")
        .select("lang", "position", valid_utf8_text())
        .mapInArrow(
            partial(_build_examples, buckets),
            "lang string, position int, ids array<int>",
        )
        .toArrow()
        .sort_by([("lang", "ascending"), ("position", "ascending")])
    )
    if not sample.num_rows:
        return LanguageModel((), None)

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    examples = flatten_lists(sample["ids"])[0].to_numpy().reshape(len(labels), -1)
    calibration_split = sample["position"].to_numpy() % _CALIBRATION_SHARE == 0
    train_split = ~calibration_split
    if min(calibration_split.sum(), train_split.sum()) < _MIN_CALIBRATION_EXAMPLES:
        calibration_split = train_split = slice(None)
    classifier = SubwordModel.train(
        examples[train_split], labels[train_split], len(languages), buckets
    )
    classifier = classifier.calibrated(
        examples[calibration_split], labels[calibration_split]
    )
    return LanguageModel(tuple(languages), classifier)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Return ``lang_pred``, its calibrated probability ``score`` and a ``rejected`` flag per row.

    Predictions use only ``text``, without truncation. Those below ``min_confidence`` are rejected,
    e.g. for an unknown script or a few ambiguous letters. Null texts and texts with no letters get
    ``und`` with score 0, as does every text if the model has no languages. Rows are classified
    independently, regardless of id. Input columns are nested in the ``original`` struct to avoid
    name collisions.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch({"text": texts})])
        languages, scores = zip(
            *(broadcast_model.value.best_guesses(batch["text"]) for batch in batches)
        )
        columns = [
            pa.array(np.concatenate(languages), pa.string()),
            np.concatenate(scores),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    # The UDF is marked nondeterministic only so that a downstream filter does not evaluate it twice.
    prediction = predict_language.asNondeterministic()(valid_utf8_text())
    return docs.select(prediction.alias("guess"), struct("*").alias("original")).select(
        "guess.*", (col("guess.score") < min_confidence).alias("rejected"), "original"
    )


def _build_examples(buckets: int, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches):
        words = Words.of(batch["text"])
        subword_ids, offsets = hash_subwords(words, buckets)
        # Start offset of each word if the subwords of all texts were concatenated.
        word_starts = lengths_to_offsets(np.diff(offsets)[words.codes])
        text_starts = word_starts[words.offsets[:-1]]
        n_subwords = np.diff(word_starts[words.offsets])
        has_subwords = n_subwords > 0
        text_starts = text_starts[has_subwords, None]
        n_subwords = n_subwords[has_subwords, None]

        run_index, run_offset = np.divmod(np.arange(_RUNS * _RUN_LENGTH), _RUN_LENGTH)
        positions = (
            text_starts + (run_index * n_subwords // _RUNS + run_offset) % n_subwords
        )
        word_indices = np.searchsorted(word_starts, positions, "right") - 1
        examples = matrix_to_list_array(
            subword_ids[
                offsets[words.codes[word_indices]]
                + positions
                - word_starts[word_indices]
            ]
        )
        yield batch.select(["lang", "position"]).filter(has_subwords).append_column(
            "ids", examples
        )
