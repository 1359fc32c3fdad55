"""Score document quality with a small set of interpretable rules trained on labelled documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tillwatch.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tillwatch.llm.text_statistics import STATISTICS


def train_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> RuleEnsemble:
    """Train rules to predict ``labels.quality`` from the output of ``compute_text_statistics``.

    Up to ``max_examples`` documents are sampled by a hash of ``doc_id``. Labels that are not 0 or 1
    or have no matching document are ignored, and rows are deduplicated. Unless both classes are
    present, the model always predicts the smoothed positive rate, which is 0.5 with no labels.
    """
    valid_labels = (
        labels.select("doc_id", "quality").where("quality IN (0, 1)").distinct()
    )
    sample = (
        statistics.select("doc_id", *STATISTICS)
        .distinct()
        .join(valid_labels, "doc_id")
        .orderBy(xxhash64("doc_id"), "quality", *STATISTICS)
        .limit(max_examples)
        .toArrow()
    )
    features = {name: sample[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(features, sample["quality"].to_numpy())


def score_quality(
    statistics: DataFrame, rules: RuleEnsemble, min_score: float = 0.3
) -> DataFrame:
    """Score each row of the ``compute_text_statistics`` output.

    Returns ``doc_id``, ``score`` and ``predicted`` (0 or 1). The score is the probability of label
    1, including for null and empty texts. Null and duplicate ids are passed through, and other
    columns are ignored.
    """
    scored = statistics.select("doc_id", rules.probability().alias("score"))
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))
