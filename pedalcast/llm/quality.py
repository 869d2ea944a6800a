"""Score document quality with a small MLP over pooled word vectors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.frames import repartition_if_small, text_bytes
from pedalcast.llm.network import MlpClassifier, fit_mlp
from pedalcast.llm.word_vectors import NUM_FEATURES, Pooler, learn_context_vectors
from pedalcast.models.vectors import to_vectors
from pedalcast.operators.sampling import SEED

MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class QualityModel:
    """A trained quality model: context vectors (fixed at 4 MiB), the seed for the index vectors, and the classifier."""

    contexts: np.ndarray
    seed: int
    network: MlpClassifier


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = SEED,
) -> QualityModel:
    """Learn word vectors from every `text`, then train the classifier on the documents with a `label` in `labels`.

    Training uses at most `max_examples` labelled documents, sampled by a hash of `doc_id`. Labels other than 0 and 1,
    labels with no matching document, and ids with conflicting labels are ignored. Rows with the same id contribute
    one example. If there is only one class, every score equals its label. With no examples, every score is 1.
    """
    contexts = learn_context_vectors(docs, seed)
    broadcast_contexts = docs.sparkSession.sparkContext.broadcast(contexts)

    @F.arrow_udf("array<float>")
    def extract_features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pooler = Pooler(broadcast_contexts.value, seed)
        return (to_vectors(pooler.pool(texts)) for texts in batches)

    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", text_bytes().alias("bytes"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            sample_key.alias("lot"),
            "label",
            extract_features_udf("bytes").alias("features"),
        )
        .groupBy("lot", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("lot")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    return QualityModel(
        contexts, seed, fit_mlp(features, examples["label"].to_numpy(), seed)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that a document has label 1, based only on its full `text`.

    Null and blank texts get the same score. Rows are scored independently. An existing `score` column is
    overwritten and other columns are preserved.
    """
    broadcast_contexts = docs.sparkSession.sparkContext.broadcast(model.contexts)
    seed = model.seed
    network = model.network

    @F.arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pooler = Pooler(broadcast_contexts.value, seed)
        # Round because the low-order bits of a matrix product depend on the row's position in its batch.
        return (
            pa.array(network.probabilities(pooler.pool(texts)).round(9))
            for texts in batches
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it once for a score filter and again for the column.
    return repartition_if_small(docs).withColumn(
        "score", score_udf.asNondeterministic()(text_bytes())
    )
