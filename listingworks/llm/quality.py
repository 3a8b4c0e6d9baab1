"""A supervised quality classifier based on subword embeddings.

Each word and each of its character n-grams is hashed to a learned embedding. These are averaged per word and then per
document, and a softmax layer converts the result to a probability. See Joulin et al., "Bag of Tricks for Efficient
Text Classification", 2017. A bag of words cannot capture consecutive repetition, so all words that repeat the
preceding word share one dedicated embedding.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, crc32, lit, pmod, xxhash64

from listingworks.llm import ragged
from listingworks.llm.runtime import map_groups, make_arrow_udf, sanitised_text
from listingworks.llm.words import SPACE, Words
from listingworks.scratch import materialize_with_metric

NUM_CLASSES = 2
REPEATED_WORD_SLOT = 0
TEXTS_PER_PASS = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash and partitioned into shards of about
    ``shard_examples``. Each shard is trained by stochastic gradient descent from the same initial weights, for
    ``epochs`` epochs but at least ``min_steps`` steps, and the resulting models are averaged.
    """

    slots: int = 2**17
    dimensions: int = 8
    gram_lengths: tuple[int, ...] = (2, 3, 4)
    max_examples: int = 16_000
    shard_examples: int = 2_000
    epochs: int = 5
    min_steps: int = 8_000
    learning_rate: float = 0.5
    seed: int = 0


class _Features(NamedTuple):
    """Ragged arrays that map texts to vocabulary indices, and vocabulary words to embedding slots."""

    words: np.ndarray
    text_bounds: np.ndarray
    slots: np.ndarray
    word_bounds: np.ndarray


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Return whether a document is in the evaluation fold, one of ``folds``. Null ids are never held out."""
    return (crc32(doc_id.cast("string").cast("binary")) % folds).eqNullSafe(0)


@dataclass(frozen=True)
class QualityModel:
    """The classifier's embeddings and output layer, whose sizes depend only on the training config."""

    training: TrainingConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
    ) -> "QualityModel":
        """Train a model to predict ``labels.quality`` (0 or 1) from the full document texts, joined on ``doc_id``.

        Other label values, null ids and unmatched labels are ignored. Conflicting labels resolve to the minimum, and
        duplicate document ids to the maximum text. With no training examples, the model scores everything 0.5.
        """
        valid_labels = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("label"))
        )
        matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            training.max_examples
        )
        sampled_labels, num_examples = materialize_with_metric(
            sampled_labels, count("*")
        )
        if not num_examples:
            return cls._from_weights(training, _initial_weights(training))
        num_shards = -(-num_examples // training.shard_examples)
        examples = docs.select("doc_id", sanitised_text().alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        examples = examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
        sharded = examples.withColumn(
            "shard", pmod(xxhash64("doc_id"), lit(num_shards))
        )
        models = map_groups(
            sharded,
            "shard",
            partial(_fit_shards, training),
            "weights array<float>",
            ["doc_id"],
            num_shards,
        )
        weights = [row.values.to_numpy() for row in models.toArrow()["weights"]]
        return cls._from_weights(
            training, np.mean(weights, axis=0, dtype=np.float64).astype(np.float32)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1. It depends only on ``text``, which is never truncated.

        Null and blank texts are scored from the bias alone. Empty input returns an empty DataFrame.
        """
        # The output layer is linear, so it can be applied to each embedding before averaging.
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        score_batch = partial(
            _score_texts, self.training, margins, float(self.bias[1] - self.bias[0])
        )
        return docs.withColumn(
            "score",
            make_arrow_udf(docs.sparkSession, score_batch, "double")(sanitised_text()),
        )

    @classmethod
    def _from_weights(
        cls, training: TrainingConfig, weights: np.ndarray
    ) -> "QualityModel":
        """Build a model whose parameters are views into the flat ``weights`` array."""
        embeddings, output, bias = np.split(
            weights, [training.slots * training.dimensions, -NUM_CLASSES]
        )
        return cls(
            training,
            embeddings.reshape(training.slots, -1),
            output.reshape(-1, NUM_CLASSES),
            bias,
        )


def _initial_weights(training: TrainingConfig) -> np.ndarray:
    output = np.random.default_rng(training.seed).normal(
        size=training.dimensions * NUM_CLASSES
    )
    return np.concatenate(
        [np.zeros(training.slots * training.dimensions), output, np.zeros(NUM_CLASSES)],
        dtype=np.float32,
    )


def _extract_features(training: TrainingConfig, texts: pa.Array) -> _Features:
    words = Words.of(texts)
    word_ids = words.encoded.indices.to_numpy()
    vocab_size = len(words.encoded.dictionary)
    is_repeat = np.append(word_ids == np.roll(word_ids, 1), False)
    is_repeat[words.bounds] = False

    # Words already end in a space. Prepend one too, so that n-grams capture both word boundaries.
    data, bounds = ragged.from_binary(words.encoded.dictionary)
    data = np.insert(data, bounds[:-1], SPACE)
    bounds = bounds + np.arange(len(bounds))
    char_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
    word_char_bounds = np.searchsorted(char_offsets, bounds)
    lengths = np.column_stack(
        [np.diff(word_char_bounds), np.tile(training.gram_lengths, (vocab_size, 1))]
    ).astype(np.int64)
    ngram_counts = np.maximum(lengths[:, :1] - lengths + 1, 0)
    starts = ragged.ranges(
        np.repeat(word_char_bounds[:-1], lengths.shape[1]), ngram_counts.ravel()
    )
    ends = char_offsets[starts + np.repeat(lengths.ravel(), ngram_counts.ravel())]
    slots = 1 + (
        ragged.range_hashes(data, char_offsets[starts], ends)
        % np.uint64(training.slots - 1)
    ).astype(np.int32)
    word_bounds = ragged.sizes_to_bounds(np.append(ngram_counts.sum(axis=1), 1))
    return _Features(
        np.where(is_repeat[:-1], vocab_size, word_ids),
        words.bounds,
        np.append(slots, REPEATED_WORD_SLOT),
        word_bounds,
    )


def _sequence_means(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the mean of each sequence, or 0 if it is empty."""
    sizes = np.diff(bounds)
    means = np.zeros(len(bounds) - 1)
    means[sizes > 0] = (
        np.add.reduceat(values, bounds[:-1][sizes > 0], dtype=np.float64)
        / sizes[sizes > 0]
    )
    return means


def _score_texts(
    training: TrainingConfig, margins: np.ndarray, bias: float, texts: pa.Array
) -> pa.Array:
    features = _extract_features(training, texts)
    word_margins = _sequence_means(margins[features.slots], features.word_bounds)
    logits = _sequence_means(word_margins[features.words], features.text_bounds) + bias
    return pa.array(0.5 + 0.5 * np.tanh(logits / 2))


def _build_bags_of_words(
    training: TrainingConfig, texts: pa.Array
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct embedding slots and their weights in its mean embedding."""
    bags = []
    for batch_start in range(0, len(texts), TEXTS_PER_PASS):
        features = _extract_features(
            training, texts[batch_start : batch_start + TEXTS_PER_PASS]
        )
        for start, end in pairwise(features.text_bounds):
            word_ids, counts = np.unique(features.words[start:end], return_counts=True)
            sizes = features.word_bounds[word_ids + 1] - features.word_bounds[word_ids]
            word_slots = features.slots[
                ragged.ranges(features.word_bounds[word_ids], sizes)
            ]
            slots, inverse = np.unique(word_slots, return_inverse=True)
            slot_weights = np.bincount(
                inverse, np.repeat(counts / sizes / (end - start), sizes)
            )
            bags.append((slots.astype(np.int32), slot_weights.astype(np.float32)))
    return bags


def _fit_shards(training: TrainingConfig, examples: pa.RecordBatch) -> pa.Table:
    shard_ranges = pairwise(ragged.run_bounds(examples["shard"]))
    return pa.table(
        {
            "weights": [
                _fit_shard(training, examples[start:end]) for start, end in shard_ranges
            ]
        }
    )


def _fit_shard(training: TrainingConfig, examples: pa.RecordBatch) -> np.ndarray:
    """Minimise cross-entropy with SGD, one document per step, decaying the learning rate linearly to zero."""
    bags = _build_bags_of_words(training, examples["text"])
    labels = examples["label"].to_pylist()
    weights = _initial_weights(training)
    model = QualityModel._from_weights(training, weights)
    embeddings = model.embeddings
    output = model.output
    bias = model.bias
    rng = np.random.default_rng(training.seed)
    epochs = max(training.epochs, -(-training.min_steps // len(bags)))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for example, learning_rate in zip(
        order, np.linspace(training.learning_rate, 0, len(order), dtype=np.float32)
    ):
        slots, slot_weights = bags[example]
        vectors = embeddings.take(slots, axis=0)
        hidden = slot_weights @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[example]] -= 1
        embeddings[slots] = vectors - np.outer(
            slot_weights, learning_rate * (output @ error)
        )
        output -= np.outer(hidden, learning_rate * error)
        bias -= learning_rate * error
    return weights
