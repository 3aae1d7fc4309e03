"""Sparse multinomial logistic regression trained with follow-the-regularised-leader (FTRL).

Uses FTRL-Proximal updates with elastic-net penalties (McMahan et al., 2013). Several learners
train in parallel, each on its own shard of the examples, and their states are averaged after
every epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, pmod, sort_array, struct

from shelfrank.sources.scratch import materialize


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + norm of past gradients)``.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3
    learners: int = 16

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the linear accumulator ``z`` and the squared gradient sum ``n``.

        Weights are exactly zero where ``abs(z) <= l1``.
        """
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log probabilities along the last axis."""
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def _epoch(shards: DataFrame, state: np.ndarray, settings: FtrlSettings) -> pa.Table:
    """Run one epoch and return the delta of each state cell, summed across learners."""

    def train_shard(examples: pa.StructArray) -> pa.RecordBatch:
        z, n = local_state = state.copy()
        for _, label, features, values in zip(*examples.flatten()):
            indices = features.values.to_numpy()
            values = values.values.to_numpy()
            n_old = n[indices]
            weights = settings.weights(z[indices], n_old)
            error = np.exp(log_softmax(values @ weights))
            error[label.as_py()] -= 1
            gradient = np.outer(values, error)
            n[indices] = n_new = n_old + gradient**2
            z[indices] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / settings.alpha * weights
            )
        delta = (local_state - state).reshape(2, -1)
        cells = np.flatnonzero(delta.any(axis=0))
        return pa.record_batch(
            [cells, *delta.take(cells, axis=1)], ["cell", "pull", "squares"]
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            train_shard(shard.values)
            for batch in batches
            for shard in batch["examples"]
        )

    deltas = shards.mapInArrow(
        train_partition, "cell bigint, pull float, squares float"
    )
    sums = (F.sum(name).alias(name) for name in ("pull", "squares"))
    return deltas.groupBy("cell").agg(*sums).toArrow()


def fit_weights(
    examples: DataFrame,
    num_examples: int,
    num_features: int,
    num_classes: int,
    settings: FtrlSettings,
) -> np.ndarray:
    """Fit a ``(num_features, num_classes)`` weight matrix on a bounded number of examples.

    Each example has a ``label``, arrays of distinct ``features`` and their ``values``, and a
    pseudo-random ``turn`` key that determines its shard and its order within the shard.
    """
    # A learner that sees only a handful of examples would add noise to the average.
    num_learners = int(
        np.clip(num_examples // (50 * num_classes), 1, settings.learners)
    )
    sorted_examples = sort_array(
        collect_list(struct("turn", "label", "features", "values"))
    )
    assigned = examples.withColumn(
        "learner", pmod("turn", lit(num_learners)).cast("int")
    )
    shards = assigned.repartitionById(num_learners, "learner").groupBy("learner")
    shards = materialize(shards.agg(sorted_examples.alias("examples")))
    state = np.zeros((2, num_features, num_classes), np.float32)
    for _ in range(settings.epochs):
        deltas = _epoch(shards, state, settings)
        for accumulator, name in zip(state, ("pull", "squares")):
            accumulator.flat[deltas["cell"].to_numpy()] += (
                deltas[name].to_numpy() / num_learners
            )
    return settings.weights(*state)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that minimises cross-entropy on held-out logits.

    Label smoothing adds a pseudo-count of one error. Without it, perfectly classified examples
    would drive the temperature to zero.
    """
    num_rows, num_classes = logits.shape
    if not num_rows or num_classes < 2:
        return 1.0
    targets = np.full(logits.shape, 1 / (num_rows + 2) / (num_classes - 1))
    targets[np.arange(num_rows), labels] = (num_rows + 1) / (num_rows + 2)
    low, high = 0.01, 100.0
    for _ in range(40):
        middle = np.sqrt(low * high)
        overconfident = (
            (np.exp(log_softmax(logits / middle)) - targets) * logits
        ).sum() > 0
        low, high = (middle, high) if overconfident else (low, middle)
    return float(middle)
