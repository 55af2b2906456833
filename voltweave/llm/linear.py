"""Sparse logistic regression, trained on shards in parallel with parameter averaging.

Averaging the weights of independent shards follows Mann et al., "Efficient large-scale
distributed training of conditional maximum entropy models" (NIPS 2009).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.llm.arrays import (
    from_lists,
    matrix_from_lists,
    matrix_to_lists,
    reduce_lists,
    to_struct_array,
    to_lists,
)

SPARSE_ROW_SCHEMA = "struct<columns:array<int>,values:array<float>>"
ROWS_PER_SHARD = 8192


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Column indices are unique within each row."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.Table | pa.RecordBatch) -> "SparseRows":
        return cls(*from_lists(rows["columns"]), from_lists(rows["values"])[1])

    def to_arrow(self) -> pa.StructArray:
        return to_struct_array(
            columns=to_lists(self.offsets, self.columns.astype(np.int32)),
            values=to_lists(self.offsets, self.values.astype(np.float32)),
        )


@dataclass(frozen=True)
class LinearModel:
    """Binary classifiers that share a feature space, one per column of ``weights``."""

    weights: np.ndarray
    bias: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        terms = self.weights.take(rows.columns, axis=0)
        terms *= rows.values[:, None]
        return reduce_lists(np.add, terms, rows.offsets).astype(np.float64) + self.bias


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def in_sample(text: Column | str, rate: Column | float) -> Column:
    """Return a predicate that samples at ``rate`` by content hash, so retries are deterministic."""
    return F.pmod(F.xxhash64(text), 1 << 40) < rate * (1 << 40)


def _run_adagrad(
    shard: pa.Table, num_features: int, num_steps: int, rate: float
) -> np.ndarray:
    """Run AdaGrad over one shard and return its weights; the last row is the bias."""
    rows = SparseRows.from_arrow(shard)
    targets = matrix_from_lists(shard["targets"])
    weights = np.zeros((num_features + 1, targets.shape[1]), np.float32)
    sq_grad_sums = np.full(num_features + 1, 1e-3, np.float32)
    all_columns = np.insert(
        rows.columns.astype(np.int64), rows.offsets[1:], num_features
    )
    all_values = np.insert(rows.values, rows.offsets[1:], 1)
    offsets = rows.offsets + np.arange(len(rows.offsets))
    for step in range(num_steps):
        row = step % len(shard)
        row_slice = slice(offsets[row], offsets[row + 1])
        columns = all_columns[row_slice]
        values = all_values[row_slice]
        active_weights = weights.take(columns, axis=0)
        errors = sigmoid(values @ active_weights) - targets[row]
        sq_grad_sums[columns] = new_sums = sq_grad_sums[
            columns
        ] + values**2 * np.mean(errors**2)
        weights[columns] = active_weights - np.outer(
            rate * values / np.sqrt(new_sums), errors
        )
    return weights


def fit_logistic(
    examples: DataFrame, num_features: int, num_outputs: int, epochs: int, rate: float
) -> LinearModel:
    """Fit ``num_outputs`` binary classifiers to a materialised DataFrame of examples.

    Each example has sparse features in ``columns`` and ``values``, a ``targets`` array with one
    value in [0, 1] per classifier, and a random key, ``ticket``, that determines its shard and its
    order within the shard.
    """
    num_shards = max(math.ceil(examples.count() / ROWS_PER_SHARD), 1)

    def fit_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            shard = pa.Table.from_batches(batches).sort_by("ticket")
            weights = _run_adagrad(shard, num_features, epochs * len(shard), rate)
            nonzero = np.flatnonzero(weights.any(axis=1))
            yield pa.record_batch(
                {"feature": nonzero, "weights": matrix_to_lists(weights[nonzero])}
            )

    sums = [F.sum(F.col("weights")[output]) for output in range(num_outputs)]
    summed = (
        examples.repartitionById(num_shards, F.pmod("ticket", num_shards).cast("int"))
        .mapInArrow(fit_shard, "feature long, weights array<float>")
        .groupBy("feature")
        .agg(F.array(*sums).alias("weights"))
        .toArrow()
    )
    weights = np.zeros((num_features + 1, num_outputs), np.float32)
    weights[summed["feature"].to_numpy()] = from_lists(summed["weights"])[1].reshape(
        -1, num_outputs
    )
    return LinearModel(weights[:-1] / num_shards, weights[-1] / num_shards)
