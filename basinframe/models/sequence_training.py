"""Train an LSTM on a DataFrame of series using exact, full-batch gradients.

As in MLlib, each epoch is one Spark job that sums the loss and gradient, followed by an L-BFGS
update. Per-series contributions are accumulated in fixed point, so summation order does not matter.
Partitioning and task retries therefore affect run time, but the weights are bitwise reproducible.

Each series is a row with ``inputs`` (the indices of the network inputs it has), ``steps`` (their
values at each time step) and the arrays ``train`` and ``validation``. For each time step, these hold
the label of the window that ends there, or null. Validation labels are used only for evaluation.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe.models.linear import Convergence
from basinframe.models.lstm import Lstm
from basinframe.runtime import materialize, get_parallelism

_SPLITS = ("train", "validation")
_FIXED_POINT_SCALE = 2.0**20
_LBFGS_HISTORY_SIZE = 10
# With fewer windows per batch, NumPy call overhead outweighs the computation.
_STACKED_WINDOWS = 1024


@dataclass(frozen=True)
class Schedule:
    """Training hyperparameters and stopping criteria.

    Training stops when the relative improvement over ``patience`` epochs is below ``tolerance``.

    ``ridge`` scales the L2 penalty against the sum, not the mean, of the squared errors, so
    regularization is strong with few samples and weakens as the sample count grows.
    """

    tolerance: float = 0.01
    patience: int = 5
    max_epochs: int = 500
    ridge: float = 30.0
    seed: int = 0

    def has_converged(self, objectives: Sequence[float]) -> bool:
        recent = objectives[-self.patience - 1 :]
        return (
            len(recent) > self.patience
            and recent[-1] > (1 - self.tolerance) * recent[0]
        )


@dataclass(frozen=True)
class TrainedLstm:
    """An LSTM with its weights and look-back window length."""

    network: Lstm
    look_back: int
    weights: np.ndarray

    @classmethod
    def from_table(cls, df: DataFrame) -> TrainedLstm:
        row = df.first()
        return cls(
            Lstm(row.inputs, row.hidden),
            row.look_back,
            np.array(row.weights, np.float32),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame that can be stored as a table."""
        row = {
            **asdict(self.network),
            "look_back": self.look_back,
            "weights": self.weights,
        }
        return spark.createDataFrame(pa.Table.from_pylist([row]))

    def predict(self, inputs: Column, steps: Column) -> Column:
        """Return the prediction for the window ending at each time step of a series."""

        @F.arrow_udf("array<double>")
        def predict_batch(batch_inputs: pa.Array, batch_steps: pa.Array) -> pa.Array:
            series = _to_numpy_arrays(batch_inputs), [
                _flatten_steps(row_steps) for row_steps in batch_steps
            ]
            window_ends = [np.arange(len(row_steps)) for row_steps in batch_steps]
            predictions = {}
            for rows, subnetwork, weight_indices, windows in self.stacks(
                *series, window_ends
            ):
                predictions.update(
                    zip(
                        rows,
                        subnetwork.predict(
                            self.weights[weight_indices], windows
                        ).astype(float),
                    )
                )
            return pa.array(
                [predictions.get(i, []) for i in range(len(window_ends))],
                pa.list_(pa.float64()),
            )

        return predict_batch(inputs, steps)

    def stacks(
        self,
        inputs: list[np.ndarray],
        values: list[np.ndarray],
        window_ends: list[np.ndarray],
    ) -> Iterator[tuple[list[int], Lstm, np.ndarray, np.ndarray]]:
        """Batch series that have the same number of inputs and the same number of windows.

        Yields the row indices, subnetwork, weight indices and windows of each batch. Time steps
        before the start of a series are zero-padded.
        """
        rows_by_shape = defaultdict(list)
        for row, row_ends in enumerate(window_ends):
            if len(row_ends):
                rows_by_shape[len(inputs[row]), len(row_ends)].append(row)
        for (num_inputs, num_windows), group_rows in rows_by_shape.items():
            padding = np.zeros((self.look_back - 1) * num_inputs, np.float32)
            batch_size = max(_STACKED_WINDOWS // num_windows, 1)
            for rows in (
                group_rows[i : i + batch_size]
                for i in range(0, len(group_rows), batch_size)
            ):
                padded = np.concatenate(
                    [chunk for row in rows for chunk in (padding, values[row])]
                )
                offsets = np.cumsum(
                    [0, *(len(padding) + len(values[row]) for row in rows[:-1])]
                )
                window_starts = offsets[:, None] // num_inputs + np.array(
                    [window_ends[row] for row in rows]
                )
                step_indices = window_starts[..., None] + np.arange(self.look_back)
                subnetwork, weight_indices = self.network.reading(
                    np.array([inputs[row] for row in rows])
                )
                yield rows, subnetwork, weight_indices, padded.reshape(
                    -1, num_inputs
                ).take(step_indices, 0)


def _to_numpy_arrays(list_array: pa.Array) -> list[np.ndarray]:
    """Convert each Arrow list to a NumPy array, with nulls as NaN."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return np.split(values, list_array.value_lengths().to_numpy().cumsum())[:-1]


def _flatten_steps(steps: pa.Scalar) -> np.ndarray:
    """Flatten the values of a series into a float32 array in time-step order."""
    return np.asarray(steps.values.flatten().to_numpy(), np.float32)


class _OptimizerPoint(NamedTuple):
    weights: np.ndarray
    objective: float
    gradient: np.ndarray
    losses: dict[str, float | None]


def train_lstm(
    series_df: DataFrame, network: Lstm, look_back: int, schedule: Schedule = Schedule()
) -> tuple[TrainedLstm, Convergence, list[dict[str, float | None]]]:
    """Fit the network and return the model, convergence status and loss history.

    The history holds the mean squared errors of each epoch. Epoch 0 is the untrained network.
    """
    packed_df = materialize(_pack_by_shape(series_df))

    def evaluate(weights: np.ndarray) -> _OptimizerPoint:
        model = TrainedLstm(network, look_back, weights.astype(np.float32))
        partition_sums = packed_df.mapInArrow(
            partial(_sum_loss_and_gradient, model), "sums binary"
        ).collect()
        sums = (
            sum(np.frombuffer(row.sums, np.int64) for row in partition_sums)
            / _FIXED_POINT_SCALE
        )
        totals = dict(zip(_SPLITS, sums[:4].reshape(2, 2).tolist()))
        losses = {
            f"{split}_loss": sse / n if n else None
            for split, (n, sse) in totals.items()
        }
        count = max(totals["train"][0], 1)
        sse = totals["train"][1]
        objective = (sse + schedule.ridge * (weights**2).sum()) / count
        return _OptimizerPoint(
            weights,
            objective,
            (sums[4:] + 2 * schedule.ridge * weights) / count,
            losses,
        )

    history, objectives = [], []
    initial_weights = network.initial_weights(schedule.seed).astype(float)
    for epoch, point in enumerate(_minimize_lbfgs(evaluate, initial_weights)):
        history.append({"epoch": epoch, **point.losses})
        objectives.append(float(point.objective))
        if schedule.has_converged(objectives) or epoch == schedule.max_epochs:
            break
    convergence = Convergence(epoch, epoch < schedule.max_epochs, objectives[-1])
    return (
        TrainedLstm(network, look_back, point.weights.astype(np.float32)),
        convergence,
        history,
    )


def _pack_by_shape(series_df: DataFrame) -> DataFrame:
    """Partition the series evenly and sort them by shape so they can be batched.

    Steps are serialized to bytes to avoid converting each value for Python on every epoch.
    """

    @F.arrow_udf("binary")
    def serialize_steps(batch_steps: pa.Array) -> pa.Array:
        return pa.array(
            [_flatten_steps(row_steps).tobytes() for row_steps in batch_steps],
            pa.binary(),
        )

    train_count, validation_count = (
        F.size(F.array_compact(split)) for split in _SPLITS
    )
    # Hashing mixes long and short series in each partition and lets a common shape span partitions.
    sort_key = F.struct(
        F.hash(F.size("inputs"), train_count),
        validation_count,
        F.xxhash64("inputs", "steps"),
    )
    keyed_df = series_df.select("inputs", "steps", *_SPLITS, sort_key.alias("order"))
    partitioned_df = keyed_df.repartitionByRange(
        get_parallelism(series_df.sparkSession), "order"
    )
    serialized_steps = serialize_steps("steps").alias("steps")
    return partitioned_df.sortWithinPartitions("order").select(
        "inputs", serialized_steps, *_SPLITS
    )


def _sum_loss_and_gradient(
    model: TrainedLstm, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the loss and gradient over a partition into one fixed-point vector.

    The vector holds each split's sample count and squared error, then the training gradient.
    """
    sums = np.zeros(4 + len(model.weights), np.int64)

    def to_fixed_point_sums(means: np.ndarray, num_windows: int) -> np.ndarray:
        return (
            np.rint(means.astype(float) * num_windows * _FIXED_POINT_SCALE)
            .astype(np.int64)
            .ravel()
        )

    for batch in batches:
        inputs = _to_numpy_arrays(batch["inputs"])
        values = [
            np.frombuffer(steps.as_buffer(), np.float32) for steps in batch["steps"]
        ]
        for split, totals in zip(_SPLITS, sums[:4].reshape(2, 2)):
            batch_labels = _to_numpy_arrays(batch[split])
            window_ends = [np.flatnonzero(~np.isnan(labels)) for labels in batch_labels]
            for rows, subnetwork, weight_indices, windows in model.stacks(
                inputs, values, window_ends
            ):
                labels = np.array([batch_labels[row][window_ends[row]] for row in rows])
                weights, num_windows = model.weights[weight_indices], labels.shape[1]
                if split == "train":
                    losses, gradients = subnetwork.loss_and_gradient(
                        weights, windows, labels
                    )
                    np.add.at(
                        sums[4:],
                        weight_indices.ravel(),
                        to_fixed_point_sums(gradients, num_windows),
                    )
                else:
                    errors = subnetwork.predict(weights, windows) - labels.astype(float)
                    losses = np.mean(errors**2, -1)
                totals += (
                    labels.size * int(_FIXED_POINT_SCALE),
                    to_fixed_point_sums(losses, num_windows).sum(),
                )
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _minimize_lbfgs(
    evaluate: Callable[[np.ndarray], _OptimizerPoint], initial_weights: np.ndarray
) -> Iterator[_OptimizerPoint]:
    """Yield L-BFGS iterates (Liu and Nocedal, 1989) until the line search fails."""
    point = evaluate(initial_weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        yield point
        direction = -_newton_step(point.gradient, history)
        for step_size in 0.25 ** np.arange(8):
            trial = evaluate(point.weights + step_size * direction)
            if trial.objective < point.objective + 1e-4 * step_size * (
                point.gradient @ direction
            ):
                break
        else:
            return
        step = trial.weights - point.weights
        grad_diff = trial.gradient - point.gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        point = trial


def _newton_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
