"""Test that batching series for performance leaves per-series LSTM results exactly unchanged."""

import numpy as np
import pytest

from basinframe.models import Lstm, Schedule, TrainedLstm, train_lstm
from tests.support import table


@pytest.mark.parametrize("samples", [1, 7, 100])
def test_batched_results_match_per_series_results(samples):
    network = Lstm(inputs=5, hidden=8)
    rng = np.random.default_rng(0)
    shapes = (3, network.size), (3, samples, 12, 5), (3, samples)
    weights, sequences, labels = (
        rng.standard_normal(shape, np.float32) for shape in shapes
    )
    losses, gradients = network.loss_and_gradient(weights, sequences, labels)
    for i, predictions in enumerate(network.predict(weights, sequences)):
        loss, gradient = network.loss_and_gradient(weights[i], sequences[i], labels[i])
        assert loss == losses[i] and np.array_equal(gradient, gradients[i])
        assert np.array_equal(network.predict(weights[i], sequences[i]), predictions)


def test_same_shape_series_are_batched_without_mixing_timesteps():
    network = Lstm(inputs=2, hidden=1)
    model = TrainedLstm(network, 2, network.initial_weights(0))
    inputs = [[0], [0, 1], [1], [1]]
    values = [[1, 2, 3], [4, 5], [6, 7], [8]]
    window_ends = [[0, 2], [0], [0, 1], []]
    batches = model.stacks(
        *(list(map(np.array, lists)) for lists in (inputs, values, window_ends))
    )
    assert [
        (row_indices, windows.tolist()) for row_indices, _, _, windows in batches
    ] == [
        ([0, 2], [[[[0], [1]], [[2], [3]]], [[[0], [6]], [[6], [7]]]]),
        ([1], [[[[0, 0], [4, 5]]]]),
    ]


def test_loss_includes_all_labels_of_variable_length_series(spark):
    rng, rows = np.random.default_rng(0), []
    for i in range(40):
        inputs = [[0], [2], [2, 1]][i % 3]
        length = 3 + i % 2
        steps = rng.normal(size=(length, len(inputs)))
        labels = rng.normal(size=length - 1)
        validation_labels = [1.0 if i % 5 else None, *[None] * len(labels)]
        rows.append(
            (inputs, steps.tolist(), [None, *labels.tolist()], validation_labels)
        )
    schema = "inputs array<long>, steps array<array<float>>, train array<float>"
    df = table(spark, f"{schema}, validation array<float>", rows)
    model, _, history = train_lstm(df, Lstm(3, 2), 2, Schedule(max_epochs=2, ridge=0.1))
    scored_rows = df.withColumn("output", model.predict(df.inputs, df.steps)).collect()
    for split in ("train", "validation"):
        errors = np.concatenate(
            [np.array(row[split], float) - row.output for row in scored_rows]
        )
        assert history[-1][f"{split}_loss"] == pytest.approx(
            np.nanmean(errors**2), rel=1e-5
        )
