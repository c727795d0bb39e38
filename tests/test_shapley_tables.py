"""Test that split conditions shared by multiple leaves are evaluated only once."""

import numpy as np
import pytest

from fleetplace.ml.ensembles import Ensemble, ShapleyTables


def test_shared_condition_is_evaluated_once_across_leaves():
    comparisons, roots = [], 3 * np.arange(50)

    class TrackedFloat(float):
        def __le__(self, threshold):
            comparisons.append(threshold)
            return float(self) <= threshold

    left, right = (
        (roots[:, None] + children).reshape(-1) for children in ([1, 1, 2], [2, 1, 2])
    )
    value = np.tile([0.0, -1.0, 1.0], 50)
    cover = np.tile([2.0, 1.0, 1.0], 50)
    stumps = Ensemble(
        roots, np.zeros(150, int), np.zeros(150), left, right, value, cover
    )

    contributions = ShapleyTables(stumps).contributions(
        np.array([[TrackedFloat(-1)], [TrackedFloat(1)]], object)
    )

    assert contributions[:, 0] == pytest.approx([-50, 50])
    assert len(comparisons) == 4
