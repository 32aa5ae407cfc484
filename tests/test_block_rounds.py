"""Test that per-block boosting totals match the reference without computing a probability per row and round."""

import numpy as np
import pytest

from tabwright.learning import newton_boosting
from tabwright.learning.bins import BinnedBlock

BOOSTER = newton_boosting.NewtonBoosting(l1=0.5)
SHAPE = (20, 8)
RANDOM = np.random.default_rng(1)
LABEL = RANDOM.integers(2, size=500, dtype=np.int8)
LEAVES = list(RANDOM.integers(8, size=(20, 500), dtype=np.uint8))
MARGIN = RANDOM.normal(size=500)
GUESS = RANDOM.normal(size=SHAPE)


@pytest.mark.parametrize(
    "margin, guess", [(0.0, None), (MARGIN, None), (MARGIN, GUESS)]
)
def test_totals_from_multiplying_odds_match_adding_margins(monkeypatch, margin, guess):
    expected = BOOSTER._round_totals(LABEL, margin, LEAVES, SHAPE, guess)
    monkeypatch.setattr(
        newton_boosting,
        "probability",
        lambda _: pytest.fail("A round took an exponential per row."),
    )
    actual = BOOSTER._block_totals(
        BinnedBlock((0, 0), LABEL, None, margin), LEAVES, SHAPE, guess
    )
    assert actual == pytest.approx(expected, rel=0, abs=1e-11)


@pytest.mark.parametrize(
    "margin, guess", [(MARGIN * 1000, GUESS), (MARGIN, GUESS * 1000)]
)
def test_odds_overflow_does_not_affect_totals(margin, guess):
    actual = BOOSTER._block_totals(
        BinnedBlock((0, 0), LABEL, None, margin), LEAVES, SHAPE, guess
    )
    assert np.array_equal(
        actual, BOOSTER._round_totals(LABEL, margin, LEAVES, SHAPE, guess)
    )
