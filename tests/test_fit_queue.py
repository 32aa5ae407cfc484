"""Fits run concurrently only while their combined training data can be cached."""

import threading

import pytest

from tabwright.learning import fit_queue
from tabwright.learning.newton_boosting import NewtonBoosting
from tests.test_learners import TRAIN


def test_small_fits_run_concurrently_and_failed_fit_releases_capacity(spark):
    barrier = threading.Barrier(3, timeout=30)

    def reserve_and_wait(n_rows):
        with fit_queue.room_for(spark, n_rows):
            return barrier.wait()

    with pytest.raises(ZeroDivisionError), fit_queue.room_for(spark, 10**12):
        raise ZeroDivisionError
    assert sorted(fit_queue.run_fits(spark, reserve_and_wait, [1000] * 3)) == [0, 1, 2]
