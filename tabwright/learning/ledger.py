"""Persist hyperparameter search progress: the scores of every candidate and fold fitted so far."""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tabwright.runtime import create_local_df
from tabwright.sources import files

COMMIT_MARKER_FILE = "_trials.json"
_TRIAL_SCHEMA = "learner string, held_out int, with_training_rows boolean"


class Trial(NamedTuple):
    """A candidate, identified by its full configuration, evaluated on one fold."""

    learner: str
    held_out: int
    with_training_rows: bool


class Entry(NamedTuple):
    """The fit that produced a trial's scores, and its total duration across all the trials it covered."""

    fit_id: str
    seconds: float


@dataclass(frozen=True)
class TrialStore:
    """Stores one directory per completed fit: its scores and a commit marker, written last, that lists its trials.

    An interrupted fit has no commit marker and is never read. Trials are keyed by their configuration, so extending a
    search fits only the new ones. Each dataset must use a different ``folder``.
    """

    spark: SparkSession
    folder: str

    def trials(self) -> dict[Trial, Entry]:
        """Return all completed trials."""
        completed = {}
        for fit_id in files.list_names(self.spark, self.folder):
            if files.exists(
                self.spark, path := files.join(self.folder, fit_id, COMMIT_MARKER_FILE)
            ):
                marker = json.loads(files.read_text(self.spark, path))
                completed |= {
                    Trial(**trial): Entry(fit_id, marker["seconds"])
                    for trial in marker["trials"]
                }
        return completed

    def table(self) -> DataFrame:
        """Return ``trials`` as a DataFrame with one row per trial."""
        rows = [(*trial, *entry) for trial, entry in self.trials().items()]
        return create_local_df(
            self.spark, rows, f"{_TRIAL_SCHEMA}, fit_id string, seconds double"
        )

    def record(
        self,
        numbered_trials: Sequence[tuple[Trial, int]],
        scores_df: DataFrame,
        start_time: float,
    ) -> None:
        """Commit one fit's scores. ``numbered_trials`` pairs each trial with its ``candidate_no`` in ``scores_df``."""
        path = files.join(self.folder, uuid.uuid4().hex)
        scores_df.join(
            self._numbers(numbered_trials), ["candidate_no", "held_out"]
        ).drop("candidate_no").write.parquet(path)
        marker = {
            "trials": [trial._asdict() for trial, _ in numbered_trials],
            "seconds": time.monotonic() - start_time,
        }
        temp_path = files.join(path, f"{COMMIT_MARKER_FILE}.draft")
        files.write_text(self.spark, temp_path, json.dumps(marker))
        files.rename(self.spark, temp_path, files.join(path, COMMIT_MARKER_FILE))

    def scores(self, numbered_trials: Sequence[tuple[Trial, int]]) -> DataFrame:
        """Read the scores of completed trials in one scan, tagging each with its paired ``candidate_no``."""
        completed = self.trials()
        paths = sorted(
            {
                files.join(self.folder, completed[trial].fit_id)
                for trial, _ in numbered_trials
            }
        )
        scores_df = self.spark.read.parquet(*paths).join(
            self._numbers(numbered_trials), list(Trial._fields)
        )
        return scores_df.drop("learner", "with_training_rows")

    def model_folder(self, description: str) -> str:
        """Return the directory for a model fitted on all folds."""
        return files.join(
            self.folder, "models", hashlib.sha256(description.encode()).hexdigest()
        )

    def _numbers(self, numbered_trials: Sequence[tuple[Trial, int]]) -> DataFrame:
        rows = [(*trial, candidate_no) for trial, candidate_no in numbered_trials]
        return broadcast(
            create_local_df(self.spark, rows, f"{_TRIAL_SCHEMA}, candidate_no int")
        )
