"""Collect aggregate metrics during a write with Spark's Observation API, avoiding a separate scan."""

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation

PATIENCE_SECONDS = 10
POLL_SECONDS = 0.005


class WriteMetrics:
    """Named aggregates over the rows of a single write. Distinct aggregates and subqueries are not supported."""

    def __init__(self, measures: Mapping[str, Column]):
        self._measures = measures
        self._observation = Observation()

    def attach(self, rows: DataFrame) -> DataFrame:
        """Attach the metrics to ``rows``. No shuffle may follow: only the final stage counts a retried task once."""
        if not self._measures:
            return rows
        return rows.observe(
            self._observation,
            *[measure.alias(name) for name, measure in self._measures.items()]
        )

    def read(self) -> dict[str, int]:
        """Return the metrics after the write, or an empty dict on timeout, as Spark may drop their event under load."""
        deadline = time.monotonic() + PATIENCE_SECONDS
        while self._measures and time.monotonic() < deadline:
            if self._observation._jo.future().isCompleted():
                return self._observation.get
            time.sleep(POLL_SECONDS)
        return {}
