"""The job result type and helpers for timing and reporting metrics."""

import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from hopweave.functions.durations import format_millis
from hopweave.plans.checkpoints import observe
from hopweave.sources.versioned import publish


@dataclass(frozen=True)
class JobResult:
    """A job's materialized output ``rows`` and its reported metrics."""

    rows: DataFrame
    report: dict[str, Any] = field(default_factory=dict)

    def reporting(self, **metrics: Any) -> "JobResult":
        """Return a copy with ``metrics`` merged into the report."""
        return JobResult(self.rows, self.report | metrics)


class Stopwatch:
    """Times consecutive phases of a job."""

    def __init__(self) -> None:
        self._since = time.perf_counter_ns()

    def lap(self) -> str:
        """Return the milliseconds since the previous lap or the start, with two decimals."""
        lap_start, self._since = self._since, time.perf_counter_ns()
        return format_millis(self._since - lap_start)


def publish_result(
    rows: DataFrame,
    output_dir: str,
    partition_by: Sequence[str] = (),
    /,
    **metrics: str,
) -> JobResult:
    """Publish ``rows`` and report ``metrics``, which are SQL aggregates observed during the write."""
    observed, observation = observe(rows, **metrics)
    return JobResult(publish(observed, output_dir, partition_by), observation.get)
