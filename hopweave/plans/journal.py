"""Layered state persisted across Spark applications, so a rerun resumes where it stopped."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hopweave.functions.columns import quoted
from hopweave.plans.layers import STEP, LayeredState, StepProgress
from hopweave.sources.versioned import VersionedTable, record_or_verify_fingerprints


class JournaledState(LayeredState):
    """State that starts from ``rows`` or resumes from the last complete step in ``journal_dir``.

    Each step also writes only its changed rows to that directory as a new version. A directory
    that was initialized with different ``rows`` or ``inputs`` is rejected.
    """

    def __init__(
        self, rows: DataFrame, journal_dir: str, inputs: Mapping[str, DataFrame]
    ):
        all_inputs = {"starting state": rows, **inputs}
        record_or_verify_fingerprints(
            journal_dir,
            "a program",
            {name: _checksum(df) for name, df in all_inputs.items()},
        )
        self._journal = VersionedTable(rows.sparkSession, journal_dir, key=["id"])
        if step := self._journal.version:
            super().__init__(self._journal.read().select("state.*", STEP), step=step)
        else:
            super().__init__(rows)
            self._save()

    def apply(self, changed: DataFrame) -> StepProgress:
        progress = super().apply(changed)
        self._save()
        return progress

    def _save(self) -> None:
        entries = self.latest.selectExpr(
            "id", "struct(*) AS state", f"{self.step} AS {STEP}"
        )
        self._journal.add(entries, version=self.step)


def _checksum(df: DataFrame) -> DataFrame:
    """Return a single-row checksum of all rows, including duplicates.

    Map columns are serialized to JSON because Spark cannot hash them directly.
    """
    column_exprs = (
        f"to_json({quoted(name)})" if "map<" in dtype else quoted(name)
        for name, dtype in df.dtypes
    )
    # The hash skips nulls, so null flags are needed to detect a value moving to the next column.
    hash_args = ", ".join(f"{expr}, isnull({expr})" for expr in column_exprs)
    return df.selectExpr(f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(28))) AS checksum")
