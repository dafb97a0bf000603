"""Change feeds with last-write-wins handling of late, duplicate and out-of-order records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.plans.skew import lookup_repeats, materialize_for_broadcast


@dataclass(frozen=True)
class ChangeFeedSpec:
    """The key columns, ordering columns and operation values of a change feed.

    Records with the same ``key`` are ordered by ``time`` and then by ``sequence``. ``put`` and
    ``drop`` are the values of the ``op`` column that mark an upsert and a delete, respectively.
    """

    key: tuple[str, ...]
    time: str
    sequence: str
    put: str
    drop: str

    @property
    def is_valid(self) -> str:
        """A SQL predicate that is true for valid records and false, never null, otherwise."""
        not_null = " AND ".join(
            f"{name} IS NOT NULL" for name in (*self.key, self.time, "op")
        )
        return f"({not_null} AND op IN ('{self.put}', '{self.drop}'))"

    def latest(self, records: DataFrame) -> DataFrame:
        """Return the latest valid record for each key."""
        order_columns = [self.time, self.sequence]
        value_columns = [
            name for name in records.columns if name not in (*self.key, *order_columns)
        ]
        return (
            records.filter(self.is_valid)
            .groupBy(*self.key)
            .agg(F.max(F.struct(*order_columns, *value_columns)).alias("record"))
            .selectExpr(*self.key, "record.*")
        )

    def apply(self, target: DataFrame, records: DataFrame) -> DataFrame:
        """Merge ``records`` into ``target``, leaving at most one row per changed key."""
        required_columns = dict.fromkeys(
            [*target.columns, self.time, self.sequence, "op"]
        )
        latest = materialize_for_broadcast(
            self.latest(records.select(*required_columns))
        )
        unchanged = lookup_repeats(
            target, latest.select(*self.key), self.key, "left_anti"
        )
        upserts = latest.filter(f"op = '{self.put}'")
        return unchanged.select(*target.columns).union(upserts.select(*target.columns))


EDGE_FEED = ChangeFeedSpec(
    ("src", "dst"), time="event_time", sequence="event_id", put="add", drop="remove"
)
VERTEX_FEED = ChangeFeedSpec(
    ("id",), time="changed_at", sequence="update_id", put="upsert", drop="delete"
)


def added_edges(events: DataFrame) -> DataFrame:
    """Return the events that add an edge, regardless of event time, for append-only graphs."""
    return events.filter("op = 'add' AND src IS NOT NULL AND dst IS NOT NULL")
