"""Streaming jobs that consume a change feed of edge additions and removals.

Late events are never dropped, so these jobs set no watermark and their state grows with the feed.
Use Spark's RocksDB state store when the state outgrows executor memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.functions.durations import micros_between
from hopweave.operators.changes import EDGE_FEED, added_edges
from hopweave.plans.checkpoints import materialize
from hopweave.plans.skew import join_endpoints
from hopweave.streaming.base import StreamJob

_MICROS_PER_HOUR = 3_600_000_000
_DEGREE_AGGREGATES = "sum(in_degree) AS in_degree", "sum(out_degree) AS out_degree"


class LiveDegrees(StreamJob):
    """Maintains ``in_degree`` and ``out_degree`` over the edges whose latest event is an add."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "src bigint, dst bigint, event_time timestamp_ntz, event_id bigint, op string"
        self.pairs = self.table(
            "pairs", schema, key=["src", "dst"], bucket_by=["src", "dst"]
        )
        schema = "id bigint, in_degree bigint, out_degree bigint"
        self.degrees = self.table(
            "degrees", schema, key=["id"], totals=_DEGREE_AGGREGATES
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(EDGE_FEED.is_valid).select(
            "src", "dst", "event_time", "event_id", "op"
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        previous_state = self.pairs.matching(batch, before=version).selectExpr(
            "src",
            "dst",
            "struct(event_time, event_id) AS decided",
            "op = 'add' AS was_live",
        )
        newer_events = materialize(
            EDGE_FEED.latest(batch)
            .join(previous_state, ["src", "dst"], "left")
            .filter("decided IS NULL OR struct(event_time, event_id) > decided")
            .selectExpr(
                *batch.columns, "int(op = 'add') - nvl(int(was_live), 0) AS change"
            )
        )
        deltas = newer_events.selectExpr(
            "stack(2, dst, change, 0, src, 0, change) AS (id, in_degree, out_degree)"
        )
        self.pairs.add(newer_events.drop("change"), version)
        self.degrees.add(deltas.groupBy("id").agg(*exprs(*_DEGREE_AGGREGATES)), version)

    def result(self) -> DataFrame:
        return self.degrees.read()


class HourlyActivity(StreamJob):
    """Counts adds, removes, distinct vertices and late events per event-time ``day`` and ``hour``.

    An event is late if it was logged more than an hour after its event time.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metrics = "adds bigint, removes bigint, vertices bigint, late_events bigint"
        self.hours = self.table(
            "hours", f"day date, hour int, {metrics}", key=["day", "hour"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Unpivot each event into three rows: one for the event and one per endpoint. A single
        # deduplication then removes both redelivered events and repeated vertices within an hour.
        unpivoted = stream.filter(EDGE_FEED.is_valid).selectExpr(
            "date(event_time) AS day",
            "hour(event_time) AS hour",
            """stack(3,
                op, event_id, logged_at > event_time + INTERVAL 1 HOUR,
                'vertex', src, false,
                'vertex', dst, false
            ) AS (kind, id, late)""",
        )
        counts = exprs(
            "count_if(kind = 'add') AS adds",
            "count_if(kind = 'remove') AS removes",
            "count_if(kind = 'vertex') AS vertices",
            "count_if(late) AS late_events",
        )
        return unpivoted.dropDuplicates().groupBy("day", "hour").agg(*counts)

    def absorb(self, batch: DataFrame, version: int) -> None:
        self.hours.add(batch, version)

    def result(self) -> DataFrame:
        return self.hours.read()


class StrongTriplets(StreamJob):
    """Appends added edges with ``attr`` above ``stronger_than``, enriched with endpoint names.

    Events are deduplicated by ``event_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        people: DataFrame,
        stronger_than: int = 5,
    ):
        super().__init__(spark, folder)
        self._names = people.select("id", "name")
        self._stronger_than = stronger_than
        fields = "event_id bigint, src bigint, dst bigint, attr int"
        self.triplets = self.table(
            "triplets", f"{fields}, src_name string, dst_name string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        strong_edges = added_edges(stream).filter(F.col("attr") > self._stronger_than)
        return strong_edges.select("event_id", "src", "dst", "attr").dropDuplicates(
            ["event_id"]
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        self.triplets.add(join_endpoints(batch, self._names), version)

    def result(self) -> DataFrame:
        return self.triplets.read()


class ReciprocatedEdges(StreamJob):
    """Appends each pair of add events where the reverse edge follows within ``within_hours``."""

    def __init__(self, spark: SparkSession, folder: str, within_hours: int = 24):
        super().__init__(spark, folder)
        self._window = within_hours * _MICROS_PER_HOUR
        fields = "first_event bigint, answer_event bigint"
        self.pairs = self.table(
            "pairs", f"{fields}, src bigint, dst bigint, wait_micros bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_micros = micros_between("TIMESTAMP_NTZ '0001-01-01'", "event_time")
        add_events = (
            added_edges(stream)
            .filter("event_time IS NOT NULL AND src <> dst")
            .select("event_id", "src", "dst", event_micros.alias("micros"))
        )
        # A time bucket in the join key splits hot pairs and avoids comparing distant events.
        time_bucket = f"micros DIV {self._window}"
        forward = add_events.selectExpr(
            "src",
            "dst",
            f"{time_bucket} AS period",
            "event_id AS first_event",
            "micros AS asked",
        )
        reverse = add_events.selectExpr(
            "dst AS src",
            "src AS dst",
            f"explode(array({time_bucket}, {time_bucket} - 1)) AS period",
            "event_id AS answer_event",
            "micros AS answered",
        )
        return (
            forward.dropDuplicates(["first_event"])
            .join(
                reverse.dropDuplicates(["answer_event", "period"]),
                ["src", "dst", "period"],
            )
            .filter("(asked, first_event) < (answered, answer_event)")
            .filter(f"answered - asked <= {self._window}")
            .selectExpr(
                "first_event",
                "answer_event",
                "src",
                "dst",
                "answered - asked wait_micros",
            )
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        self.pairs.add(batch, version)

    def result(self) -> DataFrame:
        return self.pairs.read()
