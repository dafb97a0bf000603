"""Test streaming jobs across micro-batches, including a restart after a partially written batch."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from hopweave import Graph
from hopweave.jobs.streams import ingest_files, track_answers
from hopweave.queries.dataset import TABLES, Dataset
from hopweave.sources.tables import stream_table
from hopweave.sources.versioned import VersionedTable
from hopweave.streaming import edge_feed, edge_files, growth
from hopweave.streaming.base import StreamJob
from tests import datasets
from tests.expectations import Expectations
from tests.helpers import collect_sorted, scanned_rows

# Query that defines the expected result -> (source table, job factory taking a graph and a path).
JOBS = {
    "stream_edge_file_ingest": (
        "edge_lines",
        lambda g, path: edge_files.EdgeIngest(g.spark, path),
    ),
    "stream_components": (
        "edge_lines",
        lambda g, path: edge_files.LiveComponents(g.spark, path),
    ),
    "stream_degrees": (
        "edge_events",
        lambda g, path: edge_feed.LiveDegrees(g.spark, path),
    ),
    "stream_hourly_activity": (
        "edge_events",
        lambda g, path: edge_feed.HourlyActivity(g.spark, path),
    ),
    "stream_strong_triplets": (
        "edge_events",
        lambda g, path: edge_feed.StrongTriplets(g.spark, path, g.listed),
    ),
    "stream_reciprocated_edges": (
        "edge_events",
        lambda g, path: edge_feed.ReciprocatedEdges(g.spark, path),
    ),
    "stream_triangles": ("edge_events", growth.LiveTriangles),
    "stream_hop_distances": ("edge_events", growth.LiveDistances),
}


def crash_after_first_write(job: StreamJob) -> StreamJob:
    for table in (
        member for member in vars(job).values() if isinstance(member, VersionedTable)
    ):

        def add_and_crash(df, version, original_add=table.add):
            original_add(df, version)
            raise RuntimeError("simulated crash")

        table.add = add_and_crash
    return job


def deliver_in_three(spark, name: str, folder: Path) -> list[tuple[str, pa.Table]]:
    """Run a job on three batches and return (cumulative dataset path, job result) for each."""
    source_table, create_job = JOBS[name]
    tables = datasets.make_adversarial_tables(seed=2)
    rows = random.Random(0).sample(tables[source_table], len(tables[source_table]))
    graph = Dataset(
        spark, datasets.write_dataset(folder / "start", tables)
    ).people_graph()
    input_dir = folder / "arrivals"
    state_dir = str(folder / "state")
    delivered_rows = []
    results = []
    for batch_index in range(3):
        delivered_rows += rows[batch_index::3]
        datasets.write_table(
            input_dir / f"{batch_index}.parquet", source_table, rows[batch_index::3]
        )
        stream = stream_table(spark, str(input_dir), TABLES[source_table])
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                crash_after_first_write(create_job(graph, state_dir)).catch_up(stream)
        data_dir = datasets.write_dataset(
            folder / str(batch_index), tables | {source_table: delivered_rows}
        )
        results.append(
            (data_dir, create_job(graph, state_dir).catch_up(stream).toArrow())
        )
    return results


def test_jobs_are_correct_after_each_batch_and_recover_from_crash(
    spark, tmp_path, subtests
):
    with ThreadPoolExecutor(len(JOBS)) as pool:
        futures = {
            name: pool.submit(deliver_in_three, spark, name, tmp_path / name)
            for name in JOBS
        }
    for name, future in futures.items():
        with subtests.test(name):
            for data_dir, result in future.result():
                Expectations(data_dir).check(name, result)


def test_ingest_parses_dates_from_filenames_and_quarantines_malformed_lines(
    spark, tmp_path
):
    input_dir = tmp_path / "arrivals"
    state_dir = str(tmp_path / "state")
    input_dir.mkdir()
    # The last line is intentionally malformed.
    (input_dir / "peers-20240311-00000.txt").write_text("# crawl\n1\t2\n1;2\n")
    assert ingest_files(spark, str(input_dir), state_dir).report == {"rows_read": 3}
    (input_dir / "late-2024-03-04.txt").write_text("+1 02\n")
    edges = ingest_files(spark, str(input_dir), state_dir).rows
    assert collect_sorted(edges) == [(1, 2, 2, date(2024, 3, 4), date(2024, 3, 11))]
    quarantine_df = edge_files.EdgeIngest(spark, state_dir).quarantine.read()
    assert collect_sorted(quarantine_df) == [("peers-20240311-00000.txt", "1;2")]


@pytest.mark.parametrize(
    "name, columns",
    [
        (
            "stream_edge_file_ingest",
            ["curdate() crawl_date", "if(false, (0, 0), NULL) rejected"],
        ),
        ("stream_degrees", ["localtimestamp() event_time", "1L event_id", "'add' op"]),
        ("stream_components", []),
        ("stream_triangles", []),
        ("stream_hop_distances", []),
    ],
)
def test_batch_scans_about_one_page_per_key(
    spark, tmp_path, monkeypatch, name, columns
):
    graph = Graph.from_edges(
        spark.range(0, 100_000, 2).selectExpr("id AS src", "id + 1 AS dst")
    )
    job = JOBS[name][1](graph, str(tmp_path))
    if not isinstance(job, growth.GrowingGraphJob):
        job.absorb(graph.edges.selectExpr("*", *columns), 1)
    scan_sizes = [0]
    original_load = VersionedTable._load

    def load_and_measure(*args):
        scan_sizes.append(scanned_rows(original_load(*args)))
        return original_load(*args)

    monkeypatch.setattr(VersionedTable, "_load", load_and_measure)
    batch_df = spark.range(1, 40, 4).selectExpr("id AS src", "id + 1 AS dst", *columns)
    job.absorb(batch_df, 2)
    # Each of the ten edges connects two pairs of vertices, so it affects only those four vertices.
    assert max(scan_sizes) <= 10 * 4 * 128 and any(scan_sizes) == (
        name != "stream_edge_file_ingest"
    )


def test_key_lookup_scan_grows_sublinearly_with_table_size(spark, tmp_path):
    scan_sizes = []
    keys_df = spark.range(0, 100_000, 100)
    for size in (100_000, 1_000_000):
        table = VersionedTable(
            spark, f"{tmp_path}/{size}", "id bigint", ["id"], bucket_by=["id"]
        )
        table.add(spark.range(size))
        matched_df = table.matching(keys_df)
        scan_sizes.append(scanned_rows(matched_df))
        assert collect_sorted(matched_df) == collect_sorted(keys_df)
    assert scan_sizes[1] < 2 * scan_sizes[0]


def test_rows_are_counted_once_when_batches_exceed_progress_retention(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    events = datasets.make_adversarial_tables()["edge_events"]
    input_dir = tmp_path / "arrivals"
    for batch_index in range(3):
        datasets.write_table(
            input_dir / f"{batch_index}.parquet", "edge_events", events[batch_index::3]
        )
    job = edge_feed.ReciprocatedEdges(session, str(tmp_path / "state"))
    job.catch_up(
        stream_table(session, str(input_dir), TABLES["edge_events"], files_per_batch=1)
    )
    assert job.count_rows_read() == len(events)
    datasets.write_table(input_dir / "late.parquet", "edge_events", events[:5])
    assert track_answers(session, str(input_dir), job.folder).report == {"rows_read": 5}
