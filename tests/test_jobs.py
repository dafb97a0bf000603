"""End-to-end tests that run the jobs from the command line against files."""

import json
import math
import re
from itertools import pairwise
from pathlib import Path
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from hopweave import cli
from hopweave.jobs import components, learning, storage
from hopweave.operators import traversal
from hopweave.queries.catalog import QUERIES
from hopweave.queries.dataset import Dataset
from hopweave.schema import SchemaError
from hopweave.sources.edge_list import EdgeList
from hopweave.sources.tables import read_table
from tests import datasets
from tests.helpers import make_graph, collect_sorted

TIMING_FIELDS = {
    "count-components": ["elapsed_ms"],
    "count-triangles": ["elapsed_ms"],
    "count-triangles-by-lists": ["load_ms", "count_ms"],
    "hop-distances": ["elapsed_ms"],
    "search-forest": ["load_ms", "search_ms"],
}


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str, *args) -> dict:
        """Run a CLI command, check its required timing fields and return the rest of the report."""
        cli.main([command, *map(str, args)])
        report = json.loads(capsys.readouterr().out)
        for duration in [report.pop(name) for name in TIMING_FIELDS.get(command, ())]:
            assert re.fullmatch(r"\d+\.\d\d", duration) and float(duration) > 0
        return report

    return run_command


@pytest.fixture(scope="module")
def people(tmp_path_factory) -> tuple:
    """Write a graph of fictional people and return the CLI options that load it.

    The graph has two triangles that share an edge, a connected pair and an isolated vertex.
    """
    edges = [(1, 2), (2, 3), (3, 1), (2, 4), (4, 3), (6, 5)]
    tables = {
        "people": [(n, f"Ona{n}", "Test", 20 + n) for n in range(1, 8)],
        "people_edges": [(*edge, 7) for edge in edges],
    }
    data_dir = datasets.write_dataset(tmp_path_factory.mktemp("people"), tables)
    return (
        "--vertices",
        f"{data_dir}/people.parquet",
        "--edges",
        f"{data_dir}/people_edges.parquet",
    )


@pytest.fixture
def edge_list(tmp_path) -> Path:
    input_dir = tmp_path / "crawl"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text(
        "# a triangle with repeats\n10\t20\n20\t10\n20\t30\n"
    )
    (input_dir / "b.txt").write_text("30 10\n30 10\n\n30 30\n4 5\n")
    return input_dir


@pytest.mark.parametrize(
    "command, report",
    [
        ("count-components", {"vertices": 5, "components": 2}),
        ("count-triangles", {"triangles": 1}),
        ("count-triangles-by-lists", {"triangles": 2}),
    ],
)
def test_counting_jobs(run, edge_list, command, report):
    assert run(command, "--path", edge_list, "--canonical") == report


def test_job_accepts_and_validates_edge_partition_strategy(run, edge_list):
    options = (
        "count-triangles",
        "--path",
        edge_list,
        "--edge-parts",
        3,
        "--edge-strategy",
    )
    assert run(*options, "random") == {"triangles": 1}
    with pytest.raises(ValueError, match="strategy must be one of"):
        run(*options, "diagonal")


def test_compare_strategies_reports_partition_metrics(run, people):
    report = run("compare-strategies", *people[2:], "--parts", 1)
    metrics = {
        "parts": 1,
        "most_edges": 6,
        "vertices": 6,
        "copies": 6,
        "most_copies": 1,
    }
    assert len(report["cuts"]) == 4 and report["cuts"][0] == {
        "strategy": "grid",
        **metrics,
    }


def test_layer_graph_fails_on_malformed_lines_unless_dropped(
    spark, run, edge_list, tmp_path
):
    # The last line is intentionally malformed.
    (edge_list / "c.txt").write_text("5 20\nfive twenty\n")
    options = "layer-graph", "--path", edge_list, "--output", tmp_path
    with pytest.raises(Exception, match="Malformed line in c.txt: five twenty"):
        run(*options)
    assert run(*options, "--drop-malformed") == {"components": 3, "layers": 3}
    layers = sorted(read_table(spark, str(tmp_path)).collect())
    assert layers == [(4, 4, 0), (5, 5, 1), (10, 10, 2), (20, 10, 2), (30, 10, 2)]


def test_cut_graph_writes_partitioned_output(spark, run, people, tmp_path):
    report = run(
        "cut-graph", *people, "--output", tmp_path, "--parts", 3, "--imbalance", 0
    )
    edges = read_table(spark, f"{tmp_path}/edges").collect()
    part_by_id = {
        row.id: row.part for row in read_table(spark, f"{tmp_path}/vertices").collect()
    }
    cut_ratio = fmean(part_by_id[edge.src] != part_by_id[edge.dst] for edge in edges)
    assert report == {
        "sizes": [3, 2, 2],
        "edges": 6,
        "cut_share": pytest.approx(cut_ratio),
    }
    assert all(edge.part == part_by_id[edge.src] and edge.attr == 7 for edge in edges)
    assert len(list(tmp_path.glob("vertices/v*/part=*"))) == 3


def test_color_vertices_reports_color_count(run, people, tmp_path):
    assert run("color-vertices", *people, "--output", tmp_path) == {"colors": 3}


def test_search_forest_writes_roots_and_distances(spark, run, edge_list, tmp_path):
    assert run("search-forest", "--path", edge_list, "--output", tmp_path) == {
        "components": 2
    }
    forest = sorted(read_table(spark, str(tmp_path)).collect())
    assert forest == [(4, 4, 0), (5, 4, 1), (10, 10, 0), (20, 10, 1), (30, 10, 1)]


def test_search_log_reads_text(spark, run, edge_list, tmp_path):
    assert run("search-log", "--path", edge_list, "--output", tmp_path) == {
        "components": 2
    }
    assert collect_sorted(read_table(spark, str(tmp_path))) == [
        (1, 4, 2, 1, 3),
        (2, 10, 3, 1, 0),
    ]


def test_list_components_reports_count_and_sorts_by_component(run, people, tmp_path):
    assert run("list-components", *people, "--output", tmp_path) == {"components": 3}
    output_table = pq.read_table(sorted(tmp_path.glob("*/*.parquet")))
    assert output_table["component"].to_pylist() == [1, 1, 1, 1, 5, 5, 7]


def test_vertex_triangles_total_counts_each_triangle_once(spark, run, people, tmp_path):
    assert run("vertex-triangles", *people, "--output", tmp_path) == {"triangles": 2}
    assert [n for _, n in collect_sorted(read_table(spark, str(tmp_path)))] == [
        1,
        2,
        2,
        1,
        0,
        0,
        0,
    ]


def test_explore_reads_text_and_partitions_by_section(
    spark, run, people, edge_list, tmp_path
):
    report = run("explore", *people, "--path", edge_list, "--output", tmp_path)
    lines = read_table(spark, str(tmp_path)).select("section", "line").collect()
    assert report == {"lines": len(lines)} and ("file_count", "5") in lines
    dir_names = {path.name for path in tmp_path.glob("v*/section=*")}
    assert (
        dir_names == {f"section={section}" for section, _ in lines}
        and len(dir_names) > 3
    )


def test_assign_roles_reports_sizes_and_centroids(spark, run, people, tmp_path):
    report = run("assign-roles", *people, "--output", tmp_path, "--count", 2)
    assignments = read_table(spark, str(tmp_path)).collect()
    assert len(report["roles"]) == 2
    for role in report["roles"]:
        members = [row for row in assignments if row.role == role["role"]]
        feature_cols = ("in_degree", "out_degree", "triangles")
        centroid = [
            fmean(math.log1p(row[name]) for row in members) for name in feature_cols
        ]
        assert role["size"] == len(members) and role["centre"] == pytest.approx(
            centroid
        )


def test_infer_ages_reports_held_out_mae(spark, awkward_dir, tmp_path):
    result = learning.infer_ages(
        spark, Dataset(spark, awkward_dir).people, str(tmp_path)
    )
    held_out_rows = result.rows.filter("held_out AND known_age IS NOT NULL").collect()
    errors = [abs(row.predicted_age - row.known_age) for row in held_out_rows]
    assert result.report == {"held_out_mae": pytest.approx(fmean(errors))}


def test_validate_files_reports_malformed_file(spark, run, edge_list, tmp_path):
    # This file is intentionally malformed.
    (edge_list / "c.txt").write_text("7 8\nseven eight\n")
    report = run("validate-files", "--path", edge_list, "--output", tmp_path)
    assert report == {"files": 3, "unloadable": 1}
    assert collect_sorted(read_table(spark, str(tmp_path)))[-1] == (
        "c.txt",
        2,
        1,
        0,
        1,
        2,
        False,
    )


def test_hop_distances_accepts_root_and_validates_schema(run, awkward_dir, tmp_path):
    people, edges = (
        f"{awkward_dir}/{name}.parquet" for name in ("people", "people_edges")
    )
    options = "--vertices", people, "--output", tmp_path, "--root", 300
    report = run("hop-distances", "--edges", edges, *options)
    assert (report["root"], report["reached"], report["depth"]) == (300, 4, 2)
    with pytest.raises(SchemaError, match="edge table"):
        run("hop-distances", "--edges", people, *options)


def test_load_is_strict_by_default_and_overwrites_on_rerun(
    spark, run, edge_list, tmp_path
):
    options = "--path", edge_list, "--output", tmp_path
    assert run("load-edge-list", *options) == {"edges": 7}
    # This file is intentionally malformed.
    (edge_list / "c.txt").write_text("7 8\nseven eight\n")
    with pytest.raises(Exception, match="Malformed line in c.txt: seven eight"):
        run("load-edge-list", *options)
    assert read_table(spark, f"{tmp_path}/edges").count() == 7
    assert run("load-edge-list", *options, "--drop-malformed") == {
        "edges": 8,
        "malformed": 1,
    }
    assert read_table(spark, f"{tmp_path}/edges").count() == 8
    assert collect_sorted(read_table(spark, f"{tmp_path}/quarantine")) == [
        ("c.txt", "seven eight")
    ]


def test_extract_largest_component_assigns_contiguous_ids(
    spark, run, edge_list, tmp_path
):
    run("extract-largest-component", "--path", edge_list, "--output", tmp_path)
    assert collect_sorted(read_table(spark, f"{tmp_path}/ids")) == [
        (10, 0),
        (20, 1),
        (30, 2),
    ]
    edges = EdgeList(f"{tmp_path}/edges").edges(spark).drop("attr")
    assert collect_sorted(edges) == [(0, 1), (1, 0), (1, 2), (2, 0), (2, 2)]


@pytest.mark.parametrize("parts", [4, 20])
def test_partition_edges_writes_one_directory_per_partition(
    run, awkward_dir, tmp_path, parts
):
    edges_path = f"{awkward_dir}/people_edges.parquet"
    options = (
        "--edges",
        edges_path,
        "--output",
        tmp_path,
        "--strategy",
        "random",
        "--parts",
        parts,
    )
    assert run("partition-edges", *options) == {
        "edges": pq.read_metadata(edges_path).num_rows
    }
    assert len(list(tmp_path.glob("v*/part=*"))) == parts


def test_search_resumes_from_last_committed_checkpoint(spark, run, tmp_path):
    pairs = [(0, -1), (0, -2), *pairwise(range(7))]
    (tmp_path / "path.txt").write_text("".join(f"{a} {b}\n" for a, b in pairs))
    command = "resumable-search", "--path", tmp_path / "path.txt", "--output", tmp_path

    def list_success_markers() -> list[Path]:
        return sorted(tmp_path.glob("progress/*/_SUCCESS"))

    assert run(*command, "--stop-at", 2) == {"reached": 5, "depth": 2}
    run(*command, "--stop-at", 3)
    *committed_markers, last_marker = list_success_markers()
    last_marker.unlink()
    assert run(*command) == {"reached": 9, "depth": 6}
    final_markers = list_success_markers()
    assert final_markers[:3] == committed_markers
    levels = [
        set(pq.read_table(marker.parent)["dist"].to_pylist())
        for marker in final_markers
    ]
    assert levels == [*({level} for level in range(7)), set()]
    assert (
        run(*command) == {"reached": 9, "depth": 6}
        and list_success_markers() == final_markers
    )

    (tmp_path / "path.txt").write_text(
        "".join(f"{a} {b}\n" for a, b in [*pairs, (0, 6)])
    )
    with pytest.raises(ValueError, match="a search with other links"):
        run(*command)


def test_search_rejects_resume_with_different_root(spark, tmp_path):
    graph = make_graph(spark, [(1, 2)])
    traversal.resumable_search(
        graph, traversal.choose_root(graph, 1), str(tmp_path), stop_at=0
    )
    with pytest.raises(ValueError, match="a search with other roots"):
        traversal.resumable_search(
            graph, traversal.choose_root(graph, 2), str(tmp_path)
        )


@pytest.mark.parametrize(
    "job, table, feed",
    [
        (storage.merge_edge_changes, "people_edges", "edge_events"),
        (storage.upsert_vertices, "people", "people_updates"),
    ],
)
def test_change_feed_merge_is_idempotent(
    spark, awkward_dir, tmp_path, job, table, feed
):
    dataset = Dataset(spark, awkward_dir)
    first_run = job(spark, dataset.path(table), dataset.path(feed), str(tmp_path))
    second_run = job(spark, f"{tmp_path}/merged", dataset.path(feed), str(tmp_path))
    assert collect_sorted(second_run.rows) == collect_sorted(first_run.rows)
    assert (
        read_table(spark, f"{tmp_path}/rejected").count()
        == first_run.report["rejected"]
        > 0
    )


def test_update_labels_is_idempotent(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    components.store_labels(spark, dataset.people, str(tmp_path))
    first_run, second_run = (
        components.update_labels(spark, dataset.path("edge_events"), str(tmp_path))
        for _ in range(2)
    )
    assert collect_sorted(second_run.rows) == collect_sorted(first_run.rows)


def test_cli_runs_and_lists_builtin_queries(run, awkward_dir, tmp_path, capsys):
    options = (
        "--name",
        "validate_edge_files",
        "--data",
        awkward_dir,
        "--output",
        tmp_path,
    )
    assert run("query", *options) == {"rows": 5}
    cli.main(["list-queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
