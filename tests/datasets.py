"""Small test datasets that cover edge cases. All names and text in them are synthetic."""

import random
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hopweave.queries.dataset import TABLES

SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1
START = datetime(2024, 3, 23)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EDGE_VALUES = [*range(1, 11), None, 0, -1, 2**31 - 1, -(2**31)]
_NAMES = [
    "Ona",
    "ona",
    " Ona ",
    "Ona\t",
    "ÉLAN",
    "élan",
    "",
    " ",
    None,
    'a,"b"',
    "100%s",
    "ヴミ",
]
_AGES = [*range(18, 80, 4), None, 0, -1, 1, 30, 31, 120, 121, 2**31 - 1, -(2**31)]

VALID_UNUSUAL_LINES = {
    "+7\t007": (7, 7),
    "1  2   ": (1, 2),
    "2\t3\r": (2, 3),
    "3\v\f1 weight=heavy #note": (3, 1),
    "-0 " + "0" * 40 + "5": (0, 5),
    f"{SMALLEST_ID} {LARGEST_ID}": (SMALLEST_ID, LARGEST_ID),
    "900 900": (900, 900),
}
SKIPPED_LINES = ["", " \t\r", "#", "#1 2"]
# Deliberately corrupted lines.
MALFORMED_LINES = [
    *(
        "17",
        "17\t",
        "1,2",
        "1 two",
        "1.0 2",
        "1e3 2",
        "1 2x",
        "+ 2",
        "--1 2",
        "from to",
    ),
    *(" 1 2", "  # indented", "1 2", "1 2 ", "\u0085", "١ ٢", "1\x1c2"),
    *(f"{LARGEST_ID + 1} 2", f"1 {SMALLEST_ID - 1}"),
]


def write_table(path: Path, name: str, rows: list[tuple]) -> str:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_dataset(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a dataset as Parquet files; any table missing from ``tables`` is written empty."""
    for name in TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_adversarial_edges(rng: random.Random) -> list[tuple]:
    """Generate edges that cover difficult graph structures.

    Includes three hubs, a clique, a pendant path, chained cycles, a tree, self-loops, duplicate
    edges and boundary-value ids.
    """
    pairs = [(rng.randrange(40), rng.randrange(40)) for _ in range(70)]
    pairs += [
        (vertex, hub)
        for hub in (0, 1, 2)
        for vertex in rng.sample(range(50), 30 - 8 * hub)
    ]
    pairs += [(3, 0)] * 40
    pairs += [*combinations(range(36, 42), 2), *pairwise([5, *range(100, 108)])]
    pairs += [*pairwise([200, 201, 202, 200, 203, 204, 203, 205, 206, 207, 208, 205])]
    pairs += [
        *pairwise([300, 301, 302, 303, 300]),
        (400, 401),
        (402, 401),
        (402, 403),
        (402, 404),
    ]
    pairs += [
        (500, 500),
        (600, 601),
        (601, 600),
        (SMALLEST_ID, 7),
        (8, LARGEST_ID),
        (9, -5),
    ]
    return [(*pair, rng.choice(_EDGE_VALUES)) for pair in pairs]


def make_adversarial_events(rng: random.Random, edges: list[tuple]) -> list[tuple]:
    """Generate late, redelivered, simultaneous and invalid events for existing and new edges."""
    pairs = [edge[:2] for edge in rng.sample(edges, 20)] + [
        (104, 105),
        (400, 401),
        (107, 1),
    ]
    pairs += [(rng.randrange(45), rng.randrange(45)) for _ in range(20)]
    pairs += [
        (700, 701),
        (701, 702),
        (702, 700),
        (710, 710),
        (300, 600),
        (None, 1),
        (2, None),
    ]
    events = []
    for event_id in range(220):
        endpoints = rng.choice(pairs)[:: rng.choice([1, 1, -1])]
        op = rng.choice(["add"] * 8 + ["remove"] * 4 + ["ADD", None])
        ts = START + timedelta(
            hours=12 * rng.randrange(6), microseconds=rng.randrange(2)
        )
        logged_at = ts + timedelta(
            microseconds=rng.choice([-15, 4, 1_005, 3.6e9, 3.6e9 + 1, 4e11])
        )
        event_time = None if event_id % 31 == 0 else ts
        events.append(
            (event_id, *endpoints, rng.choice(_EDGE_VALUES), op, event_time, logged_at)
        )
    return events + rng.sample(events, 25)


def make_adversarial_lines(rng: random.Random) -> list[tuple]:
    """Generate overlapping crawls that cover every line type, plus one crawl with no edges."""
    edges = [f"{src}\t{dst}" for src, dst, _ in make_adversarial_edges(rng)]
    files = {
        ("first.txt", date(2024, 3, 4)): [*SKIPPED_LINES, *rng.sample(edges, 150)],
        ("First.txt", date(2024, 3, 4)): [*VALID_UNUSUAL_LINES, *MALFORMED_LINES],
        ("notes.txt", date(2024, 3, 11)): ["# nothing found", "sorry"],
        ("third.txt", date(2024, 3, 18)): rng.sample(edges, 100),
        ("fourth.txt", date(2024, 3, 25)): edges,
    }
    return [
        (file_name, line_number, crawl_date, line)
        for (file_name, crawl_date), lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def make_linkless_tables() -> dict[str, list[tuple]]:
    """Return tables whose graphs have vertices but no edges other than self-loops."""
    return {
        "people": [(5, None, None, None), (9, "Ona", "Ona", 40)],
        "people_edges": [(3, 3, None)],
        "people_updates": [(1, None, None, None, None, None, None)],
        "edge_events": [(1, 6, 6, 9, "add", START, START), (2, *[None] * 5, START)],
        "pair_requests": [
            (1, 3, 3, START + timedelta(days=3), None),
            (2, None, 5, START, 1),
        ],
        "search_roots": [(None,), (3,)],
        "mesh_vertices": [(1, None)],
        "mesh_edges": [(2, 2, None)],
        "edge_lines": [("only.txt", 1, START.date(), "4 4")],
    }


def make_adversarial_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    edges = make_adversarial_edges(rng)
    vertex_ids = [*range(1, 38), *range(100, 104), 300, 301, 500, 800, 801, LARGEST_ID]
    lookup_ids = [
        *range(50),
        0,
        0,
        1,
        100,
        103,
        107,
        300,
        302,
        500,
        800,
        999,
        None,
        SMALLEST_ID,
    ]
    values = [
        1.5,
        20.0,
        57.25,
        99.0,
        0.0,
        -3.0,
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
    ]

    def random_person() -> tuple:
        return rng.choice(_NAMES), rng.choice(_NAMES), rng.choice(_AGES)

    def random_timestamp() -> datetime:
        return START + timedelta(days=rng.randrange(4))

    updates = [
        (
            update_id,
            rng.choice([*range(12), 900, None]),
            *random_person(),
            rng.choice(["upsert", "upsert", "delete", "Upsert", None]),
            rng.choice([random_timestamp(), random_timestamp(), None]),
        )
        for update_id in range(50)
    ]
    requests = [(rng.choice(lookup_ids), rng.choice(lookup_ids)) for _ in range(150)]
    requests += [
        (4, 4),
        (800, 800),
        (999, 999),
        (None, None),
        (0, 1),
        (1, 0),
        (100, 103),
    ]
    return {
        "people": [(vertex, *random_person()) for vertex in vertex_ids],
        "people_edges": edges,
        "people_updates": updates + updates[:5],
        "edge_events": make_adversarial_events(rng, edges),
        "pair_requests": [
            (request_id, *pair, random_timestamp(), rng.choice([0, 1, 1, None, 2]))
            for request_id, pair in enumerate(requests)
        ],
        "search_roots": [
            (root,) for root in (0, 12, 12, 106, 302, 500, 800, 999, None)
        ],
        "mesh_vertices": [
            (vertex, rng.choice(values)) for vertex in vertex_ids + vertex_ids[:15]
        ],
        "mesh_edges": make_adversarial_edges(rng),
        "edge_lines": make_adversarial_lines(rng),
    }
