"""Generate a small dataset dominated by edge cases. All values, valid or malformed, are synthetic test data."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trailsift.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}

# Numbers that sort lexicographically, case and whitespace variants, NFC and NFD forms of an accent, two characters
# whose sort order is reversed in UTF-16, the literal string "null", and a very long value.
EDGE_CASE_STRINGS = [
    "9",
    "10",
    "a",
    "A",
    " a",
    "a b",
    "é",
    "é",
    "～",
    "\U0001f600",
    "null",
    "x" * 1300,
]
MISSING_VALUES = [None, ""]

LINK_DAYS = [date(2025, 3, day) for day in (7, 9, 10, 11)]
ACCESS_FILES = [
    "baseline.df",
    "archive/old one",
    *(f"baseline/2025-03-0{day}" for day in (1, 2, 3)),
    *(f"testing/2025-03-0{day}" for day in (5, 6, 7)),
    "testing/50%+more",
]


def write_table(data_dir: Path, name: str, rows) -> None:
    """Write ``rows`` to ``data_dir`` as the Parquet table ``name``."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet")


def _with_copies(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_sequences(
    rng: random.Random, days: range, extra_tokens: list[str]
) -> list[tuple]:
    keys = [
        "",
        "-",
        "solo",
        "o1-a-b",
        *(
            f"{owner}-{n}"
            for owner in [*EDGE_CASE_STRINGS, *extra_tokens]
            for n in "12"
        ),
    ]
    tokens = [
        *EDGE_CASE_STRINGS[:-1],
        *MISSING_VALUES,
        "b",
        "b c",
        "c",
        *["home"] * 8,
        *extra_tokens,
    ]
    arrays = [
        None,
        [],
        ["lonely"],
        [None],
        [None, None],
        ["a b", "c"],
        ["a", "b c"],
        ["a", "a", "a"],
    ]
    arrays += [rng.choices(tokens, k=rng.randint(2, 9)) for _ in range(40)]
    return _with_copies(
        rng,
        [
            (rng.choice(keys), array, date(2025, 3, rng.choice(days)))
            for array in arrays
        ],
    )


def _generate_page_events(rng: random.Random) -> list[tuple]:
    sessions = [("robot", datetime(2025, 3, 7, 22), 120), ("", datetime(2025, 3, 8), 4)]
    sessions += [
        ("clock-change", datetime(2025, 3, 9, 1, 59), 9),
        ("once", datetime(2025, 3, 9), 1),
    ]
    sessions += [
        (f"{rng.choice(EDGE_CASE_STRINGS)}-{n}", datetime(2025, 3, 6 + n % 4, 23), 7)
        for n in range(50)
    ]
    pages = [
        *EDGE_CASE_STRINGS[:2],
        *EDGE_CASE_STRINGS[8:10],
        *MISSING_VALUES,
        "home",
        "home",
        "home",
    ]
    rows = []
    for key, event_time, n_events in sessions:
        for _ in range(n_events):
            rows.append((key, rng.choice(pages), event_time))
            event_time += timedelta(
                seconds=rng.choice([0, 0, 0.000001, 0.25, 7, 1800, 4000])
            )
    rows += [(None, "home", datetime(2025, 3, 7)), ("robot", "home", None)]
    rows += [("all-new", page, datetime(2025, 3, 9)) for page in ("new", "newer")]
    rows += [("instant", page, datetime(2025, 3, 1)) for page in ("same", "same")]
    rows += [("slow", "same", datetime(2025, 3, 9, hour)) for hour in (4, 5)]
    rng.shuffle(rows)
    arrivals = (
        datetime(2025, 3, 6) + timedelta(hours=rng.randrange(120)) for _ in rows
    )
    return _with_copies(
        rng,
        [
            (n - 5, *row, arrival, None)
            for n, (row, arrival) in enumerate(zip(rows, arrivals))
        ],
    )


def _generate_link_observations(rng: random.Random) -> list[tuple]:
    """Generate ``(entity, link, day)`` rows.

    Covers a high-degree link, a chain, entities with identical links, unrelated entities and last-day bursts.
    """
    hub_entities = [*EDGE_CASE_STRINGS, *(f"m{n}" for n in range(8))]
    unrelated = [f"s{n}" for n in range(30)]
    baseline = [(entity, "default") for entity in hub_entities] + [
        (f"k{n}", "kiosk") for n in range(12)
    ]
    baseline += [
        (f"c{(n + step) * 7 % 31}", f"chain{n}") for n in range(30) for step in (0, 1)
    ]
    baseline += [
        (entity, link) for entity in ("t1", "t2", "t3") for link in ("tl1", "tl2")
    ]
    baseline += [
        (
            rng.choice([*hub_entities, *MISSING_VALUES]),
            rng.choice([*EDGE_CASE_STRINGS, *MISSING_VALUES]),
        )
        for _ in range(30)
    ]
    baseline += [(entity, f"own-{entity}") for entity in unrelated[:10]]
    links = ["default", "chain3", "fresh", "tl1", *EDGE_CASE_STRINGS, *MISSING_VALUES]
    detection = [
        (rng.choice([*hub_entities, *unrelated, *MISSING_VALUES]), rng.choice(links))
        for _ in range(90)
    ]
    detection += [(entity, "family-only") for entity in ("t1", "t2", "t3")]
    rows = [(*pair, rng.choice(LINK_DAYS[:2])) for pair in baseline]
    return _with_copies(
        rng, rows + [(*pair, rng.choice(LINK_DAYS[2:])) for pair in detection]
    )


def _generate_link_log(rng: random.Random) -> list[tuple]:
    timestamps = [
        None,
        *(datetime(2025, 3, 9, 1) + timedelta(minutes=30 * n) for n in range(5)),
    ]
    return [
        (link, rng.choice(timestamps), "view", entity, day)
        for entity, link, day in _generate_link_observations(rng)
    ]


def _generate_link_lines(rng: random.Random) -> list[tuple]:
    lines = [
        (
            day,
            rng.choice(["{},t,view,{}", '"{}","t","view","{}","x, ""y"""']).format(
                link or "", entity or ""
            ),
        )
        for entity, link, day in _generate_link_observations(rng)
    ]
    malformed = [
        "",
        ",",
        ",,,",
        '"',
        "a,b,c",
        'l,"x,y",v,e',
        '"l""1",t,v,"e',
        'l,t,v,e"',
        '"l""1",t,v,""""',
    ]
    malformed += [
        '"a,b",c,d',
        "linkId,loggedAt,action,entityId",
        'l,t,v, "e"',
        "l\\,t,v,e,,,,",
        '"l",t,v,"e" ',
    ]
    lines += [(rng.choice(LINK_DAYS), line) for line in malformed * 2]
    layouts = ["v1", "v1", "v2", "partial", "unlisted"]
    return [(n, day, rng.choice(layouts), line) for n, (day, line) in enumerate(lines)]


def _generate_entity_map_lines(rng: random.Random) -> list[tuple]:
    names = [*EDGE_CASE_STRINGS, *(f"s{n}" for n in range(12)), "closed", "t1", "c3"]
    lines = [f"({rng.choice(names)},{rng.choice(names)})" for _ in range(24)]
    lines += [
        "",
        "(",
        "()",
        "(,)",
        "(s1,)",
        "(,s1)",
        "(s2",
        "[s3,s4]",
        "(s5,s6,manual)",
        "(s7,s7)",
    ]
    lines += ["\U0001f600s20,s21\U0001f600", "(alone,alone)"]
    return list(zip(rng.sample(range(-50, 50), len(lines)), lines))


def _generate_access_log(rng: random.Random) -> list[tuple]:
    org_groups = [[f"f{group}-{member}" for member in range(4)] for group in range(5)]
    orgs = [*EDGE_CASE_STRINGS, *MISSING_VALUES, "unknown", "a;b"]
    rows = [
        ("unknown", "unknown", "unknown", "baseline.df"),
        ("late", "ip0", "br0", ACCESS_FILES[-1]),
    ]
    rows += [
        ("no-links", None, "", "baseline.df"),
        ("no-links", "ip0", "br0", ACCESS_FILES[-1]),
    ]
    rows += [(org, f"home-{org}", "couple", "baseline.df") for org in ("p", "q")]
    for _ in range(160):
        group = rng.randrange(len(org_groups))
        browser = rng.choice([f"br{group}", f"br{group}-{rng.randrange(12)}"])
        rows.append(
            (
                rng.choice(org_groups[group]),
                f"ip{group}",
                browser,
                rng.choice(ACCESS_FILES),
            )
        )
    for _ in range(90):
        org = rng.choice([*orgs, *(group[0] for group in org_groups)])
        ip = rng.choice(
            [
                "proxy",
                "proxy",
                "unknown",
                *EDGE_CASE_STRINGS,
                *MISSING_VALUES,
                f"mobile{rng.random()}",
            ]
        )
        rows.append(
            (
                org,
                ip,
                rng.choice(["unknown", *EDGE_CASE_STRINGS, *MISSING_VALUES]),
                rng.choice(ACCESS_FILES),
            )
        )
    placeholders = ["u", *MISSING_VALUES]
    return _with_copies(
        rng,
        [
            (org, rng.choice(placeholders), ip, browser, rng.choice(placeholders), file)
            for org, ip, browser, file in rows
        ],
    )


def _generate_access_lines(rng: random.Random) -> list[tuple]:
    lines = [
        (file, "`".join(field or "" for field in fields))
        for *fields, file in _generate_access_log(rng)
    ]
    malformed = ["", "`", "a`b`c`d", "````", '"o`1"`u`i`b`c`extra`', "o,u,i,b,c"]
    lines += [(rng.choice(ACCESS_FILES), line) for line in malformed * 2]
    return [(n, file, line) for n, (file, line) in enumerate(lines)]


def _generate_session_vectors(rng: random.Random) -> list[tuple]:
    def sample_vector(cluster: int) -> list[float]:
        return [
            rng.uniform(0.3, 0.8) if dim % 9 == cluster else 0.0 for dim in range(64)
        ]

    invalid_values = [None, math.nan, math.inf, -math.inf, 7.0, -0.5]
    edge_cases = [
        None,
        [],
        [0.5] * 63,
        [None] * 65,
        [None] * 64,
        [0.0] * 64,
        *([*sample_vector(0)[1:], value] for value in invalid_values),
    ]
    rows = [(split, vector) for split in ("train", "test") for vector in edge_cases]
    rows += [
        (
            rng.choice(["train", "train", "train", "test", "Test", ""]),
            sample_vector(n % 3),
        )
        for n in range(150)
    ]
    return [(n * 3 - 40, *row) for n, row in enumerate(_with_copies(rng, rows))]


def _generate_network_layers() -> list[tuple]:
    names = ["encoder_1", "encoder_2", "decoder_1", "decoder_2"]
    return [
        (
            name,
            [
                math.sin(layer + 3 * i + 7 * j) / 2
                for i in range(n_in)
                for j in range(n_out)
            ],
            [math.cos(layer + j) / 10 - layer for j in range(n_out)],
        )
        for layer, (name, (n_in, n_out)) in enumerate(
            zip(names, pairwise([64, 256, 128, 256, 64]))
        )
    ][::-1]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write every input table to ``data_dir``, populated with edge-case data."""
    rng = random.Random(seed)
    tables = {
        "training_seqs": _generate_sequences(rng, range(1, 4), []),
        "testing_seqs": _generate_sequences(rng, range(8, 11), ["novel", "lonely"]),
        "page_events": _generate_page_events(rng),
        "link_log": _generate_link_log(rng),
        "link_lines": _generate_link_lines(rng),
        "link_headers": [
            ("v1", "linkId,loggedAt,action,entityId,linkId"),
            ("v2", "linkId,,channel,entityId,action"),
            ("partial", 'linkId, action,"entityId"'),
            ("unused", ""),
        ],
        "entity_map_lines": _generate_entity_map_lines(rng),
        "access_log": _generate_access_log(rng),
        "access_lines": _generate_access_lines(rng),
        "session_vectors": _generate_session_vectors(rng),
        "autoencoder_weights": _generate_network_layers(),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows)


def write_empty_tables(data_dir: Path) -> None:
    """Write every input table to ``data_dir``, leaving all but the autoencoder weights empty."""
    for name in SCHEMAS:
        write_table(
            data_dir,
            name,
            _generate_network_layers() if name == "autoencoder_weights" else [],
        )
