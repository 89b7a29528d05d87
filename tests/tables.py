"""Small test tables. All names, counts, logs and data quality issues are synthetic."""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelkit.sources.tables import COUNTS_SCHEMA, SCHEMAS, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# National births by year offset and sex code, for a three-year edition.
CLEAN_BIRTHS = {
    (0, "2"): {"MARIE": 50, "ÉLODIE": 25, "EMMA": 15, "A'LIA": 10},
    (1, "2"): {"MARIE": 40, "EMMA": 10},
    (2, "2"): {"EMMA": 45, "CAMILLE": 30, "ÉLODIE": 25},
    (0, "1"): {"SIMON": 30},
    (1, "1"): {"LUC": 30, "SIMON": 30, "CAMILLE": 20, "ÜMIT": 20},
    (2, "1"): {"LUC": 25, "SIMON": 15, "CAMILLE": 10},
}

EDGE_CASE_NAMES = [
    *[
        "ANA",
        "ANNA",
        "ANNE",
        "ANNIE",
        "NANA",
        "HANNA",
        "A",
        "B",
        "N'ORWELIS",
        "n'orwelis",
    ],
    *["ÉVA", "ÉVA", "éva", " EVA ", "EVA", "́", "ßEN", "SSEN", "ŒDIPE", "ØRN", "ǆO"],
    *[
        "한나",
        "李",
        "李娜",
        "𠮷田",
        "😀",
        "😀😀",
        "ﬁA",
        "ИВА",
        "ЙВА",
        "",
        " ",
        "_",
        "_RARES",
        "A_B",
    ],
    *[
        '"Q"\\',
        "/ROOT",
        ".",
        "=",
        "%41",
        "*",
        "LINE\nBREAK",
        "\tTAB",
        "X" * 300,
        "X" * 301,
        None,
    ],
]
EDGE_CASE_YEARS = [
    *[
        " 1950 ",
        "+1950",
        "01950",
        "1950\n",
        "\t1950",
        "195\n",
        "1950.5",
        "1e3",
        "XXXX",
        "",
        None,
    ],
    *[
        "1899",
        "2026",
        "-5",
        "2147483647",
        "-2147483648",
        "2147483648",
        "١٩٥٠",
        "19 50",
        "+",
    ],
]
NATIONAL_ZONE = ("FRANCE", "F")
ZONES = [
    NATIONAL_ZONE,
    ("REG", "11"),
    ("REG", "06"),
    ("DEP", "11"),
    ("DEP", "2A"),
    ("DEP", "976"),
]


def write_parquet(
    path: Path, rows: Sequence[Sequence], schema: str = COUNTS_SCHEMA
) -> str:
    """Write rows to a single Parquet file and return its path."""
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    records = [dict(zip(dict(fields), row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)
    return str(path)


def write_data_folder(
    folder: Path, rows_by_table: Mapping[str, Sequence[Sequence]]
) -> str:
    """Write each input table as a directory of three Parquet files, the last of which is empty."""
    for table, schema in SCHEMAS.items():
        rows = rows_by_table.get(table, [])
        for index, part in enumerate([rows[::2], rows[1::2], []]):
            write_parquet(
                Path(table_path(str(folder), table), f"{index}.parquet"), part, schema
            )
    return str(folder)


def make_clean_edition(first_year: int = 1900) -> list[tuple]:
    """Build 45 rows that pass every blocking check. Counts under 15 are national-level only."""
    rows = []
    for (offset, sex), births_by_name in CLEAN_BIRTHS.items():
        for name, births in births_by_name.items():
            rank = 1 + sum(other > births for other in births_by_name.values())
            zones = [("FRANCE", "F"), ("REG", "11"), ("DEP", "11")][
                : 3 if births >= 15 else 1
            ]
            rows += [
                (sex, name, str(first_year + offset), *zone, births, rank)
                for zone in zones
            ]
    return rows


def make_revision(
    revision_id: int,
    hour: int,
    op: str | None,
    key: Sequence,
    births: int | None,
    delay: int = 1,
) -> tuple:
    """Build a revision issued ``hour`` hours into the feed and received ``delay`` hours later."""
    issued_at = datetime(2026, 10, 31) + timedelta(hours=hour)
    return (
        revision_id,
        issued_at,
        issued_at + timedelta(hours=delay),
        op,
        *key,
        births,
        None,
        None,
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all input tables, covering every data quality issue their specification allows."""
    rng = random.Random(7)
    counts = _make_edge_case_counts(rng)
    return {
        "name_counts": counts,
        "name_counts_prior": [
            *(
                row
                for row in counts
                if row[1] != "ØRN" and (row[1] != "ANA" or rng.random() < 0.9)
            ),
            ("1", "ZOLTAN", "1950", "FRANCE", "F", 5, 1),
        ],
        "count_revisions": _make_edge_case_revisions(rng, counts),
        "birth_totals": _make_edge_case_registry(rng),
        "run_logs": _make_edge_case_logs(rng),
        "geo_zones": [
            ("FRANCE", "F", None, "Nation", 1900),
            ("REG", "11", "F", "North", 1850),
            ("REG", "06", "F", None, 2012),
            ("REG", "44", "F", "Future", 2030),
            ("DEP", "11", "11", "Hills", 1900),
            ("DEP", "2A", "94", "Isle", 1900),
            ("DEP", "976", "06", "Lagoon", 2012),
            ("DEP", "1", None, "Orphan", 1900),
            ("DEP", "50", "11", "Silent", 2025),
        ],
    }


def _make_edge_case_counts(rng: random.Random) -> list[tuple]:
    def sample_value(typical_values: Sequence, edge_cases: Sequence) -> object:
        return rng.choice(typical_values if rng.random() < 0.85 else edge_cases)

    years = [
        "1900",
        "1901",
        "1950",
        "1963",
        "1964",
        "2011",
        "2012",
        "2019",
        "2020",
        "2022",
        "2025",
    ]
    edge_case_zones = [
        (level, code)
        for level in ("FRANCE", "REG", "DEP", "reg", "", None)
        for code in ("F", "11", "1", "2a", "977", "11\n", "", None)
    ]
    rows = [
        (
            sample_value(["1", "2"], ["3", "F", " 1", None]),
            rng.choice(EDGE_CASE_NAMES),
            sample_value(years, EDGE_CASE_YEARS),
            *sample_value([*ZONES, NATIONAL_ZONE], edge_case_zones),
            sample_value(
                [5, 5, 5, 10, 15, 100, 1000],
                [0, -5, -2000, 7, None, 2**31 - 1, -(2**31)],
            ),
            sample_value([1, 2, 3, 9], [None, 0, -1]),
        )
        for _ in range(2500)
    ]
    # National groups with a zero total, a negative total, an exact 50% split and a null count.
    groups = {
        "1910": [5, -5],
        "1911": [5, -10, -10, -20],
        "1912": [5] * 12,
        "1913": [None],
    }
    for year, values in groups.items():
        rows += [
            ("2", name, year, "FRANCE", "F", n, 1)
            for name, n in zip(EDGE_CASE_NAMES, values)
        ]
    # Regional gaps of exactly 15% and 15.25%, plus one where the national total is zero.
    for year, national, regional in [
        ("1920", 100, 85),
        ("1921", 2000, 1695),
        ("1922", 0, 5),
    ]:
        rows += [
            ("1", "B", year, *NATIONAL_ZONE, national, 1),
            ("1", "B", year, "REG", "11", regional, 1),
        ]
    rows += [
        ("1", "OUTSIDER", "1899", *NATIONAL_ZONE, 5, 1),
        ("1", "LONE", "1950", "DEP", "33", 5, 1),
    ]
    hot_key_row = ("2", "ANNA", "2020", "FRANCE", "F", 5, 3)
    return rows + rows[:100] + [hot_key_row] * 1300


def _make_edge_case_revisions(
    rng: random.Random, counts: Sequence[tuple]
) -> list[tuple]:
    keys = [row[:5] for row in rng.sample(counts, 150)] + [
        ("1", "NEW", "1930", "FRANCE", "F")
    ]
    operations = ["upsert"] * 5 + ["delete", "delete", "hold", "UPSERT", None]
    rows = [
        make_revision(
            revision_id,
            rng.randrange(0, 96, 6),
            rng.choice(operations),
            rng.choice(keys),
            rng.choice([5, 20, 7, 0, -5, None]),
            delay=rng.choice([0, 1, 24, 25, 700]),
        )
        for revision_id in range(400)
    ]
    last_row_delete = make_revision(
        400, 0, "delete", ("1", "B", "1920", "FRANCE", "F"), None
    )
    return [*rows, last_row_delete, *rows[:41]]


def _make_edge_case_registry(rng: random.Random) -> list[tuple]:
    births = [0, 3, 400, 5000, 9000, -2, None]
    rows = [
        (commune, department, year, rng.choice(births), rng.choice(births))
        for commune, department in enumerate(["11", "11", "2A", "976", "1", "99", None])
        for year in (1899, 1900, 1912, 1930, 1950, 1964, 2012, 2020, 2025, 2026)
        if rng.random() < 0.8
    ]
    return [
        *rows,
        *rows[:9],
        (7, "50", 1901, None, None),
        (8, "50", 2022, 2**31 - 1, 2**31 - 1),
    ]


def _make_edge_case_logs(rng: random.Random) -> list[tuple]:
    node_ids = [
        "model.p.a",
        "model.p.a.v2",
        "model.",
        "test.p.x",
        "test.p.y.1",
        "tests.p",
        None,
    ]
    statuses = [
        "pass",
        "pass",
        "warn",
        "fail",
        "error",
        "skipped",
        "Pass",
        "unknown",
        None,
    ]

    def make_log() -> str:
        results = [
            {
                "unique_id": rng.choice(node_ids),
                "status": rng.choice(statuses),
                "execution_time": rng.choice([0.125, 0.375, 3, None, rng.random()]),
                "message": '"}]',
            }
            for _ in range(rng.randrange(12))
        ]
        run = {
            "metadata": {
                "dbt_version": "1.0",
                "generated_at": "2026-07-01T00:00:00Z",
                "more": {},
            },
            "args": {"which": rng.choice(["build", "test", None])},
            "elapsed_time": rng.choice([0.25, 0.75, 12, None, 1e2]),
            "results": results,
        }
        return json.dumps(run, indent=rng.choice([None, 1]))

    valid = [make_log() for _ in range(30)]
    incomplete = [
        "{}",
        ' \n{"results": null, "args": null} ',
        '{"args": "build", "results": 5, "elapsed_time": "soon"}',
        '{"results": [1, null, {"unique_id": "test.p.x"}, {"unique_id": "model.p.b"}]}',
    ]
    malformed = [
        None,
        "",
        "null",
        "7",
        "[]",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
    ]
    truncated = [valid[0][:length] for length in (1, 40, 150, -1)]
    payloads = [*valid, *incomplete, *valid[:5], *malformed, *truncated]
    start = datetime(2026, 7, 1)
    return [
        (n, start + timedelta(days=rng.randrange(9)), text)
        for n, text in enumerate(payloads)
    ]
