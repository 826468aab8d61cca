"""Small versions of the standard tables. All data, including malformed files, is synthetic."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from itertools import pairwise
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from jamflow.schemas import ENDPOINTS, ENVELOPE_KEYS, JAM_TYPES, LIFETIME_KEYS
from jamflow.sources.tables import with_file_size

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")
_POINT_TYPE = pa.struct({"x": _DOUBLE, "y": _DOUBLE})
_ARROW_TYPES = {"string": _TEXT, "bigint": _LONG, "double": _DOUBLE}
_JAM_FIELDS = {
    key.lower(): _ARROW_TYPES.get(t.simpleString(), pa.list_(_POINT_TYPE))
    for key, t in JAM_TYPES.items()
}
_EXCLUDED_FIELDS = {
    "id": _LONG,
    "causealert": pa.struct({"uuid": _TEXT, "kind": _TEXT, "spot": _POINT_TYPE}),
}
_LIFETIME_FIELDS = {
    **{key.lower(): _JAM_FIELDS[key.lower()] for key in LIFETIME_KEYS},
    **{"tiempo_min": _TIME, "tiempo_max": _TIME},
    **dict.fromkeys(ENDPOINTS, _DOUBLE),
}
_VECTOR_TYPE = pa.list_(_DOUBLE)

SCHEMAS = {
    "archive_files": {"file_path": _TEXT, "modified_at": _TIME, "file_text": _TEXT},
    "snapshot_csvs": {"file_name": _TEXT, "file_text": _TEXT},
    "feed_snapshots": {
        **{
            "snapshot_id": _LONG,
            "file_name": _TEXT,
            "loaded_at": _TIME,
            "tiempo": _TEXT,
        },
        "jams": pa.list_(pa.struct({**_JAM_FIELDS, **_EXCLUDED_FIELDS})),
        **{key.lower(): _TEXT for key in ENVELOPE_KEYS},
    },
    "jam_sightings": {
        "snapshot_id": _LONG,
        "pos": pa.int32(),
        "tiempo": _TIME,
        **_JAM_FIELDS,
    },
    "block_lifetimes": {"block_id": _LONG, **_LIFETIME_FIELDS},
    "stored_lifetimes": _LIFETIME_FIELDS,
    "saved_networks": {
        **{"model_id": _LONG, "means": _VECTOR_TYPE, "variances": _VECTOR_TYPE},
        "layers": pa.list_(
            pa.struct({"weights": pa.list_(_VECTOR_TYPE), "bias": _VECTOR_TYPE})
        ),
    },
}

# One hour before the daylight saving time gap in New York.
START = datetime(2024, 3, 10, 1)

_NAMES = [
    "Alba",
    "alba",
    " Alba",
    'A, "b" c\\',
    "é",
    "é",
    "～",
    "😀",
    "none",
    " NONE",
    "a\nb",
]
_EDGE_CASE_TEXTS = [None, "", "NONE", "null", "#N/A N/A"]
_EDGE_CASE_TIMES = [
    None,
    "",
    "soon",
    "2024-02-30 08:00:00",
    "2024-03-10",
    "2024-03-10 24:00:00",
]
_EDGE_CASE_TIMES += [
    "2024-03-10 01:00:00Z",
    "2024-03-10 01:00:00.1234567",
    "2024-03-10 01:00:00\n",
]


def time_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after :data:`START`."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a standard table's schema, filling omitted columns with null."""
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    table = make_arrow_table(table_name, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_file_table(spark: SparkSession, contents: dict[str, str]) -> DataFrame:
    """Build a file table from a mapping of paths to file contents."""
    rows = [
        {"file_path": path, "modified_at": START, "file_text": text}
        for path, text in contents.items()
    ]
    return with_file_size(make_df(spark, "archive_files", rows))


def write_files(base_dir: Path, contents: dict[str, str]) -> None:
    """Write a mapping of relative paths to file contents under ``base_dir``."""
    for path, text in contents.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(text.encode())


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every standard table as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def snapshot_text(time: object, *jams: object, **extra_fields: object) -> str:
    """Serialize a snapshot as a single line of JSON."""
    envelope = dict.fromkeys(ENVELOPE_KEYS, "poll")
    return json.dumps(
        {**envelope, "tiempo ": time and str(time), "jams": list(jams), **extra_fields}
    )


def make_polyline(*points: tuple) -> list[dict]:
    """Build a polyline from ``(x, y)`` pairs."""
    return [{"x": x, "y": y} for x, y in points]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all tables with ties, duplicates, nulls, missing-value markers and non-finite numbers."""
    generator = _TestDataGenerator(seed)
    return {
        "archive_files": generator.archive(),
        "snapshot_csvs": [generator.csv_file(i) for i in range(25)],
        "feed_snapshots": generator.with_copies(
            [generator.snapshot(i) for i in range(70)]
        ),
        "jam_sightings": generator.with_copies(
            [generator.sighting(i) for i in range(500)]
        ),
        "block_lifetimes": generator.with_copies(generator.blocks()),
        "stored_lifetimes": [
            generator.lifetime(uuid) for uuid in ["", *map(str, range(12, 400))]
        ],
        "saved_networks": [generator.network(model_id) for model_id in (7, 2)],
    }


class _TestDataGenerator(random.Random):
    def rarely(self, default, *edge_cases, share=0.03):
        return self.choice(edge_cases) if self.random() < share else default

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=10) + rows[:1] * 15
        return self.sample(rows, len(rows))

    def time(self):
        day_offset = self.choice([0, 0, 0, 0, 1, 2, -10, -41])
        return time_at(
            day_offset * 86_400
            + self.randrange(40) * 450
            + self.choice([0, 0, 0, 1e-6, 0.5])
        )

    def time_text(self):
        return self.rarely(
            self.time().isoformat(self.choice(" T")), *_EDGE_CASE_TIMES, share=0.2
        )

    def token(self, time):
        time_format = self.choice(
            ["%Y-%m-%d_%H%M%S", "%Y-%m-%d %H:%M:%S+0000", "%Y%m%d%H%M%S (1)"]
        )
        return self.rarely(
            time.strftime(time_format),
            "",
            "NA",
            "2024-02-30_010101",
            "1é😀",
            share=0.08,
        )

    def place(self):
        edge_case_points = [
            (0.0, 0.0),
            (-0.0, 0.0),
            (179.9995, 10.0),
            (-179.9995, 10.0),
            (7.0, 89.999),
        ]
        x, y = self.choice(edge_case_points)
        return self.rarely(x, None, nan, inf), self.rarely(
            y - self.choice([0, 0.0025]), None, -inf
        )

    def jam(self):
        points = [self.place() for _ in range(self.randrange(6))]
        line = [self.rarely(point, None) for point in make_polyline(*points)]
        generators = {
            "string": lambda: self.rarely(self.choice(_NAMES), *_EDGE_CASE_TEXTS),
            "bigint": lambda: self.rarely(self.randint(-1, 5), None),
            "double": lambda: self.rarely(self.uniform(-5, 80), None, nan, inf, 1e-300),
        }
        jam = {
            key: generators.get(t.simpleString(), lambda: line)()
            for key, t in JAM_TYPES.items()
        }
        uuid = self.choice(["hot", str(self.randrange(30)), str(self.randrange(30))])
        jam["uuid"] = self.rarely(uuid, *_EDGE_CASE_TEXTS, "😀", share=0.06)
        return jam | {
            "extraTag": self.choice(["NONE", "x"]),
            "line": self.rarely(line, None),
        }

    def typed_jam(self):
        return {key.lower(): value for key, value in self.jam().items()}

    def json_jam(self):
        jam = json.loads(json.dumps(self.jam()), parse_constant=lambda _: None)
        jam |= {"id": 1, "heading": self.rarely(90, None)}
        jam["odd.`key"] = self.rarely({"a": [1]}, "NA")
        jam |= self.choice(
            [{}, {}, {"City": "Other"}, {"time": True}, {"pos": 1.5}, {"uuid": 17}]
        )
        sampled_fields = {
            key: value for key, value in jam.items() if self.random() > 0.01
        }
        return self.rarely(sampled_fields, None, 5)

    def json_snapshot(self):
        jams = [self.json_jam() for _ in range(self.randrange(7))]
        return snapshot_text(
            self.time_text(), *jams, **self.rarely({}, {"fecha": 1}, {"v": None})
        )

    def archive(self):
        make_json = self.json_snapshot
        contents = [make_json() for _ in range(50)]
        contents += [
            "",
            "{}",
            " " * 60,
            '{"jams":[{"uuid":"49"}]}'.ljust(49),
            contents[0],
            contents[0],
        ]
        contents += [
            '{"jams":[{"uuid":"é"}]}'.ljust(49),
            '{"jams": null}'.ljust(60),
            "{}".center(60),
        ]
        contents += [
            make_json()[:-1],
            f"{make_json()}\n\n{make_json()[:70]}",
            make_json() + make_json(),
            f"{make_json()},{make_json()}",
        ]
        contents += [
            f"{make_json()} junk",
            f"[{make_json()}]",
            make_json().replace('"', "'"),
            "null".ljust(60),
        ]
        contents += [
            f"\r\n{make_json()}\r\n \t\r\n{make_json()}\r\n",
            json.dumps(json.loads(make_json()), indent=1),
        ]
        mtime_by_path = {}
        while len(mtime_by_path) < len(contents):
            folder = self.choice(["2024/01", "2024/02", "2024/03"])
            folder = self.rarely(
                folder, "2024", "old", "2024/03/retry", "2024/03/x", share=0.1
            )
            stem = f"c00{self.randrange(2)}_{self.token(self.time())}"
            stem = self.rarely(stem, "twin_1", share=0.2)
            mtime_by_path[
                f"{folder}/{stem}{self.rarely('.json', '.JSON', '.json.tmp')}"
            ] = self.time()
        return [
            {"file_path": path, "modified_at": mtime, "file_text": text}
            for (path, mtime), text in zip(mtime_by_path.items(), contents, strict=True)
        ]

    def csv_file(self, index):
        token = self.token(self.time())
        header = self.sample(
            [*JAM_TYPES, "time", "lane, count", "City"], self.randint(15, 18)
        )
        buffer = io.StringIO()
        line_ending = self.choice(["\n", "\r\n"])
        writer = csv.DictWriter(
            buffer, header, "x", extrasaction="ignore", lineterminator=line_ending
        )
        writer.writeheader()
        for _ in range(self.randrange(7)):
            jam = self.jam() | {
                "time": token,
                "level": self.choice([3, "3.0", "3.5", "x", "NONE"]),
            }
            line = make_polyline((1.5, self.random()), (self.rarely(2.5, None), -4))
            writer.writerow(
                jam | {"line": self.rarely(line, [], None, "[{'x': 1", share=0.2)}
            )
        return {"file_name": f"c{index:03}_{token}.csv", "file_text": buffer.getvalue()}

    def snapshot(self, snapshot_id):
        cause = {"uuid": "a", "kind": "WORKS", "spot": {"x": 1.0, "y": None}}
        causes = [None, cause]
        jams = [
            self.typed_jam() | {"causealert": self.choice(causes)}
            for _ in range(snapshot_id % 9)
        ]
        time = self.time()
        token = self.token(time + timedelta(0, self.choice([0, 60, 61])))
        return {
            "snapshot_id": snapshot_id,
            "file_name": f"c00{snapshot_id % 2}_{token}.json",
            "loaded_at": time + timedelta(0, self.choice([5, 3_600, 3_601])),
            "tiempo": self.rarely(str(time), self.time_text(), share=0.4),
            "jams": self.rarely(
                [self.rarely(jam, None) for jam in jams], None, share=0.08
            ),
            **{key.lower(): self.rarely("poll", None) for key in ENVELOPE_KEYS},
        }

    def sighting(self, index):
        sighting_key = {"snapshot_id": index // 7, "pos": index % 7}
        return (
            sighting_key | {"tiempo": self.rarely(self.time(), None)} | self.typed_jam()
        )

    def lifetime(self, uuid):
        start = self.time()
        seconds = self.rarely(
            self.choice([0, 0, 1e-6, 450, 450, 900, 3_600]), -450, 900_000
        )
        time_bounds = {
            "tiempo_min": start,
            "tiempo_max": start + timedelta(seconds=seconds),
        }
        endpoints = dict(zip(ENDPOINTS, (*self.place(), *self.place()), strict=True))
        time_bounds = {
            name: self.rarely(time, None) for name, time in time_bounds.items()
        }
        return self.typed_jam() | time_bounds | endpoints | {"uuid": uuid}

    def blocks(self):
        uuids = [None, "", *map(str, range(20))]
        keys = [
            (block_id, uuid) for block_id in range(8) for uuid in self.sample(uuids, 9)
        ]
        return [self.lifetime(uuid) | {"block_id": block_id} for block_id, uuid in keys]

    def network(self, model_id):
        def sample_gaussian(size):
            return [self.gauss(0, 0.3) for _ in range(size)]

        layers = [
            {
                "weights": [sample_gaussian(units) for _ in range(input_dim)],
                "bias": sample_gaussian(units),
            }
            for input_dim, units in pairwise((11, 64, 64, 1))
        ]
        means = [30.0, 2.0, 2.0, 2.0, 2.0, 2.0, 1.71e9, 0.0, 20.0, 0.0, 20.0]
        variances = [400.0, 4.0, 0.25, 4.0, 4.0, 4.0, 1e12, 1e4, 900.0, 1e4, 900.0]
        return {
            "model_id": model_id,
            "means": means,
            "variances": variances,
            "layers": layers,
        }
