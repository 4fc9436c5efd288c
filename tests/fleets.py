"""Small synthetic fleet datasets for the tests."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from roadworthy.schemas import DOUBLE, TABLE_SCHEMAS, build_schema

SCHEMAS = TABLE_SCHEMAS | {
    "raw_scene": build_schema(TABLE_SCHEMAS["raw_scene"], outcome=DOUBLE)
}
EPOCH = 1_741_000_000_000_000
SECOND = 1_000_000


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all twelve tables as Parquet, the larger ones in three files, and return the path."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        num_parts = 3 if len(rows) > 50 else 1
        (folder / f"{name}.parquet").mkdir()
        for part in range(num_parts):
            table = pa.Table.from_pylist(rows[part::num_parts], to_arrow_schema(schema))
            pq.write_table(table, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to row dicts, generating a unique ``token`` if that column is omitted."""
    return [
        {"token": f"row-{index}", **dict(zip(columns.split(), row, strict=True))}
        for index, row in enumerate(rows)
    ]


def worked_example() -> dict[str, list[dict]]:
    """Build five scenes: A (good), B (poor), C (radar only), D (no sensor data), E (one sample)."""
    offsets_s = dict(a1=0, a2=0.5, a3=1, b1=0, b2=2, c1=0, c2=0.5, d1=0, d2=0.5, e1=0)
    timestamps = {
        sample: EPOCH + int(offset * SECOND) for sample, offset in offsets_s.items()
    }
    full_rig = {"lidar": 0}
    full_rig |= {f"camera {n}": 6 for n in range(6)} | {
        f"radar {n}": 80 for n in range(5)
    }
    delays_ms = dict.fromkeys(("a1", "a2", "a3"), full_rig) | {
        "b1": {"lidar": 0, "camera": 30, "radar": 0},
        "b2": {"lidar": 0, "camera": 90},
        "c1": {"radar": 0},
        "e1": {"lidar": 0, "camera": 60},
        "unknown": {"camera": 0},
    }
    captures = [
        (
            sample,
            channel,
            channel.split()[0],
            timestamps.get(sample, EPOCH) + delay * 1000,
        )
        for sample, delays in delays_ms.items()
        for channel, delay in delays.items()
    ]
    return {
        "scenes": make_rows(
            "token name nbr_samples",
            ("A", "harbour", 3),
            ("B", "harbour", 2),
            ("C", "tunnel", 2),
            ("D", "depot", 2),
            ("E", None, 1),
        ),
        "samples": make_rows(
            "token scene_token timestamp",
            *(
                (sample, sample[0].upper(), timestamp)
                for sample, timestamp in timestamps.items()
            ),
        ),
        "sensor_data": make_rows("sample_token channel modality timestamp", *captures),
        "annotations": make_rows(
            "sample_token category_name num_lidar_pts num_radar_pts valid_flag",
            ("a1", "car", 5, 0, True),
            ("a2", "truck", 0, 2, True),
            ("a3", "adult", 1, 1, True),
            ("b1", "car", 3, 0, True),
            ("b2", "cone", 0, 0, False),
            ("d1", "car", 1, 0, True),
            ("unknown", "bus", 1, 0, True),
        ),
    }


def write_plain_export(folder: Path, without: str | None = None) -> None:
    """Write a one-scene export as one JSON array per table, with extra fields and no load order."""
    tables = {
        "scene": make_rows(
            "token name nbr_samples", ("A", "draft", 1), ("A", "corrected", 2)
        ),
        "sample": make_rows(
            "token scene_token timestamp", ("a1", "A", 0), ("a2", "A", SECOND)
        ),
        "sample_data": make_rows(
            "sample_token calibrated_sensor_token timestamp is_key_frame",
            ("a1", "on-roof", 0, True),
            ("a1", "on-nose", 30_000, True),
            ("a1", "nowhere", 250_000, False),
        ),
        "calibrated_sensor": make_rows(
            "token sensor_token translation",
            ("on-roof", "s0", [0, 0, 2]),
            ("on-nose", "s1", []),
        ),
        "sensor": SENSORS,
        "sample_annotation": make_rows(
            "sample_token instance_token num_lidar_pts num_radar_pts",
            ("a2", "van", 3, 0),
        ),
        "instance": make_rows("token category_token", ("van", "c0")),
        "category": CATEGORIES,
    }
    folder.mkdir()
    for name in tables.keys() - {without}:
        (folder / f"{name}.json").write_text(json.dumps(tables[name], indent=0))


SENSORS = make_rows(
    "token channel modality",
    ("s0", "lidar", "lidar"),
    ("s1", "cam_front", "camera"),
    ("s2", "cam_rear", "camera"),
    ("s3", "radar_left", "radar"),
    ("s4", "radar_right", "radar"),
    ("s5", "it's 熱", "Camera"),
    ("s6", None, "camera"),
    ("s7", "", None),
    ("s8", "cam_front", "camera"),
)
CATEGORIES = make_rows(
    "token name",
    ("c0", "car"),
    ("c1", "vélo"),
    ("c2", "cone"),
    ("c3", None),
    ("c4", "car"),
)
TEXTS = [
    "north",
    "North",
    "north ",
    "",
    "null",
    'say "hi"\r\n\\',
    "  雨 🚗",
    "x" * 20_000,
]


class _MessyRowGenerator:
    """Generates random rows, corrupting a fraction of the values in every way the schemas allow."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def value(self, value: object, *bad_values: object) -> object:
        return self.pick([None, *bad_values]) if self.random.random() < 0.05 else value

    def link(self, token: str | None, *bad_tokens: str) -> str | None:
        return self.value(token, "", "nowhere", *bad_tokens)

    def time(self, timestamp: int) -> int | None:
        return self.value(
            timestamp,
            0,
            -1_500_000,
            2**61,
            EPOCH,
            timestamp + 250_000,
            timestamp - 3 * SECOND,
        )

    def scene(self, token: str, sample_tokens: list[str]) -> dict:
        return {
            "token": token,
            "name": self.value(self.pick(TEXTS[:5])),
            "description": self.value(self.pick(TEXTS)),
            "nbr_samples": self.pick([len(sample_tokens)] * 4 + [None, 0, -1]),
            "log_token": self.pick(["drive-1", "drive-2", None]),
            "first_sample_token": self.link(sample_tokens[0] if sample_tokens else ""),
            "last_sample_token": self.link(sample_tokens[-1] if sample_tokens else ""),
            "outcome": self.pick(
                [None, float("nan"), float("inf"), 20.0, 55.5, 71.0, 90.25]
            ),
        }

    def sample(
        self, scene: str, sample_tokens: list[str], index: int, timestamp: int
    ) -> dict:
        padded_tokens = ["", *sample_tokens, ""]
        return {
            "token": sample_tokens[index],
            "scene_token": self.link(scene),
            "timestamp": self.time(timestamp),
            "prev": self.link(padded_tokens[index], "scene-0/0"),
            "next": self.link(
                padded_tokens[index + 2],
                "scene-0/3",
                *self.random.choices(sample_tokens, k=4),
            ),
        }

    def capture(self, token: str, sample: str, timestamp: int, sensor: dict) -> dict:
        return {
            "token": token,
            "sample_token": self.link(sample),
            "calibrated_sensor_token": self.link(
                f"cal-{sensor['token']}", "broken", "blank"
            ),
            "channel": self.value(sensor["channel"], "CAM_FRONT", "lidar "),
            "modality": self.value(sensor["modality"], "LIDAR"),
            "timestamp": self.time(
                timestamp + self.pick([0, 0, 7_001, 20_000, 60_000, -12_345])
            ),
            "is_key_frame": self.value(True, False),
            "ego_pose_token": self.value("pose"),
            "filename": self.value(self.pick(TEXTS[:-1])),
        }

    def annotation(self, token: str, sample: str) -> dict:
        return {
            "token": token,
            "sample_token": self.link(sample),
            "instance_token": self.link(
                f"object-{self.pick(CATEGORIES)['token']}", "broken"
            ),
            "category_name": self.value(self.pick(CATEGORIES)["name"], "CAR", ""),
            "num_lidar_pts": self.value(self.pick([0, 0, 0, 1, 2, 7, 40]), -1),
            "num_radar_pts": self.value(self.pick([0, 0, 0, 3]), -1),
            "valid_flag": self.value(self.pick([True, True, False])),
            "visibility_token": self.value(self.pick("124"), ""),
        }

    def recordings(self, sample_counts: dict[str, int]) -> dict[str, list[dict]]:
        tables = {"scenes": [], "samples": [], "sensor_data": [], "annotations": []}
        for scene, num_samples in sample_counts.items():
            sample_tokens = [f"{scene}/{index}" for index in range(num_samples)]
            tables["scenes"].append(self.scene(scene, sample_tokens))
            timestamp = EPOCH + self.random.randrange(12) * 86_400 * SECOND
            for index, sample in enumerate(sample_tokens):
                timestamp += self.pick(
                    [500_000] * 6 + [0, 749_999, 750_000, 2 * SECOND]
                )
                tables["samples"].append(
                    self.sample(scene, sample_tokens, index, timestamp)
                )
                repeats = 25 if sample == "scene-0/1" else 1
                for n, sensor in enumerate(SENSORS * repeats):
                    if self.random.random() < 0.6 and scene != "scene-3":
                        capture = self.capture(
                            f"{sample}/{n}", sample, timestamp, sensor
                        )
                        tables["sensor_data"].append(capture)
                for n in range(self.random.randrange(5) if scene != "scene-4" else 0):
                    tables["annotations"].append(
                        self.annotation(f"{sample}#{n}", sample)
                    )
        return tables

    def feed(self, rows: list[dict]) -> list[dict]:
        delivered = [
            row
            | {
                "token": self.value(row["token"], ""),
                "delivery": self.pick([-1, 2, 3, 10]),
            }
            for row in rows
            if self.random.random() < 0.7
        ]
        numbered = [row | {"row_no": 2 * index} for index, row in enumerate(delivered)]
        with_duplicates = numbered + self.random.sample(numbered, len(numbered) // 10)
        return self.random.sample(with_duplicates, len(with_duplicates))


def make_messy_fleet(seed: int) -> dict[str, list[dict]]:
    """Build a store and an export with nulls, ties, cycles, bad timestamps, duplicates and updates."""
    generator = _MessyRowGenerator(seed)
    sample_counts = [45, 12, 9, 4, 6, 1, 0, 2, 7, 5, 3, 3, 8, 6, 4]
    scenes = [
        (f"scene-{index}", num_samples)
        for index, num_samples in enumerate(sample_counts)
    ]
    store = generator.recordings(dict(scenes[:12]))
    del store["scenes"][2]
    first_batch = generator.recordings(dict(scenes[8:]))
    second_batch = generator.recordings(dict(scenes[::6]))
    feeds = ("raw_scene", "raw_sample", "raw_sample_data", "raw_sample_annotation")
    return {
        **store,
        **{
            feed: generator.feed(first_batch[table] + second_batch[table])
            for feed, table in zip(feeds, store)
        },
        "raw_sensor": SENSORS,
        "raw_category": CATEGORIES,
        "raw_calibrated_sensor": make_rows(
            "token sensor_token",
            *((f"cal-{sensor['token']}", sensor["token"]) for sensor in SENSORS),
            ("broken", "nowhere"),
            ("blank", None),
        ),
        "raw_instance": make_rows(
            "token category_token",
            *(
                (f"object-{category['token']}", category["token"])
                for category in CATEGORIES
            ),
            ("broken", None),
        ),
    }
