"""Helpers for writing small input tables and a synthetic mission dataset full of edge cases."""

import io
import math
import random
from collections.abc import Iterable, Iterator
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from limbwise import schema
from limbwise.plans.exchange_sql import CSV_REJECTS
from limbwise.schema import MEASURES
from limbwise.sources.exchange_csv import HEADER
from tests.support.compare import run_sql
from tests.support.files import npz_bytes, make_profile_variables

SCHEMAS = {
    "samples": schema.SAMPLES,
    "profile_files": schema.PROFILE_FILES,
    "profile_feed": schema.PROFILE_FEED,
    "sample_lines": schema.SAMPLE_LINES,
    "profile_geometry": schema.PROFILE_GEOMETRY,
    "orbit_windows": schema.ORBIT_WINDOWS,
}
DEFAULT_TIMESTAMP = datetime(2015, 3, 1)
MARCH_2015 = 1_425_168_000.0

_MISSING_VALUES = (None, math.nan, math.inf, -math.inf)
_EDGE_VALUES = {
    "alt_temp": (
        80.0,
        95.0,
        97.0,
        100.0,
        115.0,
        120.0,
        179.0,
        199.0,
        229.0,
        299.0,
        -3.0,
    ),
    "temp": (0.0, -0.0, -40.0, 900.0),
    "pressure": (0.0, -1e-9),
    "lat": (-90.0, 90.0, 0.0, 18.0, 95.0),
    "lon": (0.0, 360.0, 36.0, -20.0, 400.0),
    "lst": (0.0, 24.0, 2.4 * 3, 7.2, 12.0, 25.0),
    "unixtime": (
        MARCH_2015,
        -0.25,
        -62_135_596_800.0,
        253_402_300_799.5,
        253_402_300_800.0,
        1e300,
    ),
    "alt_den": (96.0, 150.0, 228.0),
    "density": (0.0, -1.0),
}
_CLOSE_ORBITS = (700, 701, 702, 705, 719, 720, 725, 745, 765)
_ORBITS = (-26, -1, 0, *_CLOSE_ORBITS, 999, 1000, 9995, 10003, 10**18 - 1)


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a directory. Omitted tables are empty; omitted fields are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def profile(
    orbit: int, leg: str = "i", **measures: Iterable[float | None] | float
) -> list[dict]:
    """Build the sample rows for one profile, broadcasting scalar values to all levels."""
    columns = np.broadcast_arrays(
        *(np.array(v, dtype=object, ndmin=1) for v in measures.values())
    )
    return [
        {"orbit": orbit, "leg": leg, "level": level, **dict(zip(measures, values))}
        for level, values in enumerate(zip(*columns))
    ]


def make_feed_row(
    delivery_id: int, orbit: int | None, revision: int = 0, **fields: object
) -> dict:
    """Build a ``profile_feed`` row. ``leg`` defaults to inbound."""
    keys = {
        "delivery_id": delivery_id,
        "orbit": orbit,
        "leg": "i",
        "revision": revision,
    }
    return {**keys, "delivered_at": DEFAULT_TIMESTAMP, **fields}


def make_archive_row(
    path: str, content: bytes, modified_at: datetime = DEFAULT_TIMESTAMP
) -> dict:
    """Build a ``profile_files`` row."""
    return {"path": path, "modified_at": modified_at, "content": content}


def make_line_rows(lines: Iterable[str], file_name: str = "export.csv") -> list[dict]:
    """Build the ``sample_lines`` rows for one CSV file."""
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def read_samples_as_pandas(source: str, *, distinct: bool = False) -> pd.DataFrame:
    """Read the samples table for brute-force checks, with null and infinite values as NaN."""
    samples = pd.read_parquet(f"{source}/samples.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    return samples.drop_duplicates(list(schema.SAMPLE_KEY)) if distinct else samples


def read_exports_as_pandas(source: str) -> tuple[pd.DataFrame, int]:
    """Parse the CSV exports with pandas and return the valid rows and the rejected line count."""
    lines = pd.read_parquet(f"{source}/sample_lines.parquet")["line"]
    rejected_lines = run_sql(CSV_REJECTS, source)["line"].to_pylist()
    csv_text = "\n".join([HEADER, *lines[~lines.isin([HEADER, *rejected_lines])]])
    samples = pd.read_csv(io.StringIO(csv_text), dtype=str).astype(
        dict.fromkeys(MEASURES, float)
    )
    samples = samples.replace([np.inf, -np.inf], np.nan).astype({"orbit": int})
    return samples.rename(columns={"inout": "leg"}), len(rejected_lines)


def with_bin(
    samples: pd.DataFrame,
    edges: np.ndarray,
    column: str = "alt_temp",
    name: str = "bin",
) -> pd.DataFrame:
    """Add each sample's right-closed bin index and drop samples outside the bin edges."""
    return samples.assign(
        **{name: pd.cut(samples[column], edges).cat.codes.astype(int)}
    ).query(f"{name} >= 0")


def write_shuffled_copy(source: str, output_dir: Path) -> str:
    """Write a copy of the samples table in random row order, split across several files."""
    samples = pd.read_parquet(f"{source}/samples.parquet").sample(
        frac=1, random_state=0
    )
    (output_dir / "samples.parquet").mkdir()
    for part in range(3):
        samples[part::3].to_parquet(
            output_dir / "samples.parquet" / f"{part}.parquet", index=False
        )
    return str(output_dir)


def write_edge_case_mission(output_dir: Path) -> str:
    """Write tables with boundary values, gaps, duplicates, extreme keys and corrupt records."""
    rng = random.Random(7)
    keys = [(orbit, leg) for orbit in _ORBITS for leg in "io"] + [(703, "x")]
    lengths = (1, 2, 50, 60)
    samples = [
        row
        for key in keys
        for row in _make_edge_case_profile(rng, *key, rng.choice(lengths))
    ]
    samples += _make_edge_case_profile(rng, 712, "i", 700) + _make_edge_case_profile(
        rng, 712, "o", 200
    )
    samples += profile(-30, alt_temp=[None, None]) + profile(690, alt_temp=[None, None])
    for orbit in (-11, -10, 713):
        samples += profile(orbit, alt_temp=[150.0] * 12, temp=170.0)
    samples += (
        rng.sample(samples, 100) + profile(714, **dict.fromkeys(MEASURES, 130.5)) * 900
    )
    rng.shuffle(samples)

    angles = (*_MISSING_VALUES, 0.0, 36.0, 180.0, 360.0, 400.0, *[100.0] * 9)
    geometry = [
        {
            "orbit": orbit,
            "leg": leg,
            "ls": rng.choice(angles),
            "sza": rng.choice(angles),
        }
        for orbit, leg in [*keys[3:], (5, "i")]
    ] + [{"orbit": orbit, "leg": "i", "ls": 100.0, "sza": 90.0} for orbit in (712, 714)]
    window_requests = [
        {"leg": leg, "centre": centre, "width": width}
        for leg in ("i", "o", None)
        for centre in (None, -3, 712, 712, 737, 10**18 - 2, 2**63 - 1, -(2**63))
        for width in (None, -50, 1, 2, 3, 25, 50, 52, 6000, 2**31 - 1)
    ]
    return write_tables(
        output_dir,
        samples=samples,
        profile_geometry=geometry + geometry[::3],
        orbit_windows=[
            {"window_id": i, **request} for i, request in enumerate(window_requests)
        ],
        profile_feed=_make_edge_case_feed(rng),
        sample_lines=make_line_rows(_make_edge_case_lines(rng, samples[:1500])),
        profile_files=_make_edge_case_archive(),
    )


def _make_edge_case_profile(
    rng: random.Random, orbit: int, leg: str, length: int
) -> list[dict]:
    """Build a profile with oscillating altitudes, level gaps and ~10% missing or edge values."""
    lat = rng.uniform(-20, 20)
    lon = rng.uniform(0, 360)
    lst = rng.uniform(0, 24)
    start_time = MARCH_2015 + rng.choice((-30, 40_000, 90_000 - 30, 27_000_000))
    rows, level = [], 0
    for step in range(length):
        altitude = (
            105 + 1.6 * abs((step + 60 * (leg == "o")) % 120 - 60) + rng.uniform(0, 1)
        )
        values = {
            "alt_temp": round(altitude * 8) / 8,
            "temp": round((altitude + 20 + rng.gauss(0, 12)) * 16) / 16,
            "pressure": math.exp(-altitude / 12),
            "lat": lat + step / 16,
            "lon": (lon + step) % 360,
            "lst": (lst + step / 32) % 24,
            "unixtime": start_time + step * 1.0000004,
            "alt_den": round(altitude * 2) / 2 - 3,
            "density": math.exp(40 - altitude / 9),
        }
        for name in MEASURES:
            if rng.random() < 0.1:
                values[name] = rng.choice(_MISSING_VALUES + _EDGE_VALUES[name])
        rows.append({"orbit": orbit, "leg": leg, "level": level, **values})
        level += rng.choices((1, 2, 40, 10_000), (90, 6, 3, 1))[0]
    return rows


def _make_edge_case_feed(rng: random.Random) -> list[dict]:
    feed = []
    for delivery_id in range(60):
        rows = _make_edge_case_profile(rng, 0, "i", rng.choice((0, 1, 2, 30, 40)))
        arrays = {name: [row[name] for row in rows] for name in MEASURES}
        arrays[rng.choice(MEASURES)] = None
        truncated_col = rng.choice(MEASURES)
        arrays[truncated_col] = arrays[truncated_col] and arrays[truncated_col][:-3]
        orbit = rng.choice((None, 712, 714, 4000, *_ORBITS[::3]))
        leg = rng.choice((None, *"iioo"))
        feed.append(
            make_feed_row(delivery_id, orbit, rng.randrange(3), leg=leg, **arrays)
        )
    feed += rng.sample(feed, 15)
    rng.shuffle(feed)
    return feed


def _make_edge_case_lines(rng: random.Random, samples: list[dict]) -> Iterator[str]:
    edge_case_numbers = ("1.", ".5", "+1E3", "1e999")
    non_numbers = (
        "NaN",
        "1.5d",
        "0x1p3",
        " 1",
        '"1"',
        "1e",
        "***",
        "\N{ARABIC-INDIC DIGIT ONE}",
    )
    edge_case_dates = ("2016-02-29", "2015-02-29", "0000-01-01", "0001-01-01")
    field_overrides = [
        *[(1, text) for text in edge_case_numbers + non_numbers],
        *[(9, text) for text in ("", "007", "7.0", "9" * 19)],
        *[(10, text) for text in ("", "I", "in")],
        *[(11, f"{day} 00:00:00") for day in edge_case_dates],
        *[
            (11, f"2015-03-01{time}")
            for time in ("", "T00:00:00", " 24:00:00", " 23:59:60")
        ],
        *[
            (11, f"2015-03-01 00:00:00{suffix}")
            for suffix in (".", ".5", ".1234567", "Z", "\n", ",")
        ],
    ]
    yield from (HEADER, "", HEADER.upper(), ",,,,,,,,,1,i,")
    for row_index, row in enumerate(samples):
        fields = ["" if row.get(name) is None else repr(row[name]) for name in MEASURES]
        fields += [
            str(row["orbit"]),
            row["leg"],
            rng.choice(("", "2015-03-01 00:00:01.250000")),
        ]
        if row_index < 3 * len(field_overrides):
            field_index, fields[field_index] = field_overrides[row_index // 3]
        yield ",".join(fields)
    yield HEADER


def _make_edge_case_archive() -> list[dict]:
    valid = make_profile_variables(60, 64)
    with_missing = make_profile_variables(60, 0, warmth=4)
    with_missing["temp"][[3, 9, 9, 20], [1, 0, 1, 1]] = np.nan, np.inf, 100, -np.inf
    files = {
        **{
            f"a_v01r00/temp_{800 + k}out_x.npz": npz_bytes(
                make_profile_variables(30 + k, warmth=k)
            )
            for k in range(12)
        },
        "a_v01r00/temp_701in_x.npz": npz_bytes(valid),
        "a_v01r01/temp_701in_x.npz": npz_bytes(
            {**valid, "temp": valid["temp"].astype(">f4")}
        ),
        "a_v01r00/temp_702out_x.npz": npz_bytes(valid),
        "a_v01r00/temp_702out_x (1).npz": npz_bytes(with_missing, compressed=True),
        "a_v01r01/temp_702out_x.npz": npz_bytes(
            make_profile_variables(5, 2, single_location=True)
        ),
        "a_v01r00/temp_0703outbound.npz": npz_bytes(
            make_profile_variables(3, 5, single_location=True)
        ),
        "a_v02r00/temp_703out_x.npz": npz_bytes(make_profile_variables(0, 0)),
        "a_v01r01/temp_704in_x.npz": npz_bytes(make_profile_variables(1, 1)),
        "a_v01r00/deeper/temp_705in_x.npz": npz_bytes(valid),
        "temp_706in": npz_bytes(valid),
        "a_v01r00/temp_707IN_x.npz": npz_bytes(valid),
        "a_v01r00/temp_708out_x.npz": npz_bytes(valid)[:-30],
        "a_v03r00/temp_701in_x.npz": b"",
        "a_v01r00/temp_709out_x.npz": npz_bytes({"temp": valid["temp"]}),
        "a_v01r00/temp_710out_x.npz": npz_bytes(
            {**valid, "pressure": valid["pressure"][1:]}
        ),
    }
    return [make_archive_row(path, content) for path, content in files.items()]
