"""A slow, naive reference reader for a whole archive, used to verify job output."""

import io
import re
import zipfile
from dataclasses import dataclass
from datetime import datetime
from functools import cache

import numpy as np
import pandas as pd

from limbwise.schema import MEASURES


@dataclass
class ArchiveFile:
    """A file in the archive. Valid files have a DataFrame per grid (temperature and density)."""

    path: str
    modified_at: datetime
    release: tuple[int, int] | None = None
    orbit: int | None = None
    leg: str | None = None
    status: str = "bad_name"
    temperatures: pd.DataFrame | None = None
    densities: pd.DataFrame | None = None

    @property
    def samples(self) -> pd.DataFrame:
        return pd.concat([self.temperatures, self.densities], axis="columns")[
            list(MEASURES)
        ]


@cache
def read_archive(source: str) -> list[ArchiveFile]:
    """Return all files in the archive, sorted by path."""
    table = pd.read_parquet(f"{source}/profile_files.parquet").sort_values("path")
    return [_read_file(*row) for row in table.itertuples(index=False)]


def read_valid_files(
    source: str, release: tuple[int, int] | None = None
) -> list[ArchiveFile]:
    """Return the files that can be ingested, optionally filtered by release."""
    files = [file for file in read_archive(source) if file.status == "ok"]
    return [file for file in files if release in (None, file.release)]


def _read_file(path: str, modified_at: datetime, content: bytes) -> ArchiveFile:
    file = ArchiveFile(path, modified_at)
    folder, _, name = path.rpartition("/")
    if release_match := re.search(r"_v(\d\d)r(\d\d)$", folder):
        file.release = int(release_match[1]), int(release_match[2])
    if key_match := re.match(r"(\d{1,18})(in|out)", name.partition("_")[2]):
        file.orbit, file.leg = int(key_match[1]), key_match[2][0]
        file.status = _read_content(file, content)
    return file


def _read_content(file: ArchiveFile, content: bytes) -> str:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return "unreadable"
    arrays = np.load(io.BytesIO(content))
    if not {"temp", "pressure", "density", "location_info"} <= set(arrays):
        return "missing_member"
    location = [
        row[0] if len(row) == 1 else row for row in arrays["location_info"][0, 1:]
    ]
    try:
        grids = [
            pd.DataFrame(
                dict(zip(MEASURES, [*arrays["temp"].T, arrays["pressure"], *location]))
            ),
            pd.DataFrame(dict(zip(MEASURES[-2:], arrays["density"].T))),
        ]
    except ValueError:
        return "bad_array"
    file.temperatures, file.densities = (
        grid.astype(float).where(np.isfinite) for grid in grids
    )
    return "ok"
