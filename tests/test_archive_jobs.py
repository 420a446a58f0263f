"""Test the jobs that decode profile files against a reference reader of the same archive."""

import fnmatch
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from limbwise.plans import archive
from limbwise.plans.figures import monthly_survey
from limbwise.plans.stability import stability_report
from limbwise.sources.archive import BadFilesError, Release, decode_files, scan_folder
from limbwise.sources.exchange_csv import HEADER
from limbwise.sources.idl_save import decode_idl_save
from limbwise.sources.listing import name_matches
from limbwise.streaming.replays import stream_consolidate_files
from tests.support.archive import ArchiveFile, read_archive, read_valid_files
from tests.support.compare import assert_same_rows
from tests.support.files import (
    make_counting_decoder,
    idl_save_bytes,
    npz_bytes,
    make_profile_variables,
)
from tests.support.tables import with_bin

FIRST_RELEASE = (1, 0)


def to_utc_datetime(unixtime: float) -> datetime | None:
    return (
        None
        if np.isnan(unixtime)
        else datetime(1970, 1, 1) + timedelta(seconds=unixtime)
    )


def to_column_lists(df: pd.DataFrame) -> list[list[float]]:
    return df.to_numpy().T.tolist()


def fingerprint(file: ArchiveFile) -> tuple:
    return len(file.samples), file.samples["temp"].count(), file.samples["temp"].mean()


def test_release_audit_matches_reference(spark, source):
    expected = [
        (file.path, file.status, file.orbit, file.leg, None, None, None)
        for file in read_archive(source)
        if file.status != "ok"
    ]
    for file in read_valid_files(source):
        counts = (
            len(file.temperatures),
            len(file.densities),
            file.temperatures["temp"].isna().sum(),
        )
        expected.append((file.path, "ok", file.orbit, file.leg, *counts))
    assert_same_rows(archive.release_audit(spark, source), expected)


def test_decode_profiles_matches_reference(spark, source):
    expected = [
        (
            file.path,
            file.orbit,
            file.leg,
            *to_column_lists(file.temperatures),
            *to_column_lists(file.densities),
        )
        for file in read_valid_files(source)
    ]
    assert_same_rows(archive.decode_profiles(spark, source), expected)


def test_consolidation_loads_valid_files_and_quarantines_invalid_files(
    spark, source, tmp_path
):
    samples = archive.consolidate_release(spark, source, output=str(tmp_path))
    expected = [
        (file.path, file.orbit, file.leg, *row, to_utc_datetime(row.unixtime))
        for file in read_valid_files(source, FIRST_RELEASE)
        for row in file.samples.itertuples()
    ]
    assert_same_rows(samples, expected)
    statuses = [
        (f.path, f.status) for f in read_archive(source) if f.release == FIRST_RELEASE
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_same_rows(
        quarantine, [(path, status) for path, status in statuses if status != "ok"]
    )


def test_resumed_consolidation_matches_reference(spark, source):
    files = [file for file in read_valid_files(source) if len(file.samples)]
    expected = [(file.path, file.orbit, file.leg, *fingerprint(file)) for file in files]
    assert_same_rows(archive.resume_consolidation(spark, source), expected)


def test_streaming_consolidation_keeps_latest_file_per_profile(spark, source):
    release_files = [file for file in read_valid_files(source) if file.release]
    release_files.sort(key=lambda file: (file.release, file.modified_at, file.path))
    latest_files = {(file.orbit, file.leg): file for file in release_files}
    expected = [
        (*key, file.path, *file.release, *fingerprint(file))
        for key, file in latest_files.items()
        if len(file.samples)
    ]
    assert_same_rows(stream_consolidate_files(spark, source), expected)


def test_scan_decodes_only_matching_files(spark, source):
    def matches(file: ArchiveFile) -> bool:
        matches_glob = fnmatch.fnmatchcase(
            Path(file.path).name, "temp_[7-8][0-9][0-9]out*"
        )
        return matches_glob and file.release == FIRST_RELEASE

    decoder, call_count = make_counting_decoder(spark)
    expected = [
        (
            file.path,
            file.orbit,
            len(file.temperatures),
            *file.temperatures[["lat", "lst"]].mean(),
        )
        for file in filter(matches, read_valid_files(source))
    ]
    assert_same_rows(archive.scan_matching(spark, source, decoder=decoder), expected)
    assert call_count.value == sum(map(matches, read_archive(source)))


def test_release_changes_matches_reference(spark, source):
    old, new = (
        {
            (file.orbit, file.leg): file
            for file in reversed(read_valid_files(source, release))
        }
        for release in (FIRST_RELEASE, (1, 1))
    )
    expected = [
        (*key, "added", None, len(new[key].temperatures), None)
        for key in new - old.keys()
    ]
    for key in old - new.keys():
        expected.append((*key, "dropped", len(old[key].temperatures), None, None))
    for key in old.keys() & new.keys():
        before = old[key].temperatures
        after = new[key].temperatures
        is_same = before.equals(after) and old[key].densities.equals(new[key].densities)
        max_diff = (after["temp"] - before["temp"]).abs().max()
        expected.append(
            (*key, "same" if is_same else "changed", len(before), len(after), max_diff)
        )
    assert_same_rows(archive.release_changes(spark, source), expected)


def first_file_per_profile(
    source: str, release: tuple[int, int]
) -> dict[tuple[int, str], ArchiveFile]:
    return {
        (file.orbit, file.leg): file
        for file in reversed(read_valid_files(source, release))
    }


def test_release_impact_matches_reference(spark, source):
    bin_means = defaultdict(lambda: ({}, {}))
    for release_index, release in enumerate((FIRST_RELEASE, (1, 1))):
        for (orbit, leg), file in first_file_per_profile(source, release).items():
            binned = with_bin(
                file.temperatures.dropna(subset="temp"), np.arange(95, 230, 2)
            )
            for bin_index, mean in binned.groupby("bin")["temp"].mean().items():
                bin_means[leg, bin_index][release_index][orbit] = mean
    expected = []
    for (leg, bin_index), release_means in bin_means.items():
        old, new = (
            pd.Series(orbit_means, dtype=float) for orbit_means in release_means
        )
        shift = (new - old).dropna()
        stats = len(old), old.mean(), len(new), new.mean(), len(shift), shift.mean()
        coverage_shift = new.mean() - old.mean() - shift.mean()
        expected.append(
            (leg, bin_index, 96.0 + 2 * bin_index, *stats, shift.std(), coverage_shift)
        )
    assert_same_rows(archive.release_impact(spark, source), expected, tolerance=1e-7)


def test_swapping_releases_negates_impact_and_overwrites_output(
    spark, mission, tmp_path
):
    def read_shifts() -> pd.DataFrame:
        report = pd.concat(map(pd.read_csv, (tmp_path / "report").rglob("*.csv")))
        return report.set_index(["leg", "bin"]).sort_index()[
            ["shift_mean", "coverage_shift"]
        ]

    archive.release_impact(spark, mission, output=str(tmp_path))
    original_shifts = read_shifts()
    swapped = {"old": Release(1, 1), "new": Release(1, 0)}
    archive.release_impact(spark, mission, **swapped, output=str(tmp_path))
    assert original_shifts.abs().sum().min() > 0
    pd.testing.assert_frame_equal(read_shifts(), -original_shifts)
    for revision in (0, 1):
        stored = pd.read_parquet(tmp_path / "samples" / f"release=v01r0{revision}")
        files = first_file_per_profile(mission, (1, revision)).values()
        assert len(stored) == sum(len(file.samples) for file in files)


@pytest.mark.parametrize("source", ["mission", "awkward_mission"], indirect=True)
def test_monthly_survey_returns_overview_and_writes_figure_tables(
    spark, source, tmp_path
):
    samples = pd.concat(
        file.temperatures.assign(leg=file.leg, orbit=file.orbit)
        for file in read_valid_files(source, FIRST_RELEASE)
    ).dropna(subset="unixtime")
    times = pd.to_datetime(samples["unixtime"], unit="s").dt
    min_max_aggs = dict.fromkeys(("lat", "lst", "alt_temp", "temp"), ["min", "max"])
    groups = samples.groupby(
        [times.year.rename("y"), times.month.rename("m"), "leg", "orbit"]
    )
    expected = groups.agg({"unixtime": "size", **min_max_aggs}).reset_index()

    overview = monthly_survey(spark, source, output=str(tmp_path))
    assert_same_rows(overview, expected.itertuples(index=False))
    for figure in ("coverage", "curves"):
        assert spark.read.parquet(f"{tmp_path}/{figure}").count() == len(samples)


@pytest.mark.parametrize("source", ["mission", "awkward_mission"], indirect=True)
def test_stability_report_matches_reference(spark, source, tmp_path):
    def with_n2(file: ArchiveFile) -> pd.DataFrame:
        df = file.temperatures.dropna(subset="alt_temp")
        temp = df["temp"].to_numpy()
        altitude_m = df["alt_temp"].to_numpy() * 1000
        with np.errstate(all="ignore"):
            gradient = np.gradient(temp, altitude_m) if len(df) > 1 else np.nan
            n2 = (
                (gradient + 3.81 / np.polyval([0.0033, -0.2716, 656.3], temp))
                * 3.81
                / temp
            )
        return df.assign(n2=np.where(np.isfinite(n2), n2, np.nan))

    outbound = [
        file for file in read_valid_files(source, FIRST_RELEASE) if file.leg == "o"
    ]
    samples = pd.concat(map(with_n2, outbound)).query("80 < alt_temp <= 180")
    expected = []
    for bin_top, group in samples.groupby(np.ceil(samples["alt_temp"]).astype(int)):
        count = group["temp"].count()
        mean = group["temp"].mean()
        std = group["temp"].std()
        if count > 10:
            stats = group[["temp", "alt_temp", "n2"]].agg(["mean", "median", "std"]).T
            ratios = (group["n2"] < 0).sum() / count, std / mean
            errors = std / count**0.5, std / count**0.5 / mean
            expected.append(
                (
                    bin_top - 81,
                    bin_top - 0.5,
                    count,
                    *stats.values.flat,
                    *ratios,
                    *errors,
                )
            )

    assert expected
    assert_same_rows(stability_report(spark, source, output=str(tmp_path)), expected)
    assert spark.read.parquet(f"{tmp_path}/locations").count() == len(outbound)


def test_file_limit_selects_first_matching_orbits(spark, awkward_mission, tmp_path):
    decoder, call_count = make_counting_decoder(spark)
    settings = {"pattern": "temp_8*", "file_limit": 3, "decoder": decoder}
    stability_report(spark, awkward_mission, **settings, output=str(tmp_path))
    locations = spark.read.parquet(f"{tmp_path}/locations").select("orbit", "lat_mean")
    assert_same_rows(locations, [(800, 24.5), (801, 25.0), (802, 25.5)])
    assert call_count.value == 3


def test_strict_consolidation_fails_before_writing_samples(
    spark, awkward_mission, tmp_path
):
    with pytest.raises(BadFilesError, match="4 files"):
        archive.consolidate_release(
            spark, awkward_mission, strict=True, output=str(tmp_path)
        )
    assert not (tmp_path / "samples").exists()


def test_rerun_overwrites_output_with_csv_sorted_by_orbit(spark, mission, tmp_path):
    archive.consolidate_release(spark, mission, revision=1, output=str(tmp_path))
    archive.consolidate_release(spark, mission, file_format="csv", output=str(tmp_path))
    written = pd.concat(
        map(pd.read_csv, sorted((tmp_path / "samples").rglob("part-*")))
    )
    assert ",".join(written.columns) == HEADER
    assert written["orbit"].is_monotonic_increasing
    assert len(written) == sum(
        len(file.samples) for file in read_valid_files(mission, FIRST_RELEASE)
    )


def test_idl_save_and_npz_directories_produce_same_samples(spark, tmp_path):
    for suffix, encode in (("npz", npz_bytes), ("sav", idl_save_bytes)):
        release_dir = tmp_path / suffix / "temperatures_v01r00"
        release_dir.mkdir(parents=True)
        (release_dir / f"temp_7out_v01r00 (1).{suffix}").write_bytes(
            encode(make_profile_variables(3, 5))
        )
        (release_dir / f"temp_8in_v01r00.{suffix}").write_bytes(
            encode(make_profile_variables(4, 1))
        )
    idl_samples = archive.consolidate_release(
        spark, f"{tmp_path}/sav", decoder=decode_idl_save
    )
    assert idl_samples.count() == 9
    assert_same_rows(
        idl_samples.drop("path"),
        archive.consolidate_release(spark, f"{tmp_path}/npz").drop("path"),
    )


@pytest.mark.parametrize(
    "pattern", ["*", "temp_7?in.npz", "*(1)*z", "temp_[!7]*", "a+b.npz", "[a"]
)
def test_name_matches_follows_glob_semantics(spark, pattern):
    names = ["temp_71in.npz", "temp_71in.npz\n", "Temp_81in", "temp_8 (1).npz"]
    names += ["a+b.npz", "aab.npz", "[a"]
    files = spark.createDataFrame(
        [(f"temp_9/{name}", name) for name in names], ["path", "name"]
    )
    expected = [(name,) for name in names if fnmatch.fnmatchcase(name, pattern)]
    assert_same_rows(files.where(name_matches(pattern)).select("name"), expected)


def test_files_excluded_by_path_filter_are_not_opened(spark, tmp_path):
    included = tmp_path / "temp_1in 5%+ü.npz"
    excluded = tmp_path / "temp_2in.npz"
    for file in (included, excluded):
        file.write_bytes(npz_bytes(make_profile_variables(2)))
    files = scan_folder(spark, str(tmp_path))
    excluded.unlink()
    (row,) = decode_files(files.where(name_matches(included.name))).collect()
    assert row.path.endswith(str(included)) and row.temp == [150, 153]


def test_empty_file_on_disk_is_listed_audited_and_quarantined(spark, tmp_path, capsys):
    release_dir = tmp_path / "in" / "a b_v01r00"
    source = f"{tmp_path}/in"
    release_dir.mkdir(parents=True)
    size = (release_dir / "temp_7out.npz").write_bytes(
        npz_bytes(make_profile_variables(3, 5))
    )
    (release_dir / "temp_8in.npz").touch()

    listing = archive.release_listing(spark, source)
    assert_same_rows(listing.select("orbit", "size_bytes"), [(7, size), (8, 0)])
    listing.explain("formatted")
    assert "content:binary" not in capsys.readouterr().out
    audit = archive.release_audit(spark, source).select("orbit", "status")
    assert_same_rows(audit, [(7, "ok"), (8, "unreadable")])
    with pytest.raises(BadFilesError, match="1 files"):
        archive.consolidate_release(
            spark, source, strict=True, output=f"{tmp_path}/out"
        )
    assert pd.read_parquet(tmp_path / "out" / "quarantine").reason.tolist() == [
        "unreadable"
    ]


def test_glob_source_lists_only_matching_directories(spark, tmp_path):
    for orbit, folder in enumerate(
        ["a/temps_v01r00", "b/temps_v01r00", "a/temps_v01r01"]
    ):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / f"temp_{orbit}in.npz").write_bytes(
            npz_bytes(make_profile_variables(3, 5))
        )

    source = f"{tmp_path}/*/*_v01r00"
    assert_same_rows(
        archive.release_listing(spark, source).select("orbit"), [(0,), (1,)]
    )
    samples = archive.consolidate_release(spark, source)
    assert_same_rows(samples.select("orbit").distinct(), [(0,), (1,)])


def test_release_rejects_three_digit_version():
    with pytest.raises(ValueError):
        Release(100, 0)
