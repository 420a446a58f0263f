"""Test detection of orbit ranges missing from a release, using synthetic directory trees."""

import random
from itertools import groupby, product

import pytest

from limbwise.plans.archive import release_gaps
from limbwise.sources.archive import Release
from tests.support.compare import assert_same_rows
from tests.support.files import write_files


@pytest.mark.usefixtures("any_limits")
def test_gaps_match_sequential_scan_of_known_orbits(spark, tmp_path):
    rng = random.Random(1)
    revisions = range(3)
    legs = ("in", "out")
    orbits = [*rng.sample(range(1000), 40), 10**18 - 1]
    file_keys = {key for key in product(revisions, legs, orbits) if rng.random() < 0.55}
    files = {
        f"t_v01r0{revision}/temp_{orbit}{leg}": b"x"
        for revision, leg, orbit in file_keys
    }

    expected = []
    for revision, leg in product(revisions, legs):
        known_orbits = sorted(
            {orbit for _, file_leg, orbit in file_keys if file_leg == leg}
        )
        has_file = {
            orbit: (revision, leg, orbit) in file_keys for orbit in known_orbits
        }
        for gap in [
            list(run)
            for exists, run in groupby(known_orbits, has_file.get)
            if not exists
        ]:
            is_enclosed = known_orbits[0] < gap[0] and gap[-1] < known_orbits[-1]
            expected.append(
                (1, revision, leg[0], gap[0], gap[-1], len(gap), is_enclosed)
            )
    assert_same_rows(release_gaps(spark, write_files(tmp_path, files)), expected)


def test_gaps_ignore_invalid_names_empty_files_and_unselected_releases(spark, tmp_path):
    names = [
        *(
            f"t_v01r00/temp_{key}"
            for key in ("1in", "5in", "005in (1)", "8in", "9in", "5out")
        ),
        *("t_v01r01/temp_1in", "elsewhere/t_v01r01/temp_9in", "t_v01r01/temp_8IN"),
        *("t_v02r00/temp_6in", "temp_7in"),
    ]
    root = write_files(
        tmp_path, dict.fromkeys(names, b"x") | {"t_v01r01/temp_5in": b""}
    )
    gaps = release_gaps(spark, root, releases=[Release(1, 0), Release(1, 1)])
    assert_same_rows(gaps, [(1, 1, "i", 5, 8, 2, True), (1, 1, "o", 5, 5, 1, False)])
