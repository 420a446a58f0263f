"""Compare jobs with pandas/NumPy references that share no formulas with the library or its SQL."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from limbwise.catalogue import all_jobs
from limbwise.schema import MEASURES
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    read_exports_as_pandas,
    read_samples_as_pandas,
    with_bin,
)

PROFILE = ["orbit", "leg"]
SAMPLE = ["orbit", "leg", "level"]
CELL = ["x_bin", "y_bin"]
ONE_KM = np.arange(80, 300)
TWO_KM = np.arange(95, 230, 2)
THREE_KM = np.arange(100, 200, 3)
COLUMN_RANGES = {
    "lon": (0, 360),
    "lat": (-90, 90),
    "lst": (0, 24),
    "ls": (0, 360),
    "sza": (0, 180),
}


@pytest.fixture(scope="module")
def samples(mission):
    geometry = pd.read_parquet(f"{mission}/profile_geometry.parquet").drop_duplicates(
        PROFILE
    )
    df = (
        read_samples_as_pandas(mission)
        .merge(geometry, "left")
        .sort_values(SAMPLE, ignore_index=True)
    )
    times = pd.to_datetime(df.unixtime, unit="s").dt
    return df.assign(year=times.year, month=times.month, day=times.date)


@pytest.fixture(scope="module")
def distinct(samples):
    return samples.drop_duplicates(SAMPLE)


@pytest.fixture
def check(spark, mission):
    """Return a helper that compares each job output column with the same-named expected column."""

    def assert_job_matches(job: str, expected: pd.DataFrame, **settings) -> None:
        actual = all_jobs()[job](spark, mission, **settings)
        int_dtypes = {
            name: "Int64" for name, dtype in actual.dtypes if dtype in ("int", "bigint")
        }
        aligned = expected[actual.columns].astype(int_dtypes).astype(object)
        assert len(aligned)
        expected_rows = aligned.where(aligned.notna(), None).itertuples(index=False)
        assert_same_rows(actual, expected_rows, tolerance=1e-7)

    return assert_job_matches


def with_ten_bins(df, column, bin_column):
    return with_bin(df, np.linspace(*COLUMN_RANGES[column], 11), column, bin_column)


def summarize_groups(df, *keys, value="temp", altitude="alt_temp"):
    aggregations = {
        f"{value}_{stat}": (value, stat) for stat in ("count", "mean", "std", "median")
    }
    return df.groupby(list(keys), as_index=False).agg(
        **aggregations, alt_mean=(altitude, "mean")
    )


def gravity(kilometres):
    return 6.67408e-11 * 6.4171e23 / (3_396_200 + 1000 * kilometres) ** 2


def with_n2(df, by, temp="temp_mean", altitude="alt_mean", gravity=gravity):
    gradients = pd.Series(np.nan, df.index)
    for _, group in df.dropna(subset=altitude).groupby(by):
        if len(group) > 1:
            with np.errstate(all="ignore"):
                gradients[group.index] = np.gradient(
                    group[temp], 1000 * group[altitude]
                )
    g = gravity(df[altitude])
    cp = np.polyval([0.0033, -0.2716, 656.3], df[temp])
    n2 = (gradients + g / cp) * g / df[temp]
    return df.assign(n2=n2.where(np.isfinite(n2)))


def vertical_edges(samples, y):
    if y == "pressure":
        return np.geomspace(
            samples.pressure[samples.pressure > 0].min(), samples.pressure.max(), 6
        )
    edges = samples.alt_temp.min() + 5 * np.arange(1000)
    return edges[edges < samples.alt_temp.max()]


def bin_midpoints(edges, bins):
    return bins.map(pd.Series((edges[:-1] + edges[1:]) / 2))


def cells(samples, x="lon", y="alt_temp"):
    edges = vertical_edges(samples, y)
    df = with_bin(
        with_ten_bins(samples.dropna(subset="temp"), x, "x_bin"), edges, y, "y_bin"
    )
    grid = with_n2(summarize_groups(df, *CELL), "x_bin").assign(x_axis=x, y_axis=y)
    x_mid = bin_midpoints(np.linspace(*COLUMN_RANGES[x], 11), grid.x_bin)
    return grid.assign(x_mid=x_mid, y_mid=bin_midpoints(edges, grid.y_bin))


def expand_sliding_windows(samples, df):
    """Repeat each row for every observed anchor whose range of 20 orbit numbers contains it."""
    shifted = pd.concat(df.assign(anchor=df.orbit - offset) for offset in range(20))
    return shifted.merge(
        samples[PROFILE].drop_duplicates().rename(columns={"orbit": "anchor"})
    )


def test_cross_sections(check, samples):
    check("cross_section", cells(samples))
    check("cross_section_pressure", cells(samples, "lst", "pressure"))
    axis_pairs = [
        (x, y) for x in ("lon", "lat", "lst") for y in ("alt_temp", "pressure")
    ]
    check(
        "cross_section_all_axes",
        pd.concat(cells(samples, *pair) for pair in axis_pairs),
    )
    check(
        "cross_section_solar_axes", pd.concat(cells(samples, x) for x in ("ls", "sza"))
    )


def test_marginals(check, samples):
    edges = vertical_edges(samples, "alt_temp")
    df = with_bin(samples.dropna(subset=["temp", "lon"]), edges, name="y_bin")
    marginal = with_n2(summarize_groups(df, "y_bin").assign(whole=0), "whole")
    marginal["y_mid"] = bin_midpoints(edges, marginal.y_bin)
    check("marginal_profile", marginal)
    spreads = (
        cells(samples)
        .groupby("y_bin")
        .temp_std.agg(cell_count="count", mean_cell_std="mean")
    )
    joined = marginal.join(spreads, "y_bin").fillna({"cell_count": 0})
    joined = joined.eval(
        "overall_std = temp_std\nexcess_std = temp_std - mean_cell_std"
    )
    check("excess_spread", joined)


def test_figure_tables(check, samples):
    grid = cells(samples)
    xs, ys = (grid[[f"{axis}_bin", f"{axis}_mid"]].drop_duplicates() for axis in "xy")
    check("mesh_grid", xs.merge(ys, "cross").merge(grid, "left"))

    def assign_band(values, low, high, count):
        return pd.cut(
            values, np.linspace(low, high, count + 1), labels=False, include_lowest=True
        )

    bands = grid.assign(
        mean_band=assign_band(grid.temp_mean, 90, 300, 20),
        std_band=assign_band(grid.temp_std, 0, 80, 15),
        n2_band=assign_band(grid.n2 * 1e4, 0, 2.5, 15),
        count_band=assign_band(grid.temp_count, 0, grid.temp_count.max(), 15),
    )
    check("contour_bands", bands)
    curves = grid.assign(
        curve=(grid.x_bin.rank(method="dense") - 1) / 3, n2_scaled=grid.n2 * 1e4
    )
    check("strided_columns", curves[curves.curve % 1 == 0])
    matrix = (
        cells(samples, y="pressure")
        .pivot(index=["x_bin", "x_mid"], columns="y_bin")
        .temp_mean
    )
    check("pivot_grid", matrix.reindex(columns=range(5)).add_prefix("y").reset_index())


def test_mean_profiles(check, samples):
    all_bins = pd.DataFrame({"leg": ["i", "o"]}).merge(
        pd.DataFrame({"bin": range(219)}), "cross"
    )
    complete = all_bins.merge(
        summarize_groups(with_bin(samples, ONE_KM), "leg", "bin"), "left"
    )
    complete = complete.fillna({"temp_count": 0}).eval("""bin_mid = bin + 80.5
        relative_spread = temp_std / temp_mean
        standard_error = temp_std / temp_count ** 0.5
        relative_error = standard_error / temp_mean""")
    check("complete_binned_profile", complete)

    df = with_bin(samples.dropna(subset="temp"), TWO_KM)
    by_leg = with_ten_bins(df, "lat", "lat_bin").groupby("leg")
    leg_summaries = [summarize_groups(group, "lat_bin", "bin") for _, group in by_leg]
    joined = pd.merge(*leg_summaries, on=["lat_bin", "bin"], suffixes=("_in", "_out"))
    joined = joined.eval(
        "bin_mid = 96.0 + 2 * bin\nmean_difference = temp_mean_in - temp_mean_out"
    )
    check("leg_comparison", joined)

    keys = ["year", "month", "leg", "bin"]
    monthly = summarize_groups(df, *keys).eval("bin_mid = 96.0 + 2 * bin")
    temps = df.groupby(keys).temp
    monthly["temp_q1"], monthly["temp_q3"] = (
        temps.quantile(q).values for q in (0.25, 0.75)
    )
    check("monthly_mean_profiles", monthly.query("temp_count >= 10"))


def test_monthly_changes(check, samples):
    df = with_bin(samples.dropna(subset="temp"), ONE_KM)
    months = [
        (key, summarize_groups(group, "bin"))
        for key, group in df.groupby(["year", "month"])
    ]
    changes = pd.concat(
        curr.merge(
            prev.rename(columns=lambda c: c.replace("temp", "previous")), "outer", "bin"
        )
        .fillna({"temp_count": 0, "previous_count": 0})
        .assign(
            year=key[0],
            month=key[1],
            previous_year=prev_key[0],
            previous_month=prev_key[1],
        )
        for (prev_key, prev), (key, curr) in zip(months, months[1:])
    )
    check("monthly_changes", changes.eval("mean_change = temp_mean - previous_mean"))


def test_windows(check, samples, mission):
    inbound = samples.query("leg == 'i'")
    windows = summarize_groups(
        expand_sliding_windows(samples, with_bin(inbound, TWO_KM)), "anchor", "bin"
    )
    windows = windows.query("temp_count >= 10")
    windows = windows.eval("bin_mid = 96.0 + 2 * bin\nfirst_orbit = anchor")
    check("sliding_window_profiles", windows)
    check("leading_window_profile", windows[windows.anchor == inbound.orbit.min()])

    stats = inbound.groupby(PROFILE).temp.agg(
        row_count="size", temp_min="min", temp_max="max"
    )
    members = expand_sliding_windows(samples, stats.reset_index())
    members["window_orbits"] = members.groupby("anchor").orbit.transform("size")
    check("sliding_window_members", members)

    def summarize(df, key):
        derived = "bin_mid = 101.5 + 3 * bin\nrelative_spread = temp_std / temp_mean"
        return (
            summarize_groups(with_bin(df, THREE_KM), key, "bin")
            .query("temp_count > 5")
            .eval(derived)
        )

    centred = inbound.assign(centre=(inbound.orbit + 25) // 50 * 50)
    check(
        "centred_window_profiles",
        summarize(centred.query("abs(orbit - centre) < 25"), "centre"),
    )
    requests = pd.read_parquet(f"{mission}/orbit_windows.parquet")
    matched = samples[[*PROFILE, "alt_temp", "temp"]].merge(requests)
    matched = matched[(matched.orbit - matched.centre).abs() < matched.width // 2]
    check("requested_window_profiles", summarize(matched, "window_id"))

    runs = samples.groupby("leg").orbit.transform(
        lambda orbits: (orbits.diff() >= 20).cumsum()
    )
    runs = samples.groupby(["leg", runs]).agg(
        first_orbit=("orbit", "min"),
        last_orbit=("orbit", "max"),
        orbit_count=("orbit", "nunique"),
        row_count=("orbit", "size"),
        lat_min=("lat", "min"),
        lat_max=("lat", "max"),
    )
    check("observing_runs", runs.reset_index("leg"))


def test_stability(check, samples, distinct):
    df = with_n2(distinct.dropna(subset="alt_temp"), PROFILE, "temp", "alt_temp")
    df["unstable"] = df.n2 < 0
    windows = expand_sliding_windows(samples, with_bin(df, TWO_KM)).groupby(
        ["leg", "anchor", "bin"]
    )
    windows = windows.agg(
        temp_count=("temp", "count"), n2_mean=("n2", "mean"), n=("unstable", "sum")
    )
    windows = windows.reset_index().eval("unstable_fraction = n / temp_count")
    check("sliding_stability", windows.query("temp_count >= 10"))

    layers = df.assign(layer=(~df.unstable).cumsum()).query("unstable")
    layers = layers.groupby([*PROFILE, "layer"], as_index=False).agg(
        first_level=("level", "min"),
        last_level=("level", "max"),
        sample_count=("level", "size"),
        alt_min=("alt_temp", "min"),
        alt_max=("alt_temp", "max"),
        n2_min=("n2", "min"),
    )
    check("unstable_layers", layers)


@pytest.mark.parametrize(
    ("value", "orbits"), [("temp", None), ("pressure", (700, 800))]
)
def test_bin_summary(check, distinct, value, orbits):
    df = distinct[distinct.orbit.between(*orbits, "neither")] if orbits else distinct
    df = with_bin(with_n2(df, PROFILE, "temp", "alt_temp", lambda _: 3.81), ONE_KM)
    bins = df.assign(alt=df.alt_temp, unstable=df.n2 < 0).groupby("bin")
    summary = bins[[value, "alt", "n2"]].agg(["count", "mean", "median", "std"])
    summary.columns = summary.columns.map("_".join)
    summary["unstable_fraction"] = bins.unstable.sum() / bins.temp.count()
    summary = (
        summary.reset_index().eval("bin_mid = bin + 80.5").query(f"{value}_count > 0")
    )
    check("bin_summary", summary, value=value, orbits=orbits)


def test_waves(check, samples, distinct):
    def with_perturbation(df):
        df = with_bin(df.dropna(subset="temp"), np.arange(115, 180))
        means = df.groupby("bin").temp.transform("mean")
        return df.assign(bin_mean=means, perturbation=df.temp / means - 1)

    check("relative_perturbation", with_perturbation(distinct))
    february = with_perturbation(distinct.query("year == 2015 and month == 2"))
    check("relative_perturbation", february, months=[(2015, 2)])
    ranked = with_perturbation(distinct)
    ranked["place"] = (-ranked.perturbation.abs()).groupby(ranked.bin).rank("first")
    check("extreme_perturbations", ranked.query("place <= 10"))

    local = []
    for _, df in with_bin(distinct.dropna(subset="temp"), THREE_KM).groupby(
        ["leg", "bin"]
    ):
        in_window = np.abs(df.orbit.values - df.orbit.values[:, None]) < 25
        means = in_window @ df.temp.values / in_window.sum(axis=1)
        local.append(
            df.assign(background_count=in_window.sum(axis=1), background_mean=means)
        )
    local = pd.concat(local).eval("perturbation = temp / background_mean - 1")
    check("local_perturbations", local.query("background_count > 5"))

    df = with_ten_bins(
        with_bin(samples.dropna(subset="temp"), THREE_KM), "lat", "lat_bin"
    )
    means = with_n2(
        summarize_groups(df, "lat_bin", "bin").query("temp_count > 5"), "lat_bin"
    )
    energy = (
        (gravity(means.alt_mean) * means.temp_std / means.temp_mean) ** 2 / means.n2 / 2
    )
    check("wave_energy", means.assign(energy=energy.where(means.n2 > 0)))


def test_climatology(check, samples):
    df = with_bin(samples.dropna(subset=["temp", "ls", "lat"]), TWO_KM)
    for column in ("ls", "lat"):
        overall = df.assign(**{f"{column}_bin": -1})
        df = pd.concat(
            [with_ten_bins(df, column, f"{column}_bin"), overall], ignore_index=True
        )
    keys = ["ls_bin", "lat_bin", "bin"]
    counts = df.drop_duplicates(keys + PROFILE).groupby(keys).size()
    check(
        "seasonal_climatology",
        summarize_groups(df, *keys).assign(profile_count=counts.values),
    )

    df = df.query("ls_bin >= 0 and lat_bin >= 0").drop_duplicates(SAMPLE)
    temps = df.groupby(keys).temp
    scored = df.assign(expected=temps.transform("mean"))[temps.transform("size") >= 10]
    anomalies = scored.eval("square = (temp - expected) ** 2").groupby(
        PROFILE, as_index=False
    )
    anomalies = anomalies.agg(
        sample_count=("temp", "size"),
        temp_mean=("temp", "mean"),
        expected_mean=("expected", "mean"),
        square=("square", "mean"),
    )
    check("profile_anomalies", anomalies.eval("rms_departure = square ** 0.5"))

    binned = with_ten_bins(with_ten_bins(samples, "lat", "lat_bin"), "lst", "lst_bin")
    coverage = binned.groupby(
        ["year", "month", "leg", "lat_bin", "lst_bin"], as_index=False
    ).agg(
        sample_count=("day", "size"),
        profile_count=("orbit", "nunique"),
        day_count=("day", "nunique"),
    )
    check("coverage_map", coverage)


def test_per_profile_jobs(check, samples, distinct):
    def summarize_profile(group):
        deduped = group.drop_duplicates("level")
        step_signs = set(np.sign(deduped.alt_temp.dropna().diff().dropna()))
        out_of_range = [
            deduped[c].notna() & ~deduped[c].between(*COLUMN_RANGES[c])
            for c in ("lon", "lat", "lst")
        ]
        return {
            "level_count": len(deduped),
            "repeated_rows": len(group) - len(deduped),
            "lost_levels": np.ptp(deduped.level) + 1 - len(deduped),
            "missing_temps": (deduped.alt_temp.notna() & deduped.temp.isna()).sum(),
            "nonpositive_levels": ((deduped.temp <= 0) | (deduped.pressure <= 0)).sum(),
            "misplaced_levels": np.any(out_of_range, axis=0).sum(),
            "direction": {(): "short", (1,): "up", (-1,): "down"}.get(
                tuple(step_signs), "mixed"
            ),
            "lat_mean": deduped.lat.mean(),
            "lst_mean": deduped.lst.mean(),
            **group.iloc[0][PROFILE],
        }

    profiles = pd.DataFrame(
        summarize_profile(group) for _, group in samples.groupby(PROFILE)
    )
    check("profile_quality", profiles)
    check("profile_location", profiles)

    valid = distinct.dropna(subset="alt_temp").query("temp > 0")
    alts = valid.groupby(PROFILE).alt_temp
    is_interior = valid.alt_temp.between(
        alts.transform("min"), alts.transform("max"), "neither"
    )
    sorted_by_temp = valid.assign(interior=is_interior).sort_values(
        ["temp", "alt_temp", "level"]
    )
    check("coldest_levels", sorted_by_temp.drop_duplicates(PROFILE))

    fits = [
        (*key, len(group), np.polyfit(group.alt_den, np.log(group.density), 1)[0])
        for key, group in distinct.dropna(subset="alt_den")
        .query("density > 0")
        .groupby(PROFILE)
        if group.alt_den.nunique() >= 10
    ]
    fits = pd.DataFrame(fits, columns=[*PROFILE, "sample_count", "slope"])
    check(
        "density_scale_heights",
        fits.assign(scale_height=-1 / fits.slope[fits.slope < -1e-9]),
    )


def test_extracts(check, samples, distinct):
    ordered = samples.assign(orbit_position=samples.index + 1)
    ordered["alt_position"] = samples.alt_temp.rank(method="first", na_option="bottom")
    check("sort_samples", ordered)
    in_range = samples.query("leg == 'o' and 700 < orbit < 1000")
    check("select_orbit_range", in_range.rename(columns={"alt_temp": "alt"}))
    flagged = samples.assign(complete=samples[list(MEASURES)].notna().all(axis=1))
    check("drop_incomplete", flagged.dropna(subset=["temp", "lon", "alt_temp"]))

    ranked = samples.assign(profile_rank=samples.groupby("leg").orbit.rank("dense"))
    check("first_profiles", ranked.query("leg == 'o' and profile_rank <= 30"))
    orbit_ranks = (
        ranked.query("leg == 'i' and profile_rank <= 50").groupby("orbit").profile_rank
    )
    check(
        "first_orbits",
        orbit_ranks.agg(orbit_rank="first", row_count="size").reset_index(),
    )

    numeric_df = samples[["orbit", *MEASURES]].astype(float)
    extents = numeric_df.agg(["count", "min", "max"]).T.rename_axis("column_name")
    extents.columns = ["value_count", "min_value", "max_value"]
    extents["missing_count"] = numeric_df.isna().sum()
    extents["min_positive"] = numeric_df[numeric_df > 0].min()
    check("sample_extents", extents.reset_index())

    in_months = (samples.year * 100 + samples.month).isin([201502, 201601])
    check("coverage_points", samples[in_months].dropna(subset=["lst", "lat"]))
    track = distinct.query("leg == 'i'").dropna(subset=["alt_temp", "lat", "lon"])
    track = track.assign(point=track.groupby("orbit").alt_temp.rank("first") - 1)
    check("ground_tracks", track)
    check("ground_tracks", track.query("700 < orbit < 800"), orbits=(700, 800))


def test_bin_labels(check, samples, distinct):
    def assign_bin(column, edges, **options):
        return pd.cut(distinct[column], edges, labels=False, **options)

    coord_bins = {
        f"{name}_bin": assign_bin(name, np.linspace(*COLUMN_RANGES[name], 11))
        for name in COLUMN_RANGES
    }
    fixed_labels = distinct.assign(alt_bin=assign_bin("alt_temp", TWO_KM), **coord_bins)
    edge_exprs = (
        "alt_lo = 95.0 + 2 * alt_bin\nalt_mid = alt_lo + 1\nalt_hi = alt_lo + 2"
    )
    check("fixed_bin_labels", fixed_labels.eval(edge_exprs))

    alt_edges = vertical_edges(samples, "alt_temp")
    pressure_edges = vertical_edges(samples, "pressure")
    data_labels = distinct.assign(
        alt_bin=assign_bin("alt_temp", alt_edges),
        alt_mid=lambda df: bin_midpoints(alt_edges, df.alt_bin),
        covering_bin=assign_bin(
            "alt_temp", [*alt_edges, alt_edges[-1] + 5], include_lowest=True
        ),
        pressure_bin=assign_bin("pressure", pressure_edges),
        pressure_mid=lambda df: bin_midpoints(pressure_edges, df.pressure_bin),
    )
    check("data_bin_labels", data_labels)


@pytest.fixture(scope="module")
def delivered(mission):
    """Explode the profile feed into one row per array position, including redeliveries."""
    records = []
    for delivery in pq.read_table(f"{mission}/profile_feed.parquet").to_pylist():
        levels = pd.DataFrame(
            {name: pd.Series(delivery[name], dtype=float) for name in MEASURES}
        )
        keys = {name: delivery[name] for name in ("delivery_id", *PROFILE, "revision")}
        rows = levels.where(np.isfinite).to_dict("records")
        records += [{**keys, "level": level, **row} for level, row in enumerate(rows)]
    return pd.DataFrame(records, dtype=object)


def test_flatten_profiles(spark, mission, delivered):
    deduped = delivered.drop_duplicates(["delivery_id", "level"])
    expected = []
    for row in deduped[["delivery_id", *SAMPLE, "revision", *MEASURES]].itertuples(
        index=False
    ):
        time = (
            None
            if np.isnan(row.unixtime)
            else datetime(1970, 1, 1) + timedelta(0, row.unixtime)
        )
        expected.append((*row, time, time and time.year, time and time.month))
    assert_same_rows(all_jobs()["flatten_profiles"](spark, mission), expected)


def test_union_samples(spark, mission, delivered):
    tables = {
        "samples": read_samples_as_pandas(mission),
        "sample_lines": read_exports_as_pandas(mission)[0].assign(level=None),
        "profile_feed": delivered,
    }
    expected = [
        (name, *row)
        for name, table in tables.items()
        for row in table[[*SAMPLE, *MEASURES]].itertuples(index=False)
    ]
    assert_same_rows(all_jobs()["union_samples"](spark, mission), expected)


def test_retrieval_bias(spark, mission, distinct):
    retrieved = all_jobs()["temperature_from_density"](spark, mission).toPandas()
    keys = ["leg", "bin", "orbit"]
    reported = with_bin(distinct, THREE_KM).groupby(keys).temp.mean()
    error = (
        with_bin(retrieved, THREE_KM, "alt_den").groupby(keys).temp_retrieved.mean()
        - reported
    )
    pairs = pd.DataFrame(
        {"temp": reported, "error": error, "square": error**2}
    ).dropna()
    expected = [
        (
            leg,
            bin_index,
            101.5 + 3 * bin_index,
            len(group),
            *group.mean() ** [1, 1, 0.5],
        )
        for (leg, bin_index), group in pairs.groupby(["leg", "bin"])
    ]
    assert_same_rows(all_jobs()["retrieval_bias"](spark, mission), expected)
