import pytest

from limbwise.catalogue import all_jobs
from limbwise.cli import build_parser, main
from limbwise.functions.axes import ALTITUDE_3KM, Axis
from limbwise.functions.bins import EdgeBins
from limbwise.operators.grids import GridLayout
from limbwise.plans.cross_sections import cross_section
from limbwise.sources.archive import Release
from limbwise.sources.idl_save import decode_idl_save
from tests.support.compare import assert_same_rows


def test_help_lists_all_jobs():
    assert set(all_jobs()) <= set(build_parser().format_help().split())


@pytest.mark.parametrize(
    ("job", "option", "text", "value"),
    [
        ("stability_report", "release", "2,1", Release(2, 1)),
        ("stability_report", "decoder", "sav", decode_idl_save),
        ("bin_summary", "axis", "alt_temp,100,200,3", ALTITUDE_3KM),
        (
            "bin_summary",
            "axis",
            "pressure,1,100,log:2",
            Axis("pressure", EdgeBins((1, 10, 100))),
        ),
        ("centred_window_profiles", "centres", "1700", (1700,)),
        ("centred_window_profiles", "centres", "every:50", 50),
        ("coverage_points", "months", "2015-02,2016-12", [(2015, 2), (2016, 12)]),
        ("select_orbit_range", "columns", "t=temp", {"t": "temp"}),
        ("regrid_profiles", "grid", "100,200,5", range(100, 200, 5)),
    ],
)
def test_parses_options_into_typed_values(job, option, text, value):
    assert (
        getattr(build_parser().parse_args([job, "in", f"--{option}", text]), option)
        == value
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["cross_section", "in", "--x", "height"],
        ["bin_summary", "in", "--gravity", "moon"],
    ],
)
def test_invalid_choice_error_lists_valid_choices(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "choose from" in capsys.readouterr().err


def test_job_runs_with_defaults_and_cli_overrides(spark, mission, tmp_path, capsys):
    options = ["--x", "lat", "--orbits", "700,1000", "--output", f"{tmp_path}/grid"]
    main(["cross_section_pressure", mission, *options, "--save", f"{tmp_path}/plain"])

    layout = GridLayout(x="lat", y="pressure", orbits=(700, 1000))
    expected = cross_section(spark, mission, layout=layout)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/grid"), expected)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/plain"), expected)
    assert "temp_mean" in capsys.readouterr().out
