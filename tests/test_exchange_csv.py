"""Test reading and writing CSV files on disk. The malformed lines are synthetic."""

from pathlib import Path

from limbwise.operators.grids import GridLayout
from limbwise.plans.cross_sections import cross_section, cross_section_from_csv
from limbwise.plans.exchange import csv_rejects, export_samples_csv, load_samples_csv
from limbwise.plans.windows import sliding_window_profiles
from limbwise.sources.exchange_csv import HEADER, scan_lines
from tests.support.compare import assert_same_rows
from tests.support.tables import MARCH_2015, profile, write_tables

VALID_LINE = "120.5,150,1e-3,,nan,-inf,1425168000,,,7,i,2015-03-01 00:00:00"


def test_export_writes_header_empty_nulls_and_full_precision(spark, tmp_path):
    edge_values = {"temp": 5e-324, "pressure": 1.7976931348623157e308, "lat": 0.1 + 0.2}
    rows = profile(7, alt_temp=float("nan"), unixtime=MARCH_2015 + 0.5, **edge_values)
    source = write_tables(tmp_path / "in", samples=rows)
    output = str(tmp_path / "out")

    round_tripped = export_samples_csv(spark, source, output=output)
    assert round_tripped.select(*edge_values).first().asDict() == edge_values
    (file,) = Path(output).glob("*.csv")
    header, line = file.read_text().splitlines()
    assert header == HEADER
    assert line.startswith(",") and line.endswith(",,,7,i,2015-03-01 00:00:00.500000")


def test_cross_section_is_unchanged_after_csv_export_and_reload(
    spark, mission, tmp_path
):
    layout = GridLayout(x="lat")
    expected = cross_section(spark, mission, layout=layout)
    export_samples_csv(spark, mission, output=f"{tmp_path}/csv")
    assert_same_rows(cross_section_from_csv(spark, f"{tmp_path}/csv"), expected)
    load_samples_csv(spark, f"{tmp_path}/csv", output=f"{tmp_path}/loaded")
    assert_same_rows(
        cross_section(spark, f"{tmp_path}/loaded/samples", layout=layout), expected
    )


def test_analysis_accepts_csv_export_or_plain_parquet_directory(
    spark, mission, tmp_path
):
    expected = sliding_window_profiles(spark, mission)
    export_samples_csv(spark, mission, output=f"{tmp_path}/csv")
    spark.read.parquet(f"{mission}/samples.parquet").write.parquet(f"{tmp_path}/plain")
    for name in ("csv", "plain"):
        assert_same_rows(sliding_window_profiles(spark, f"{tmp_path}/{name}"), expected)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 1)
    expected = []
    for name, count in (("a.csv", 900), ("b.csv", 3), ("c.csv", 40)):
        lines = ["" if i % 7 == 3 else f"{name}{i}" for i in range(count)]
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        expected += [
            (name, line_no, line) for line_no, line in enumerate(lines, start=1)
        ]
    actual = [
        (Path(file).name, *rest)
        for file, *rest in scan_lines(spark, str(tmp_path)).collect()
    ]
    assert_same_rows(actual, expected)


def test_reject_reason_is_first_failed_validation(spark, tmp_path, caplog):
    reasons = {
        "": "blank",
        VALID_LINE + ",": "field_count",
        VALID_LINE.replace("150", "***").replace(",i,", ",x,"): "bad_number",
        VALID_LINE.replace(",i,", ",I,").replace("-03-", "-13-"): "bad_key",
        VALID_LINE.replace("03-01", "02-29"): "bad_datetime",
    }
    file = tmp_path / "export.csv"
    file.write_text("\n".join([HEADER, *reasons, VALID_LINE, HEADER]))

    assert_same_rows(
        csv_rejects(spark, str(file)).select("line", "reason"), reasons.items()
    )
    assert load_samples_csv(spark, str(file)).count() == 1
    assert "5 lines were rejected" in caplog.text
