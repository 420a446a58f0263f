"""Run any built-in job from the command line. Its keyword arguments become options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from limbwise.catalogue import Job, all_jobs
from limbwise.functions.axes import Axis
from limbwise.functions.bins import Bins, EdgeBins, LinearBins
from limbwise.functions.physics import GravityModel, constant_gravity, gravity_at_height
from limbwise.operators.grids import GridLayout
from limbwise.session import build_session
from limbwise.sources.archive import Release
from limbwise.sources.idl_save import decode_idl_save
from limbwise.sources.npz import decode_npz
from limbwise.sources.payload import Decoder


def _parse_integers(text: str, separator: str = ",") -> tuple[int, ...]:
    return tuple(map(int, text.split(separator)))


def _parse_floats(text: str) -> tuple[float, ...]:
    return tuple(map(float, text.split(",")))


def _parse_bins(text: str) -> Bins:
    start, stop, step = text.split(",")
    if step.startswith("log:"):
        return EdgeBins.geometric(
            float(start), float(stop), int(step.removeprefix("log:"))
        )
    return LinearBins.stepped(float(start), float(stop), float(step))


def _axis(text: str) -> Axis:
    column, bins = text.split(",", 1)
    return Axis(column, _parse_bins(bins))


def _parse_centres(text: str) -> int | tuple[int, ...]:
    return (
        int(text.removeprefix("every:"))
        if text.startswith("every:")
        else _parse_integers(text)
    )


def _make_choice_parser(**choices: object) -> tuple[str, Callable[[str], object]]:
    def parse_choice(text: str) -> object:
        if text not in choices:
            raise argparse.ArgumentTypeError(f"choose from {', '.join(choices)}")
        return choices[text]

    return "|".join(choices), parse_choice


# Maps each parameter type to its command-line metavar and parser function.
_ARGUMENT_PARSERS: dict[object, tuple[str, Callable[[str], object]]] = {
    int: ("N", int),
    int | None: ("N", int),
    float: ("X", float),
    str: ("TEXT", str),
    str | None: ("PATH", str),
    range: ("START,STOP,STEP", lambda text: range(*_parse_integers(text))),
    tuple[int, int]: ("LOW,HIGH", _parse_integers),
    tuple[int, int] | None: ("LOW,HIGH", _parse_integers),
    tuple[float, float]: ("LOW,HIGH", _parse_floats),
    tuple[float, float] | None: ("LOW,HIGH", _parse_floats),
    int | Sequence[int]: ("N,...|every:N", _parse_centres),
    Sequence[int]: ("N,...", _parse_integers),
    Sequence[str]: ("NAME,...", lambda text: text.split(",")),
    Sequence[tuple[int, int]]: (
        "YYYY-MM,...",
        lambda text: [_parse_integers(month, "-") for month in text.split(",")],
    ),
    Mapping[str, str]: (
        "NEW=STORED,...",
        lambda text: dict(pair.split("=") for pair in text.split(",")),
    ),
    Bins: ("START,STOP,STEP|log:N", _parse_bins),
    Axis: ("COLUMN,START,STOP,STEP|log:N", _axis),
    Release: ("VERSION,REVISION", lambda text: Release(*_parse_integers(text))),
    Sequence[Release]: (
        "VERSION.REVISION,...",
        lambda text: [
            Release(*_parse_integers(release, ".")) for release in text.split(",")
        ],
    ),
    Decoder: _make_choice_parser(npz=decode_npz, sav=decode_idl_save),
    GravityModel: _make_choice_parser(
        constant=constant_gravity, height=gravity_at_height
    ),
}


def build_parser(
    jobs: Mapping[str, Job] | None = None, program: str = "limbwise"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to the atmospheric profile jobs."""
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "source", help="a folder of input tables, or the input itself"
        )
        command.add_argument(
            "--show", type=int, default=5, metavar="N", help="rows to preview"
        )
        command.add_argument(
            "--save", metavar="PATH", help="a new Parquet folder for the result"
        )
        command.set_defaults(job=job)
        for param_name, annotation in _get_job_parameter_types(job).items():
            option = f"--{param_name.replace('_', '-')}"
            if annotation is bool:
                command.add_argument(option, action="store_true")
            else:
                metavar, parse = _ARGUMENT_PARSERS[annotation]
                command.add_argument(
                    option, metavar=metavar, type=parse, default=argparse.SUPPRESS
                )
    return parser


def main(
    arguments: Sequence[str] | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> None:
    """Run the selected job and preview its result."""
    parser = parser or build_parser()
    options = vars(parser.parse_args(arguments))
    job, source, show, save = (
        options.pop(name) for name in ("job", "source", "show", "save")
    )
    if layout_param := inspect.signature(job).parameters.get("layout"):
        overrides = {
            name: options.pop(name)
            for name in _get_layout_parameter_types()
            if name in options
        }
        try:
            options["layout"] = dataclasses.replace(layout_param.default, **overrides)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("limbwise").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, source, **options)
    if save:
        result_df.write.parquet(save)
        result_df = spark.read.parquet(save)
    result_df.show(show)


def _get_job_parameter_types(job: Job) -> dict[str, object]:
    """Return a job's keyword-only parameter types, expanding a grid layout into its fields."""
    params = inspect.signature(job).parameters.values()
    types = {
        param.name: param.annotation
        for param in params
        if param.kind is param.KEYWORD_ONLY
    }
    return _get_layout_parameter_types() | types if types.pop("layout", None) else types


def _get_layout_parameter_types() -> dict[str, object]:
    return {field.name: field.type for field in dataclasses.fields(GridLayout)}
