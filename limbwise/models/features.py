"""Feature vectors that encode the location and time of each sample.

Every feature is bounded and defaults to 0 when its input is null. A linear model on them therefore
gives a finite prediction for any row, and falls back to the altitude profile when the other inputs
are missing.
"""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limbwise.functions.time import SECONDS_PER_DAY

_SOLAR_CYCLE = 11 * 365.25 * SECONDS_PER_DAY


def with_temperature_features(df: DataFrame) -> DataFrame:
    """Add features for altitude and altitude-dependent daily, tidal, seasonal and solar cycles."""
    cyclic_terms = [
        *_harmonics("lst", 24, 1),
        *_harmonics("lat", 360, 2),
        *_harmonics("lon", 360, 3),
        *_harmonics("ls", 360, 1),
        *_harmonics("unixtime", _SOLAR_CYCLE, 1),
    ]
    return _assemble_features(
        df,
        _altitude_hat_basis(95, 230, 10),
        cyclic_terms,
        _altitude_hat_basis(110, 190, 3),
    )


def with_instability_features(df: DataFrame) -> DataFrame:
    """Add features for altitude, latitude and local time."""
    cyclic_terms = [*_harmonics("lst", 24, 2), *_harmonics("lat", 180, 2)]
    return _assemble_features(
        df, _altitude_hat_basis(90, 250, 11), cyclic_terms, ["1D"]
    )


def _harmonics(column: str, period: float, num_harmonics: int) -> list[str]:
    return [
        f"coalesce({trig_func}({column} % {period!r}D * {2 * math.pi * k / period!r}D), 0D)"
        for k in range(1, num_harmonics + 1)
        for trig_func in ("cos", "sin")
    ]


def _altitude_hat_basis(low: float, high: float, num_knots: int) -> list[str]:
    """Return SQL for a piecewise linear basis on evenly spaced knots, constant beyond the ends."""
    position = f"(least(greatest(alt_temp, {low}), {high}) - {low}) * {num_knots - 1} / {high - low}"
    return [f"greatest(1 - abs({position} - {knot}), 0D)" for knot in range(num_knots)]


def _assemble_features(
    df: DataFrame,
    profile_terms: Sequence[str],
    cyclic_terms: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    """Add ``features``: the profile terms, then the product of each cyclic term and each weight."""
    cyclic_exprs = [f"{term} AS _cycle_{i}" for i, term in enumerate(cyclic_terms)]
    weight_exprs = [f"{weight} AS _strength_{j}" for j, weight in enumerate(weights)]
    interactions = [
        f"_cycle_{i} * _strength_{j}"
        for i in range(len(cyclic_terms))
        for j in range(len(weights))
    ]
    features = array_to_vector(
        F.expr(f"array({', '.join([*profile_terms, *interactions])})")
    )
    expanded = df.selectExpr("*", *cyclic_exprs, *weight_exprs)
    return expanded.select(*df.columns, features.alias("features"))
