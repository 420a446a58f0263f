"""Gravity, specific heat and static stability in the upper atmosphere of Mars, in SI units."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from limbwise.functions.numbers import ColumnOrName, as_column

# Physical constants, and the planet's mass, radius and nominal gravity.
GRAVITATIONAL_CONSTANT = 6.67408e-11  # m^3 / (kg s^2)
BOLTZMANN_CONSTANT = 1.38064852e-23  # J / K
ATOMIC_MASS_UNIT = 1.660539040e-27  # kg
PLANET_MASS = 6.4171e23  # kg
PLANET_RADIUS = 3_396_200.0  # m
NOMINAL_GRAVITY = 3.81  # m / s^2

# Coefficients of T^2, T and 1 in the specific heat (Magalhaes et al. 1999).
SPECIFIC_HEAT_COEFFICIENTS = (0.0033, -0.2716, 656.3)

METRES_PER_KM = 1000.0

# Squared buoyancy frequencies are conventionally displayed in units of 1e-4 / s^2.
N2_DISPLAY_SCALE = 1e4

GravityModel = Callable[[Column], Column]


class Point(NamedTuple):
    """A value at a given height. A null height marks a missing point."""

    height: Column
    value: Column


def km_to_metres(kilometres: ColumnOrName) -> Column:
    """Convert an altitude from km (the stored unit) to m."""
    return as_column(kilometres) * METRES_PER_KM


def gravity_at_height(height: Column) -> Column:
    """Compute gravity in m/s^2 from the inverse square of the distance to the planet's centre."""
    distance = height + PLANET_RADIUS
    return F.try_divide(
        F.lit(GRAVITATIONAL_CONSTANT * PLANET_MASS), distance * distance
    )


def constant_gravity(_height: Column) -> Column:
    """Return the nominal gravity at any height. It is about 10% above the true value at 120 km."""
    return F.lit(NOMINAL_GRAVITY)


def specific_heat(temperature: ColumnOrName) -> Column:
    """Compute the specific heat at constant pressure, in J/(kg K)."""
    quadratic, linear, constant = SPECIFIC_HEAT_COEFFICIENTS
    temperature = as_column(temperature)
    return (temperature * quadratic + linear) * temperature + constant


def three_point_slope(previous: Point, current: Point, next_: Point) -> Column:
    """Compute the slope at ``current`` of the parabola through three unevenly spaced points.

    Falls back to a one-sided difference when there is only one neighbour. Returns null if there
    are no neighbours, a point has a null value, or two points have the same height.
    """
    dz_prev = current.height - previous.height
    dz_next = next_.height - current.height
    backward = F.try_divide(current.value - previous.value, dz_prev)
    forward = F.try_divide(next_.value - current.value, dz_next)
    central = F.try_divide(
        backward * dz_next + forward * dz_prev, next_.height - previous.height
    )
    return (
        F.when(previous.height.isNull(), forward)
        .when(next_.height.isNull(), backward)
        .otherwise(central)
    )
