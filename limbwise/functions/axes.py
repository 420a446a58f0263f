"""Axes that pair a column with its bins, and the standard axes shared across analyses."""

from dataclasses import dataclass

from pyspark.sql import Column

from limbwise.functions.bins import Bins, LinearBins
from limbwise.settings import require_choice

# The domain of each horizontal coordinate: longitude, latitude, solar longitude (the
# season) and solar zenith angle in degrees, and local solar time in hours.
DOMAINS = {
    "lon": (0, 360),
    "lat": (-90, 90),
    "lst": (0, 24),
    "ls": (0, 360),
    "sza": (0, 180),
}

# Location is stored per sample; the solar angles are looked up per profile.
LOCATION_COLUMNS = ("lon", "lat", "lst")
SOLAR_COLUMNS = ("ls", "sza")


@dataclass(frozen=True)
class Axis:
    """A column name and the bins used to discretise it."""

    column: str
    bins: Bins

    def covers(self) -> Column:
        """Return whether a row falls in a bin on this axis."""
        return self.bins.covers(self.column)

    def index(self) -> Column:
        """Return a row's bin index on this axis, or null if it has no bin."""
        return self.bins.index(self.column)


def horizontal_axis(column: str, count: int = 10) -> Axis:
    """Build an axis of equal-width bins over the domain of a horizontal coordinate."""
    require_choice("horizontal axis", column, DOMAINS)
    return Axis(column, LinearBins.spanning(*DOMAINS[column], count))


def altitude_axis(start: float, stop: float, step: float) -> Axis:
    """Build an axis of fixed-width altitude bins in km. ``stop`` itself is never an edge."""
    return Axis("alt_temp", LinearBins.stepped(start, stop, step))


LONGITUDE = horizontal_axis("lon")
LATITUDE = horizontal_axis("lat")
LOCAL_TIME = horizontal_axis("lst")
SEASON = horizontal_axis("ls")

# The standard altitude axes: start, stop and step in km.
ALTITUDE_1KM = altitude_axis(80, 300, 1)
ALTITUDE_2KM = altitude_axis(95, 230, 2)
ALTITUDE_3KM = altitude_axis(100, 200, 3)
WAVE_ALTITUDE = altitude_axis(115, 180, 1)
