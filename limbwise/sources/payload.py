"""What a profile file must contain, whichever container format holds it.

=================  ======================  ======================================================
``temp``           n x 2                   altitude and temperature
``pressure``       n                       pressure
``density``        m x 2                   altitude and density
``location_info``  1 x 5 x n or 1 x 5 x 1  unused altitude, latitude, longitude, local time, time
=================  ======================  ======================================================
"""

from collections.abc import Callable, Mapping

import numpy as np

VARIABLES = ("temp", "pressure", "density", "location_info")

OK = "ok"
BAD_NAME = "bad_name"
VANISHED = "vanished"
UNREADABLE = "unreadable"
MISSING_MEMBER = "missing_member"
BAD_ARRAY = "bad_array"

# A decoder returns the variables that it finds in a file's bytes, with None for one that is not
# an array. If the container itself cannot be read, it may raise any exception.
Variables = Mapping[str, np.ndarray | None]
Decoder = Callable[[bytes], Variables]


def decode_content(
    content: bytes, decoder: Decoder
) -> tuple[str, dict[str, np.ndarray]]:
    """The status of a file's content and, if it is sound, its nine measures."""
    try:
        variables = decoder(content)
    except (MemoryError, ImportError):
        # The executor is at fault, not the file, so the task must fail and be tried again.
        raise
    except Exception:
        # Damaged bytes fail in too many ways to list, and one bad file must not stop a job.
        return UNREADABLE, {}
    if any(name not in variables for name in VARIABLES):
        return MISSING_MEMBER, {}
    arrays = [variables[name] for name in VARIABLES]
    if not (all(map(_is_float_array, arrays)) and _has_consistent_shapes(*arrays)):
        return BAD_ARRAY, {}
    return OK, _extract_measures(*arrays)


def _is_float_array(array: np.ndarray | None) -> bool:
    return (
        array is not None and array.dtype.kind == "f" and array.dtype.itemsize in (4, 8)
    )


def _has_consistent_shapes(
    temp: np.ndarray, pressure: np.ndarray, density: np.ndarray, location: np.ndarray
) -> bool:
    return (
        temp.shape[1:] == density.shape[1:] == (2,)
        and pressure.shape == (len(temp),)
        and location.shape in ((1, 5, len(temp)), (1, 5, 1))
    )


def _extract_measures(
    temp: np.ndarray, pressure: np.ndarray, density: np.ndarray, location: np.ndarray
) -> dict[str, np.ndarray]:
    _, lat, lon, lst, unixtime = np.broadcast_to(location[0], (5, len(temp)))
    return {
        "alt_temp": temp[:, 0],
        "temp": temp[:, 1],
        "pressure": pressure,
        "lat": lat,
        "lon": lon,
        "lst": lst,
        "unixtime": unixtime,
        "alt_den": density[:, 0],
        "density": density[:, 1],
    }
