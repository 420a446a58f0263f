"""Decoder for profile files stored as ZIP archives of NumPy arrays."""

import io
import math
import zipfile
from tokenize import TokenError

import numpy as np
from numpy.lib import format as npy

from limbwise.sources.payload import VARIABLES, Variables

_Layout = tuple[tuple[int, ...], bool, np.dtype, int]

# Cache array headers: parsing would take half the decoding time, and few headers are distinct.
_DEFAULT_HEADER_SIZE = 128
_MAX_CACHED_LAYOUTS = 10_000
_layout_cache: dict[bytes, _Layout] = {}


def decode_npz(content: bytes) -> Variables:
    """Read the profile variables from an ``.npz`` file. Pickled members are never loaded."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        members = set(archive.namelist())
        return {
            name: _view_array(archive.read(f"{name}.npy"))
            for name in VARIABLES
            if f"{name}.npy" in members
        }


def _view_array(member: bytes) -> np.ndarray | None:
    """Return a zero-copy view of a member, so a corrupt header shape cannot allocate memory."""
    try:
        shape, column_major, dtype, offset = _parse_layout(member)
        values = np.frombuffer(member, dtype, math.prod(shape), offset)
        return values.reshape(shape, order="F" if column_major else "C")
    except (ValueError, TypeError, OverflowError, SyntaxError, TokenError):
        return None


def _parse_layout(member: bytes) -> _Layout:
    """Parse the shape, memory order, dtype and data offset from a member's header."""
    header = member[:_DEFAULT_HEADER_SIZE]
    if header in _layout_cache:
        return _layout_cache[header]
    stream = io.BytesIO(member)
    major, _ = npy.read_magic(stream)
    read_header = npy.read_array_header_1_0 if major == 1 else npy.read_array_header_2_0
    layout = (*read_header(stream), stream.tell())
    if (
        stream.tell() == _DEFAULT_HEADER_SIZE
        and len(_layout_cache) < _MAX_CACHED_LAYOUTS
    ):
        _layout_cache[header] = layout
    return layout
