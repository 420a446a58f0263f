"""Decoder for profile files in IDL SAVE, the instrument's delivery format.

It follows the public format description and supports the subset that profile files use: numeric
arrays and structures, compressed or not. Other variables and records are skipped without parsing.
"""

import io
import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np

from limbwise.sources.payload import VARIABLES, Variables

# File signatures, record types, descriptor flags and numeric type codes of the format.
_PLAIN, _COMPRESSED = b"SR\x00\x04", b"SR\x00\x06"
_VARIABLE_RECORD, _END_RECORD = 2, 6
_IS_ARRAY, _IS_STRUCTURE = 0x04, 0x20
_NUMBER_TYPES = {3: ">i4", 4: ">f4", 5: ">f8", 13: ">u4", 14: ">i8", 15: ">u8"}

_RECORD_HEADER = ">iII4x"


class _RecordReader(io.BytesIO):
    """Reader for a record body of big-endian values, each padded to a four-byte boundary."""

    def integers(self, count: int) -> tuple[int, ...]:
        return struct.unpack(f">{count}i", self.read(4 * count))

    def text(self) -> str:
        (length,) = self.integers(1)
        return self.read(length + -length % 4)[:length].decode("latin-1")

    def shape(self, flags: int) -> tuple[int, ...]:
        """Read the shape from an array descriptor, which lists the fastest-varying axis first."""
        if not flags & (_IS_ARRAY | _IS_STRUCTURE):
            return ()
        *_, ndim, _, _, max_dims = self.integers(8)
        return self.integers(max_dims)[:ndim][::-1]

    def numbers(self, type_code: int, shape: tuple[int, ...]) -> np.ndarray:
        dtype = np.dtype(_NUMBER_TYPES[type_code])
        return np.frombuffer(
            self.read(dtype.itemsize * math.prod(shape)), dtype
        ).reshape(shape)

    def skip_data_marker(self) -> None:
        if self.integers(1) != (7,):
            raise ValueError("a variable's description is not followed by its data")


def decode_idl_save(content: bytes) -> Variables:
    """Read the profile variables from a ``.sav`` file."""
    variables = {}
    for record in _iter_variable_records(content):
        name = record.text().lower()
        if name in VARIABLES:
            variables[name] = _read_variable(record)
    return variables


def _iter_variable_records(content: bytes) -> Iterator[_RecordReader]:
    signature, offset = content[:4], 4
    if signature not in (_PLAIN, _COMPRESSED):
        raise ValueError("not an IDL SAVE file")
    while True:
        record_type, end_low, end_high = struct.unpack_from(
            _RECORD_HEADER, content, offset
        )
        if record_type == _END_RECORD:
            return
        start = offset + struct.calcsize(_RECORD_HEADER)
        offset = end_high << 32 | end_low
        if offset < start:
            raise ValueError("a record points backwards")
        if record_type == _VARIABLE_RECORD:
            body = content[start:offset]
            yield _RecordReader(
                zlib.decompress(body) if signature == _COMPRESSED else body
            )


def _read_variable(record: _RecordReader) -> np.ndarray | None:
    type_code, flags = record.integers(2)
    shape = record.shape(flags)
    if flags & _IS_STRUCTURE:
        return _read_first_structure(record)
    if type_code not in _NUMBER_TYPES:
        return None
    record.skip_data_marker()
    return record.numbers(type_code, shape)


def _read_first_structure(record: _RecordReader) -> np.ndarray | None:
    """Stack a structure's fields into a 1 x fields x n array, broadcasting scalar fields."""
    record.integers(1)
    record.text()
    _, field_count, _ = record.integers(3)
    fields = [record.integers(3)[1:] for _ in range(field_count)]
    if not fields or any(type_code not in _NUMBER_TYPES for type_code, _ in fields):
        return None
    for _ in fields:
        record.text()
    layout = [(type_code, record.shape(flags)) for type_code, flags in fields]
    record.skip_data_marker()
    values = [record.numbers(type_code, shape).ravel() for type_code, shape in layout]
    if len({len(field) for field in values} - {1}) > 1:
        return None
    return np.array([np.broadcast_arrays(*values)], dtype=np.float64)
