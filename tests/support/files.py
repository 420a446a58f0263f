"""Builders for synthetic profile files in NPZ and IDL SAVE formats."""

import io
import struct
import zlib
from collections.abc import Mapping
from pathlib import Path

import numpy as np
from pyspark import Accumulator
from pyspark.sql import SparkSession

from limbwise.sources.npz import decode_npz
from limbwise.sources.payload import Decoder, Variables


def make_profile_variables(
    levels: int = 4,
    density_levels: int = 3,
    *,
    warmth: float = 0.0,
    single_location: bool = False,
) -> dict[str, np.ndarray]:
    """Build the four variables of a small valid profile, with values that are exact in float32."""
    indices = np.arange(float(levels))
    density_indices = np.arange(float(density_levels))
    offsets = np.zeros(1) if single_location else indices
    return {
        "temp": np.column_stack([120 + 2 * indices, 150 + warmth + 3 * indices]),
        "pressure": 2.0 ** -(indices + 8),
        "density": np.column_stack(
            [119 + 3 * density_indices, 2.0 ** (36 - density_indices)]
        ),
        "location_info": np.array(
            [
                [
                    120 + offsets,
                    10 + offsets,
                    200 + offsets,
                    6 + offsets / 4,
                    1_425_167_998 + offsets,
                ]
            ]
        ),
    }


def make_counting_decoder(spark: SparkSession) -> tuple[Decoder, Accumulator]:
    """Return an NPZ decoder and an accumulator that counts its calls."""
    calls = spark.sparkContext.accumulator(0)

    def decode(content: bytes) -> Variables:
        calls.add(1)
        return decode_npz(content)

    return decode, calls


def write_files(root: Path, contents: Mapping[str, bytes]) -> str:
    """Write each file to its relative path under ``root``, and return the root path."""
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def npz_bytes(
    variables: Mapping[str, np.ndarray], *, compressed: bool = False
) -> bytes:
    """Serialize variables as an NPZ file (a ZIP archive of NumPy arrays)."""
    buffer = io.BytesIO()
    (np.savez_compressed if compressed else np.savez)(buffer, **variables)
    return buffer.getvalue()


def idl_save_bytes(
    variables: Mapping[str, np.ndarray], *, compressed: bool = False
) -> bytes:
    """Serialize variables as an IDL SAVE file.

    ``location_info`` is encoded as a structure, with scalar fields if there is only one location.
    """
    timestamp_record = (
        10,
        bytes(1024)
        + _encode_string("date")
        + _encode_string("user")
        + _encode_string("host"),
    )
    records = [timestamp_record]
    for name, array in variables.items():
        body = (
            _encode_structure(array[0])
            if name == "location_info"
            else _encode_array(array)
        )
        records.append((2, _encode_string(name.upper()) + body))

    content = b"SR\x00\x06" if compressed else b"SR\x00\x04"
    for record_type, body in records:
        payload = zlib.compress(body) if compressed else body
        content += (
            _encode_integers(record_type, len(content) + 16 + len(payload), 0, 0)
            + payload
        )
    return content + _encode_integers(6, 0, 0, 0)


def _encode_integers(*values: int) -> bytes:
    return struct.pack(f">{len(values)}i", *values)


def _encode_string(text: str) -> bytes:
    return _encode_integers(len(text)) + text.encode() + bytes(-len(text) % 4)


def _type_code(array: np.ndarray) -> int:
    return {"i4": 3, "f4": 4, "f8": 5, "i8": 14}[array.dtype.str[1:]]


def _encode_big_endian(array: np.ndarray) -> bytes:
    return array.astype(array.dtype.newbyteorder(">")).tobytes()


def _encode_dimensions(array: np.ndarray) -> bytes:
    column_major_dims = [*reversed(array.shape), *[1] * (8 - array.ndim)]
    sizes = array.itemsize, array.nbytes, array.size, array.ndim
    return _encode_integers(8, *sizes, 0, 0, 8, *column_major_dims)


def _encode_array(array: np.ndarray) -> bytes:
    descriptor = _encode_integers(_type_code(array), 0x14) + _encode_dimensions(array)
    return descriptor + _encode_integers(7) + _encode_big_endian(array)


def _encode_structure(fields: np.ndarray) -> bytes:
    flags = 0 if fields.shape[1] == 1 else 0x14
    parts = [
        _encode_integers(8, 0x34) + _encode_dimensions(np.zeros(1)),
        _encode_integers(9)
        + _encode_string("")
        + _encode_integers(8, len(fields), fields.nbytes),
        *[
            _encode_integers(i * field.nbytes, _type_code(field), flags)
            for i, field in enumerate(fields)
        ],
        *[_encode_string(f"FIELD{i}") for i in range(len(fields))],
        *[_encode_dimensions(field) for field in fields if flags],
        _encode_integers(7) + _encode_big_endian(fields),
    ]
    return b"".join(parts)
