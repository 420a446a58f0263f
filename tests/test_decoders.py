"""Test decoding of individual files. All file content, valid or corrupt, is synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from limbwise.sources.archive import _decode_batches
from limbwise.sources.idl_save import decode_idl_save
from limbwise.sources.npz import decode_npz
from limbwise.sources.payload import decode_content
from tests.support.files import idl_save_bytes, npz_bytes, make_profile_variables

parametrize_formats = pytest.mark.parametrize(
    ("encode", "decoder"), [(npz_bytes, decode_npz), (idl_save_bytes, decode_idl_save)]
)


@parametrize_formats
@pytest.mark.parametrize("dtype", ["<f4", ">f4", "<f8", ">f8"])
@pytest.mark.parametrize("compressed", [False, True])
def test_round_trips_any_precision_byte_order_and_compression(
    encode, decoder, dtype, compressed
):
    variables = {
        name: array.astype(dtype)
        for name, array in make_profile_variables(3, 2).items()
    }
    status, measures = decode_content(encode(variables, compressed=compressed), decoder)
    assert status == "ok"
    assert measures["alt_temp"].tolist() == [120, 122, 124]
    assert measures["temp"].tolist() == [150, 153, 156]
    assert measures["lst"].tolist() == [6, 6.25, 6.5]
    assert measures["density"].tolist() == [2**36, 2**35]


@parametrize_formats
def test_single_location_is_broadcast_to_all_temperature_levels(encode, decoder):
    _, measures = decode_content(
        encode(make_profile_variables(3, 0, single_location=True)), decoder
    )
    assert measures["lon"].tolist() == [200] * 3
    assert len(measures["density"]) == 0


@parametrize_formats
def test_column_major_arrays_and_extra_variables_are_accepted(encode, decoder):
    variables = {"flags": np.arange(3), **make_profile_variables(3)}
    variables["temp"] = np.asfortranarray(variables["temp"])
    assert decode_content(encode(variables), decoder)[1]["temp"].tolist() == [
        150,
        153,
        156,
    ]


@parametrize_formats
@pytest.mark.parametrize(
    "fault",
    [
        {"pressure": np.ones(5)},
        {"pressure": np.ones((4, 1))},
        {"pressure": np.arange(4)},
        {"temp": np.ones(4)},
        {"temp": np.ones(())},
        {"density": np.ones((3, 3))},
        {"location_info": np.ones((1, 4, 4))},
        {"location_info": np.ones((1, 5, 2))},
    ],
)
def test_invalid_shape_or_dtype_returns_bad_array(encode, decoder, fault):
    assert decode_content(encode(make_profile_variables(4) | fault), decoder) == (
        "bad_array",
        {},
    )


@parametrize_formats
def test_missing_member_takes_precedence_over_bad_array(encode, decoder):
    assert decode_content(encode({"temp": np.ones(4)}), decoder)[0] == "missing_member"


@parametrize_formats
def test_file_truncated_at_any_offset_is_unreadable(encode, decoder):
    content = encode(make_profile_variables())
    statuses = {
        decode_content(content[:size], decoder)[0] for size in range(len(content))
    }
    assert statuses == {"unreadable"}


@parametrize_formats
@given(position=st.integers(0, 10_000), junk=st.binary(min_size=1, max_size=8))
def test_corruption_never_raises(encode, decoder, position, junk):
    content = bytearray(encode(make_profile_variables()))
    position %= len(content)
    content[position : position + len(junk)] = junk
    status, _ = decode_content(bytes(content), decoder)
    assert status in {"ok", "unreadable", "missing_member", "bad_array"}


def test_pickled_members_are_rejected():
    variables = make_profile_variables() | {
        "pressure": np.array([1.0, None, {}, 2.0], dtype=object)
    }
    assert decode_content(npz_bytes(variables), decode_npz)[0] == "bad_array"


def test_decoder_import_error_propagates():
    def decoder(_content: bytes) -> dict:
        raise ModuleNotFoundError("some_format_library")

    with pytest.raises(ImportError):
        decode_content(b"", decoder)


@pytest.mark.parametrize(("count", "levels"), [(6000, 50), (60, 10_000)])
def test_large_batch_is_decoded_in_bounded_memory(count, levels):
    variants = [
        make_profile_variables(levels, levels, warmth=offset) for offset in range(6)
    ]
    contents = [
        *(npz_bytes(variables, compressed=True) for variables in variants),
        b"cut",
    ]
    orbits = list(range(count))
    batch = pa.record_batch(
        {"content": [contents[n % 7] for n in orbits], "orbit": orbits}
    )
    actual = []
    tracemalloc.start()
    for decoded in _decode_batches(iter([batch]), decode_npz, ["temp"]):
        for orbit, status, temps in zip(*decoded.columns):
            actual.append((orbit.as_py(), status.as_py(), temps.values[:1].to_pylist()))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected_results = [
        *(("ok", [150 + offset]) for offset in range(6)),
        ("unreadable", []),
    ]
    assert actual == [(n, *expected_results[n % 7]) for n in orbits]
    assert peak_bytes < 12 * 2**20
