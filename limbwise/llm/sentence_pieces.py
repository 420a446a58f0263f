"""SentencePiece encoding and decoding for BPE models.

Encoding starts from single characters and merges adjacent pairs in score order, as described in
``merge_agenda``. The ``sentencepiece`` library supplies the vocabulary, normalises and decodes,
and validates the ids in every Arrow batch. A mismatch fails the job, so a non-BPE model cannot
silently produce incorrect data.

Null texts are encoded as empty strings. Encoding is deterministic, with no sampling, and texts are
never truncated. Existing columns with the same name as an output column are replaced and all
others are preserved. Empty input produces empty output.
"""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from limbwise.llm.frames import (
    wrap_in_struct,
    apply_text_udf,
    cache_per_worker,
    unwrap_struct,
)
from limbwise.llm.merge_agenda import BpeMerger
from limbwise.llm.segments import SLICE_BYTES, SegmentEncoder
from limbwise.settings import require_positive

_SPACE_MARKER = "▁"


class SentencePieceTokenizer:
    """DataFrame operations backed by a SentencePiece model. Only the driver reads the model file.

    By default, every text is also encoded by the library for validation. Once a model is trusted,
    increase ``check_every`` to validate only every nth text of each batch, starting with the first.
    """

    def __init__(
        self,
        model_file: str | Path,
        *,
        add_begin: bool = False,
        add_end: bool = False,
        check_every: int = 1,
    ) -> None:
        require_positive(check_every=check_every)
        model = Path(model_file).read_bytes()
        self._recipe = partial(MergeEncoder, model, add_begin, add_end, check_every)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` and add the token ids as ``ids``."""
        get_encoder = self._codec(docs)
        ids = apply_text_udf(
            lambda texts: get_encoder().ids_of(texts), "array<int>", SLICE_BYTES
        )
        return docs.withColumn("ids", ids)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into ``decoded``, treating null arrays as empty and skipping null ids."""
        get_encoder = self._codec(df)

        @F.arrow_udf("string")
        def decode_ids(ids: pa.Array) -> pa.Array:
            return get_encoder().texts_of(ids)

        ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
        return df.withColumn("decoded", decode_ids(ids))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and then decode each text in a single Python UDF call."""
        get_encoder = self._codec(docs)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_encoder().ids_of(texts)
            return pa.StructArray.from_arrays(
                [ids, get_encoder().texts_of(ids)], ["ids", "decoded"]
            )

        result = apply_text_udf(
            encode_and_decode, "struct<ids array<int>, decoded string>", SLICE_BYTES
        )
        return unwrap_struct(
            wrap_in_struct(docs, trip=result),
            ids=F.col("trip.ids"),
            decoded=F.col("trip.decoded"),
        )

    def _codec(self, df: DataFrame) -> Callable[[], "MergeEncoder"]:
        return cache_per_worker(df.sparkSession, self._recipe)


class MergeEncoder(SegmentEncoder):
    """Worker-side BPE encoder. Represents the vocabulary's space marker as a plain space."""

    def __init__(
        self, model: bytes, add_begin: bool, add_end: bool, check_every: int
    ) -> None:
        super().__init__()
        self._library = processor = SentencePieceProcessor(
            model_proto=model, num_threads=1
        )
        self._add_begin = add_begin
        self._add_end = add_end
        self._check_every = check_every
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_ids = {
            processor.id_to_piece(token_id).replace(_SPACE_MARKER, " "): token_id
            for token_id in range(len(processor))
            if not any(is_reserved(token_id) for is_reserved in reserved_checks)
        }
        scores = {
            piece: processor.get_score(token_id)
            for piece, token_id in piece_ids.items()
        }
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._merger = BpeMerger(piece_ids, scores, byte_ids)
        self._apart = np.ones((256, 256), bool)
        self._apart[:, 0x80:0xC0] = False
        for piece in map(str.encode, piece_ids):
            for pair in zip(piece, piece[1:]):
                self._apart[pair] = False

    def ids_of(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, validated against the ``sentencepiece`` library."""
        processor = self._library
        raw_texts = texts.to_pylist()
        normalised = [
            processor.normalize(text).replace(_SPACE_MARKER, " ") for text in raw_texts
        ]
        ids, offsets = self.encode(pa.array(normalised, pa.large_string()))
        ids, offsets = _collapse_unknown_runs(ids, offsets, processor.unk_id())
        sample = slice(None, None, self._check_every)
        expected = processor.encode_as_numpy(raw_texts[sample])
        if not all(map(np.array_equal, np.split(ids, offsets[1:-1])[sample], expected)):
            raise ValueError(
                "the ids differ from the library's; is this a plain BPE model?"
            )
        if self._add_begin:
            ids = np.insert(ids, offsets[:-1], processor.bos_id())
            offsets = offsets + np.arange(len(offsets))
        if self._add_end:
            ids = np.insert(ids, offsets[1:], processor.eos_id())
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))

    def texts_of(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        rows = np.split(
            ids.flatten().to_numpy(), pc.list_value_length(ids).to_numpy().cumsum()
        )
        return pa.array([self._library.decode(row) for row in rows[:-1]], pa.string())

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        processor = self._library
        pieces = processor.id_to_piece(list(range(len(processor))))
        return [
            (
                bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
                if processor.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        """Allow splits at character boundaries whose byte pair occurs in no vocabulary piece."""
        return self._apart.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def encode_segments(self, segments: list[str]) -> list[bytes]:
        return self._merger.encode(segments)


def _collapse_unknown_runs(
    ids: np.ndarray, offsets: np.ndarray, unk_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive unknown ids within a text into one, for models without byte fallback."""
    unk_indices = (ids == unk_id).nonzero()[0]
    repeat_indices = np.setdiff1d(unk_indices[1:][np.diff(unk_indices) == 1], offsets)
    return np.delete(ids, repeat_indices), offsets - repeat_indices.searchsorted(
        offsets
    )
