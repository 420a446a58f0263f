"""Encode text from a ``tokenizers`` file, matching the library's ids for whole texts exactly."""

import json
from itertools import batched
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from limbwise.llm.arrays import to_binary_array, bounds_of
from limbwise.llm.segments import CACHE_BYTES, TOKEN_ID, SegmentEncoder

# Words the byte-level regex never splits. These Latin, Greek, Cyrillic, Hebrew, Arabic, kana, Han
# and Hangul ranges are letters whichever version of Unicode the library was built with.
_WORD = (
    "^ ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481\u05d0-\u05ea"
    "\u0621-\u064a\u1e00-\u1eff\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]+$"
)
# The separator byte between concatenated words, and its entry in byte-level vocabularies.
_GAP, _GAP_ENTRY = "\0", "\u0100"
_WORDS_PER_CHUNK = 128


class HuggingFaceEncoder(SegmentEncoder):
    """Encoder for any ``tokenizers`` definition. Never adds special tokens, pads or truncates.

    Texts are split into segments only for plain byte-level vocabularies, whose pre-tokenization
    regex is known. Otherwise, each distinct text is passed to the library unsplit.

    The library's per-word setup and pre-tokenization cost more than the BPE merges, so single-word
    segments are sent to the model in batches, separated by a byte that appears in no merge rule.
    """

    def __init__(
        self,
        tokenizer_json: str,
        *,
        special_as_text: bool = False,
        cache_bytes: int = CACHE_BYTES
    ) -> None:
        super().__init__(cache_bytes)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(tokenizer_json)
        self._is_byte_level = _is_plain_byte_level(config)
        self._is_mark = _build_punctuation_mask(config)
        self._gap_id = _gap_id(config) if self._is_byte_level else None
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )

    def token_bytes(self) -> list[bytes]:
        """Return the raw bytes for each token id in a byte-level vocabulary."""
        if not self._is_byte_level:
            raise ValueError("the vocabulary is not of the plain byte-level kind")
        # Visible bytes map to themselves; the rest are escaped as characters starting at U+0100.
        escaped = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or byte == ord(" ")
        ]
        char_to_byte = dict(enumerate(escaped, start=256))
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return [
            token.translate(char_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points.

        These are at the start of whitespace, after a single newline, and between a letter and
        punctuation.
        """
        lead, left, right = data[:-2], data[:-1], data[1:]
        # No two-byte character at or above U+00C0 is whitespace.
        one_byte = (data > ord(" ")) & (data <= ord("~"))
        two_byte = (data >= 0xC3) & (data <= 0xDF)
        is_visible = one_byte[:-1].copy()
        after_newline = np.zeros(len(left), bool)
        is_visible[1:] |= two_byte[:-2]
        before_space = is_visible & ((right == ord(" ")) | (right == ord("\n")))
        after_newline[1:] = (
            is_visible[:-1] & (left[1:] == ord("\n")) & (one_byte | two_byte)[2:]
        )
        is_letter = ((left | 0x20) >= ord("a")) & ((left | 0x20) <= ord("z"))
        # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
        is_letter[1:] |= (lead == 0xC3) & (left[1:] != 0x97) & (left[1:] != 0xB7)
        before_punctuation = is_letter & self._is_mark.take(right)
        return (before_space | after_newline | before_punctuation) & self._is_byte_level

    def encode_segments(self, segments: list[str]) -> list[bytes]:
        if self._gap_id is None:
            return self._encode_apart(segments).tolist()
        is_word = np.asarray(
            pc.match_substring_regex(pa.array(segments, pa.large_string()), _WORD)
        )
        texts = np.array(segments, object)
        encoded = np.empty(len(segments), object)
        encoded[is_word] = self._encode_joined(texts[is_word].tolist())
        encoded[~is_word] = self._encode_apart(texts[~is_word].tolist())
        return encoded.tolist()

    def _encode_joined(self, words: list[str]) -> np.ndarray:
        raw_ids = []
        for chunk in batched(words, _WORDS_PER_CHUNK):
            # A single-text batch runs on the task's own core, and this call skips offset tracking.
            raw_ids += self._unsplit.encode_batch_fast([_GAP.join(chunk) + _GAP])[0].ids
        ids = np.array(raw_ids, TOKEN_ID)
        is_sep = ids == self._gap_id
        lengths = np.diff(is_sep.nonzero()[0], prepend=-1) - 1
        return to_binary_array(ids[~is_sep], bounds_of(lengths)).to_numpy(
            zero_copy_only=False
        )

    def _encode_apart(self, segments: list[str]) -> np.ndarray:
        encoding = self._tokenizer.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(segments) + 1))
        ids = to_binary_array(np.array(encoding.ids, TOKEN_ID), bounds)
        return ids.to_numpy(zero_copy_only=False)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )


def _build_punctuation_mask(config: dict) -> np.ndarray:
    """Flag punctuation bytes that can neither occur in an added token nor continue its word."""
    reserved = set("_").union(*(token["content"] for token in config["added_tokens"]))
    return np.isin(
        np.arange(256), [ord(char) for char in punctuation if char not in reserved]
    )


def _gap_id(config: dict) -> int | None:
    """Return the token id of ``_GAP``, or None if joining words with it could change their ids."""
    model = config["model"]
    word_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(map(model.get, (*word_options, "unk_token", "byte_fallback")))
        or any(_GAP_ENTRY in "".join(merge) for merge in model["merges"])
        or any(token["content"].isalpha() for token in config["added_tokens"])
    ):
        return None
    return model["vocab"].get(_GAP_ENTRY)
