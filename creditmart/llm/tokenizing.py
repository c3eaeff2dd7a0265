"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Words repeat throughout a corpus, so the library spends most of its time re-encoding words it has already seen. When a
tokenizer never looks across word boundaries, each worker encodes a word once and caches its token ids.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from creditmart.llm.arrays import Ragged, to_binary_array, sizes_to_offsets, text_bytes
from creditmart.llm.workers import ship_package

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 1 << 22
REMEMBERED_WORDS = 1_000_000
REMEMBERED_BYTES = 1 << 26

_WORDS_PER_CALL = 256
_STOPS = ".,!"
_PER_CHARACTER = {"NFC", "NFD", "Lowercase"}
_SQUEEZE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# Pre-tokenizer pattern used by byte-level tokenizers that drop whitespace.
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def splits_by_word(config: dict) -> bool:
    """Return whether a tokenizer is known to encode runs of letters, punctuation and whitespace independently."""

    def get_steps(component: dict | None, name: str) -> list[dict]:
        return component.get(name, [component]) if component else []

    def is_supported_split(split: dict) -> bool:
        if split["type"] == "ByteLevel":
            return not split["add_prefix_space"]
        return split == {
            "type": "Split",
            "pattern": _WORD_PATTERN,
            "behavior": "Removed",
            "invert": True,
        }

    def crosses_word_boundary(token: dict) -> bool:
        return (
            bool(set(token["content"]) & set(f" \n{_STOPS}"))
            or token["lstrip"]
            or token["rstrip"]
        )

    splits = get_steps(config["pre_tokenizer"], "pretokenizers")
    normalizers = get_steps(config["normalizer"], "normalizers")
    return (
        any(split.get("use_regex", True) for split in splits[:1])
        and all(map(is_supported_split, splits))
        and all(
            step["type"] in _PER_CHARACTER or step == _SQUEEZE_SPACES
            for step in normalizers
        )
        and not any(map(crosses_word_boundary, config["added_tokens"]))
        and not config["model"].get("dropout")
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the byte positions that no token crosses when ``splits_by_word`` is true."""
    previous = data[:-2]
    current = data[1:-1]
    following = data[2:]
    follows_visible, precedes_visible = (
        (side > ord(" ")) & (side < 0x7F) for side in (previous, following)
    )
    follows_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    # Split at the start of a whitespace run, before a word's leading space, and between a letter and any of _STOPS.
    is_boundary[1:-2] = (
        (((current == ord(" ")) | (current == ord("\n"))) & follows_visible)
        | ((current == ord(" ")) & precedes_visible)
        | (
            np.logical_or.reduce([current == ord(char) for char in _STOPS])
            & follows_letter
        )
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Produces the same token ids as the library does for a full text without special tokens, plus ``end_id``."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = splits_by_word(json.loads(tokenizer_json))
        self._end_id = end_id
        self._words = self._ids = pa.array([], pa.binary())

    def _encode_apart(self, parts: pa.Array) -> pa.Array:
        """Encode each part independently and return its packed token ids."""
        texts = [
            part.decode(errors="replace")
            for part in parts.to_numpy(zero_copy_only=False)
        ]
        ids, sizes = [], [np.empty(0, np.int64)]
        batch_size = _WORDS_PER_CALL if self._by_word else 1
        for start in range(0, len(texts), batch_size):
            batch = texts[start : start + batch_size]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoded.ids)
            sizes.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        return to_binary_array(
            Ragged(
                np.fromiter(chain(*ids), ID_TYPE),
                sizes_to_offsets(np.concatenate(sizes)),
            )
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, encoding only cache misses.

        A full cache evicts its newer half, since the older half holds the frequent words.
        """
        while (
            len(self._words) > REMEMBERED_WORDS
            or self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES
        ):
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._words) // 2],
            )
        dict_encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._ids = pa.concat_arrays([self._ids, self._encode_apart(cache_misses)])
        self._words = pa.concat_arrays([self._words, cache_misses])
        return self._ids.take(cache_indices).take(dict_encoded.indices)

    def __call__(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. A null text is treated as empty and produces only ``end_id``."""
        data, offsets = text_bytes(texts)
        if self._by_word:
            boundaries = _find_word_boundaries(data, offsets)
            packed = text_bytes(self._recall(to_binary_array(Ragged(data, boundaries))))
            ends = packed.offsets[np.searchsorted(boundaries, offsets)]
        else:
            packed = text_bytes(
                self._encode_apart(to_binary_array(Ragged(data, offsets)))
            )
            ends = packed.offsets
        ends = ends // ID_TYPE.itemsize
        return Ragged(
            np.insert(packed.values.view(ID_TYPE), ends[1:], self._end_id),
            ends + np.arange(len(ends)),
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(tokenizer_json: str, end_id: int) -> Encoder:
    return Encoder(tokenizer_json, end_id)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[pa.Array], Ragged]:
    """Return a function that applies an ``Encoder`` inside Spark tasks.

    The tokenizer file is read on the driver and broadcast, so executors do not need access to it.
    """
    ship_package(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return lambda texts: _get_worker_encoder(tokenizer_json.value, end_id)(texts)
