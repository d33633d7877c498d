"""Text tokenization using the ``tokenizers`` library.

A byte-level tokenizer splits text before whitespace and encodes each part independently. This
module pre-splits texts at those boundaries, passes each distinct part to the library only once, and
reassembles the token ids with Arrow. The output matches the library's at a fraction of the cost.
All other tokenizer types receive whole texts.
"""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from coverbook.llm.arrays import flatten_bytes, flatten_lists, split_bytes
from coverbook.llm.documents import text

# Large enough to amortize the cost of scanning the cache.
TOKENIZER_SLICE_BYTES = 4 << 20

_MAX_CACHE_BYTES = 32 << 20
_PARTS_PER_CALL = 256
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Name the folder of the tokenizers, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)


def valid_utf8_text() -> Column:
    """Return the text column with invalid UTF-8 replaced by U+FFFD, so it can be tokenized."""
    return make_valid_utf8(text()).alias("text")


@dataclass(frozen=True)
class Encoding:
    """A broadcast tokenizer definition and end-of-document token id, for use in Spark tasks."""

    definition: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Encoding":
        """Read a tokenizer file and broadcast it, so executors don't need a local copy."""
        return cls(spark.sparkContext.broadcast(Path(path).read_text("utf-8")), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and the bounds of each text.

        ``end_id`` is appended to each text. No other special tokens are added.
        """
        ids, bounds = _get_encoder(self.definition.value).encode(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


class Encoder:
    """Tokenizes texts, keeping the token ids of their parts in a size-limited cache."""

    def __init__(self, definition: str, memory_bytes: int = _MAX_CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _splits_like_byte_level(json.loads(definition))
        self._memory_bytes = memory_bytes
        self._parts = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and the bounds of each text."""
        data, bounds = flatten_bytes(texts)
        is_split = (
            _find_safe_split_points(data)
            if self._can_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_split[bounds] = True
        split_points = np.flatnonzero(is_split)
        parts = split_bytes(data, split_points).dictionary_encode()
        ids, part_bounds = flatten_lists(
            self._ids_of(parts.dictionary).take(parts.indices)
        )
        return ids, part_bounds[np.searchsorted(split_points, bounds)]

    def _ids_of(self, parts: pa.Array) -> pa.ListArray:
        # Frequent parts tend to be cached early, so evict the newest entries first.
        while self._parts.nbytes + self._ids.nbytes > self._memory_bytes:
            num_retained = len(self._parts) * 3 // 4
            self._parts, self._ids = (
                self._parts[:num_retained],
                self._ids[:num_retained],
            )
        hits = pc.index_in(self._parts, value_set=parts)
        cache_indices = np.full(len(parts), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._parts) + np.arange(len(misses))
        uncached_parts = parts.take(misses)
        batches = batched(uncached_parts.cast(pa.string()).to_pylist(), _PARTS_PER_CALL)
        self._ids = pa.concat_arrays([self._ids, *map(self._ask_tokenizer, batches)])
        self._parts = pa.concat_arrays([self._parts, uncached_parts])
        return self._ids.take(cache_indices)

    def _ask_tokenizer(self, texts: tuple[str, ...]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return this worker's cached encoder, single-threaded because Spark runs one task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _splits_like_byte_level(definition: dict) -> bool:
    """Return whether splitting at `_find_safe_split_points` preserves the tokenizer's output."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    boundary_sensitive_tokens = [
        token
        for token in definition.get("added_tokens") or []
        if any(token.get(option) for option in ("lstrip", "rstrip", "single_word"))
        or any(char in " \n.," for char in token["content"])
    ]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not boundary_sensitive_tokens
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` of where a byte-level tokenizer always splits.

    It splits before a space or newline that follows non-whitespace, and before a period or comma
    that follows a letter. Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    """
    is_split = np.zeros(len(data) + 1, bool)
    byte = data[3:]
    prev1 = data[2:-1]
    prev2 = data[1:-2]
    prev3 = data[:-3]
    after_non_whitespace = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_letter = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    is_split[3:-1] = ((byte == ord(" ")) | (byte == ord("\n"))) & after_non_whitespace
    is_split[3:-1] |= ((byte == ord(".")) | (byte == ord(","))) & after_letter
    return is_split
