"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct word.

Most tokenizers pre-tokenize text into words, so a text's token ids are the concatenation of its
words' ids. Texts are split into fragments at boundaries where such tokenizers always split, and each
fragment's ids are cached. Tokenizers that do not split there fall back to encoding whole texts.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from grainkeeper.llm.words import (
    byte_lookup_table,
    byte_lengths,
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    to_utf8_buffers,
)

# Together these limit a Python worker's memory usage to about 100 MB.
BYTES_PER_STEP = 3 * 1024**2
REMEMBERED_BYTES = 24 * 1024**2
BYTES_PER_CALL = 32 * 1024

_ALPHANUMERIC = byte_lookup_table((string.ascii_letters + string.digits).encode())
# Covers every type of fragment boundary, next to characters a tokenizer might merge across it.
_PROBE_TEXT = "It's 3.5, or 1,000...\nSo  they said,\n\n'it is'. \n  Café é x,y\nz . a"
# Separates words batched into one tokenizer call, which is much cheaper than one call per word.
_FRAGMENT_SEPARATOR = " ~"


@dataclass(frozen=True)
class TokenizerSpec:
    """A tokenizer definition, serialized with each task, and the end-of-document token id.

    Attributes:
        specials_as_text: Encode special token strings in the input as plain text instead of mapping
            them to their ids. Enable this for untrusted text to prevent special token injection.
    """

    definition: str = field(repr=False)
    end_id: int | None = None
    specials_as_text: bool = False

    @classmethod
    def load(
        cls, file: str, end_id: int | None = None, specials_as_text: bool = False
    ) -> TokenizerSpec:
        """Load a local tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR``."""
        path = Path(os.environ.get("TOKENIZER_DIR", ""), file)
        return cls(path.read_text(encoding="utf-8"), end_id, specials_as_text)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Yield the row slice and token ids for each consecutive batch of whole texts.

        ``end_id``, if set, is appended to each text. Nulls are treated as empty strings.
        """
        encoder = _get_encoder(self.definition, self.specials_as_text)
        for row_slice in slice_by_size(byte_lengths(texts), BYTES_PER_STEP):
            ids, offsets = encoder.encode(texts[row_slice])
            pa.default_memory_pool().release_unused()
            if self.end_id is not None:
                ids = np.insert(ids, offsets[1:], self.end_id)
                offsets = offsets + np.arange(len(offsets))
            yield row_slice, to_list_array(offsets, ids)


def _split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts without copying, returning the fragments and each text's offset into them.

    Splits occur before a space adjacent to visible ASCII, before a line feed that follows visible
    ASCII (and after it, if visible ASCII comes next), and before a full stop or comma that follows
    an ASCII letter or digit.
    """
    data, offsets = to_utf8_buffers(texts)
    is_visible = (data - 0x21) < 0x5E
    prev_visible = is_visible[:-2]
    current = data[1:-1]
    next_visible = is_visible[2:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = ((current == 0x20) & (prev_visible | next_visible)) | (
        (current == 0x0A) & prev_visible
    )
    is_boundary[2:-1] |= (current == 0x0A) & prev_visible & next_visible
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation[_ALPHANUMERIC[data[before_punctuation]]] + 1] = True
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]
    fragments = pa.Array.from_buffers(pa.string(), len(starts) - 1, buffers)
    return fragments, np.searchsorted(starts, offsets)


class _CachingEncoder:
    """A tokenizer with a size-bounded cache of recently seen fragments."""

    def __init__(self, definition: str, specials_as_text: bool) -> None:
        # Avoid oversubscription: each task has one core, and Spark runs other tasks on the rest.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._divider_ids = self._whole(pa.array([_FRAGMENT_SEPARATOR]))[0]
        self._known = self._one_by_one(pa.array([], pa.string()))
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array(
            [_PROBE_TEXT, *(f"a {token} b\n{token}\nc" for token in added_tokens)]
        )
        self._splits_at_cuts = np.array_equal(
            self._by_fragment(probes)[0], self._whole(probes)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        return self._by_fragment(texts) if self._splits_at_cuts else self._whole(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for row_slice in slice_by_size(byte_lengths(texts), BYTES_PER_CALL):
            batch = texts[row_slice].fill_null("").to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(chain.from_iterable(e.ids for e in encodings), np.int32)
            )
            counts.extend(map(len, encodings))
        return np.concatenate(ids), sizes_to_offsets(np.array(counts, np.int64))

    def _one_by_one(self, fragments: pa.Array) -> pa.RecordBatch:
        return _build_cache_entries(fragments, *self._whole(fragments))

    def _together(self, words: pa.Array) -> pa.RecordBatch:
        """Concatenate and encode space-prefixed fragments, then split the ids on the separator."""
        if len(self._divider_ids) != 1:
            return self._one_by_one(words)
        delimited = pc.binary_join_element_wise(words, _FRAGMENT_SEPARATOR, "")
        batch_starts = [
            row_slice.start
            for row_slice in slice_by_size(byte_lengths(delimited), BYTES_PER_CALL)
        ]
        ids, _ = self._whole(
            pc.binary_join(to_list_array([*batch_starts, len(words)], delimited), "")
        )
        ends = np.flatnonzero(ids == self._divider_ids[0])
        if len(ends) != len(words):
            return self._one_by_one(words)
        return _build_cache_entries(
            words, np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _by_fragment(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        fragments, text_offsets = _split_into_fragments(texts)
        dict_encoded = fragments.dictionary_encode()
        cache = self._known
        distinct = dict_encoded.dictionary
        dict_indices = pc.index_in(cache["fragment"], distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        has_separator = pc.match_substring(distinct, _FRAGMENT_SEPARATOR.strip())
        is_word = np.asarray(pc.and_not(pc.starts_with(distinct, " "), has_separator))
        word_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_word, ~is_word)
        )
        cache_indices[np.append(word_misses, other_misses)] = len(cache) + np.arange(
            len(word_misses) + len(other_misses)
        )
        new_entries = [
            self._together(distinct.take(word_misses)),
            self._one_by_one(distinct.take(other_misses)),
        ]
        cache = pa.concat_batches([cache, *new_entries])
        used_indices = cache_indices[dict_encoded.indices.to_numpy()]
        ids = cache["ids"].take(used_indices)
        self._known = (
            cache
            if cache.nbytes <= REMEMBERED_BYTES
            else self._thinned(cache, used_indices)
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    @staticmethod
    def _thinned(cache: pa.RecordBatch, used_indices: np.ndarray) -> pa.RecordBatch:
        """Evict the entries used least in this batch, leaving the cache at about 75% of its limit."""
        order = np.argsort(
            -np.bincount(used_indices, minlength=len(cache)), kind="stable"
        )
        return cache.take(
            order[: len(cache) * REMEMBERED_BYTES * 3 // (4 * cache.nbytes)]
        )


def _build_cache_entries(
    fragments: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"fragment": fragments, "ids": to_list_array(offsets, ids)})


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)
