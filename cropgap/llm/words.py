"""Token ids of whole texts, tokenizing each distinct word once.

Both tokenizers used here never form a token across a single space, so a text's
ids are its words' ids in order. Each Python process keeps the words that it has
met, for all tasks that it runs.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words and their characters kept by a process before it starts anew; a word takes some 200 bytes besides its text.
MOST_WORDS = 400_000
MOST_CHARACTERS = 20_000_000


class WordEncoder:
    """Ids of texts by way of ``encode``, which maps words to lists of ids.

    ``encode`` sees each word without the spaces around it. With
    ``keep_spaces`` a run of several spaces is no plain boundary, and texts with
    one are passed on whole.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], keep_spaces: bool = False):
        self._encode, self._keep_spaces = encode, keep_spaces
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._characters = 0
        self._ids, self._starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> np.ndarray:
        if len(self._place) > MOST_WORDS or self._characters > MOST_CHARACTERS:
            self._forget()
        new = [w for w in words if w not in self._place]
        if new:
            ids = self._encode(new)
            self._characters += sum(map(len, new))
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self._place.update(zip(new, range(len(self._place), len(self._place) + len(new))))
            self._starts = np.r_[self._starts, self._starts[-1] + np.cumsum(sizes)]
            self._ids = np.r_[self._ids, np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))]
        return np.fromiter(map(self._place.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the number of ids of each text; a null text is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        parts = pc.split_pattern(texts, " ")
        if self._keep_spaces:
            odd = pc.or_(pc.match_substring(texts, "  "), pc.or_(pc.starts_with(texts, " "), pc.ends_with(texts, " ")))
            odd = pc.or_(odd, pc.equal(texts, ""))
            if pc.any(odd).as_py():
                whole = pa.LargeListArray.from_arrays(pa.array(np.arange(len(texts) + 1)), texts) \
                    if pa.types.is_large_list(parts.type) else pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1), pa.int32()), texts)
                parts = pc.if_else(odd, whole, parts)
        words = pc.list_flatten(parts).dictionary_encode()
        place = self._learn(words.dictionary.to_pylist())[words.indices.to_numpy(zero_copy_only=False)]
        lists = pa.LargeListArray.from_arrays(pa.array(self._starts), pa.array(self._ids)).take(pa.array(place))
        ends = lists.offsets.to_numpy()
        bounds = ends[np.r_[0, np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))].astype(np.int64)]
        return lists.flatten().to_numpy(), np.diff(bounds)


_KEPT: dict[bytes, WordEncoder] = {}


def process_encoder(name: bytes, make: Callable[[], WordEncoder]) -> WordEncoder:
    """This Python process's encoder of that name, made on first use; only the last one asked for is kept."""
    if name not in _KEPT:
        _KEPT.clear()
        _KEPT[name] = make()
    return _KEPT[name]
