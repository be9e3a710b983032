"""Words of Arrow text columns as exact codes: each distinct word once, and its number at every place.

Which bytes make up words, and which ones end a piece of text, is a parameter. Texts stay UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from paddock.llm.words import text_blocks, text_bytes

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class CodedWords:
    """``words[codes[i]]`` is word i; text t holds the words from ``first[t]`` up to ``first[t + 1]``."""

    words: pa.BinaryArray
    codes: np.ndarray
    first: np.ndarray
    starts_piece: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def coded_words(column: pa.Array, letters: np.ndarray, piece_ends: np.ndarray | None = None,
                block_bytes: int = 1 << 22) -> Iterator[tuple[int, CodedWords]]:
    """Blocks of a text column as (first row, words in lower case, A-Z only). Null counts as empty text.

    ``letters`` and ``piece_ends`` tell for each of the 256 byte values whether words consist of it, and
    whether a new piece starts after it.
    """
    for row, block in text_blocks(column, block_bytes):
        data, at = text_bytes(block)
        data = LOWER[data]
        solid = letters[data]
        opens, closes = solid.copy(), solid.copy()
        opens[1:] &= ~solid[:-1]
        closes[:-1] &= ~solid[1:]
        text_starts = at[:-1][at[:-1] < len(data)]
        opens[text_starts] = solid[text_starts]
        text_ends = at[1:][at[1:] > 0] - 1
        closes[text_ends] = solid[text_ends]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        first = np.searchsorted(starts, at)
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(offsets), pa.py_buffer(data[solid])]).dictionary_encode()
        new = np.zeros(len(starts), bool)
        if piece_ends is not None and len(starts):
            piece = np.cumsum(piece_ends[data], dtype=np.int32)[starts]
            new[1:] = piece[1:] != piece[:-1]
        new[first[:-1][first[:-1] < len(starts)]] = True
        yield row, CodedWords(words.dictionary, words.indices.to_numpy(), first, new)
