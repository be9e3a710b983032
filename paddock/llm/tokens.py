"""Token ids of whole text columns, encoding each distinct word once.

Byte-level BPE splits a text before it merges letters, and always splits where blanks or newlines
follow another character. Pieces between such places ("chunks", a word with the blanks before it)
therefore have the same ids wherever they stand. ``ChunkEncoder`` cuts texts there, looks each chunk
up by its 64-bit hash, and gives only chunks it has not seen to the tokenizer.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paddock.llm.words import span_hashes, text_blocks, text_bytes

#: White space other than blank and newline; a split pattern may join it to the blanks after it.
OTHER_SPACE = (r"[\t\x0B-\x0D\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
               r"\x{202F}\x{205F}\x{3000}]")


class IdLists:
    """Lists of ids by 64-bit key, in an open-addressing table that is read for many keys at once."""

    def __init__(self, bits: int = 22):
        self.mask = (1 << bits) - 1
        self.keys = np.zeros(1 << bits, np.uint64)
        self.entry = np.full(1 << bits, -1, np.int32)
        self.first = np.zeros(1 << (bits - 1), np.int64)
        self.count = np.zeros(1 << (bits - 1), np.int32)
        self.ids = np.zeros(1 << bits, np.int32)
        self.entries = self.used = 0

    def room(self, entries: int) -> bool:
        return self.entries + entries <= len(self.first)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Entry of each key, -1 if absent."""
        found = np.full(len(keys), -1, np.int32)
        slot = (keys & np.uint64(self.mask)).astype(np.int64)
        left = np.arange(len(keys))
        while len(left):
            entry, same = self.entry[slot], self.keys[slot] == keys[left]
            hit = (entry >= 0) & same
            found[left[hit]] = entry[hit]
            on = (entry >= 0) & ~same
            left, slot = left[on], (slot[on] + 1) & self.mask
        return found

    def add(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Add distinct absent keys with their ids, laid end to end."""
        n = len(keys)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used: self.used + len(ids)] = ids
        new = np.arange(self.entries, self.entries + n, dtype=np.int32)
        self.first[new] = self.used + np.cumsum(counts) - counts
        self.count[new] = counts
        self.entries, self.used = self.entries + n, self.used + len(ids)
        slot = (keys & np.uint64(self.mask)).astype(np.int64)
        while len(keys):
            free = self.entry[slot] < 0
            self.entry[slot[free]] = new[free]  # of several keys for one slot the last one stays
            self.keys[slot[free]] = keys[free]
            on = self.entry[slot] != new
            keys, new, slot = keys[on], new[on], (slot[on] + 1) & self.mask

    def gather(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the entries laid end to end, and the number of ids of each."""
        counts = self.count[entries].astype(np.int64)
        before = np.cumsum(counts) - counts
        take = np.repeat(self.first[entries] - before, counts)
        take += np.arange(len(take))
        return self.ids[take], counts


class ChunkEncoder:
    """Ids of texts from the ids of their chunks. Subclasses say how new chunks are encoded."""

    def __init__(self) -> None:
        self.seen = IdLists()

    def encode_chunks(self, chunks: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chunks laid end to end, and the number of ids of each."""
        raise NotImplementedError

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Whether a chunk starts at each byte, given the text before it."""
        space = (data == 32) | (data == 10)
        return space & ~np.concatenate([[False], space[:-1]])

    def encode_block(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts laid end to end, and the number of ids of each text."""
        data, at = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(column), np.int64)
        cut = self.cuts(data)
        cut[at[:-1][at[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys = span_hashes(data, starts, ends)
        entries = self.seen.find(keys)
        absent = np.flatnonzero(entries < 0)
        if len(absent):
            new, where = np.unique(keys[absent], return_index=True)
            if not self.seen.room(len(new)):
                self.seen = IdLists()
                absent = np.arange(len(keys))
                new, where = np.unique(keys, return_index=True)
                while not self.seen.room(len(new)):
                    self.seen = IdLists(int(self.seen.mask).bit_length() + 1)
            where = absent[where]
            whole = data.tobytes()
            ids, counts = self.encode_chunks([whole[a:b] for a, b in zip(starts[where], ends[where])])
            self.seen.add(new, ids, counts)
            entries[absent] = self.seen.find(keys[absent])
        ids, counts = self.seen.gather(entries)
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(total[np.searchsorted(starts, at)])


ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
#: Marks that never join the letter before them; the apostrophe does, as in 's.
MARK = np.zeros(256, bool)
MARK[list(b'.,;:!?#$%&*|()[]"')] = True


class TextTokenizer(ChunkEncoder):
    """Ids of the ``tokenizers`` library for a tokenizer file, without special tokens.

    Byte-level BPE files go by chunks; texts that hold unusual white space or the string of an added
    token, and all texts of other kinds of tokenizers, are encoded whole.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        state = json.loads(self.tokenizer.to_str())
        split = state.get("pre_tokenizer") or {}
        self.by_chunk = (state.get("normalizer") is None and state["model"]["type"] == "BPE"
                         and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and not state.get("truncation")
                         and not state.get("padding"))
        self.added = [t["content"] for t in state.get("added_tokens", [])]
        vocabulary = self.tokenizer.get_vocab()
        self.bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.bytes_of[list(vocabulary.values())] = [len(t) for t in vocabulary]

    def cuts(self, data: np.ndarray) -> np.ndarray:
        cut = super().cuts(data)
        cut[1:] |= MARK[data[1:]] & ASCII_LETTER[data[:-1]]
        return cut

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for x in lists for i in x], np.int32), np.array([len(x) for x in lists], np.int64)

    def encode_chunks(self, chunks: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Chunks that start with a blank and end with another character keep their ids when joined, which
        # saves a call for each; a token's length in bytes tells where the next chunk begins.
        texts = [c.decode() for c in chunks]
        joined = [i for i, c in enumerate(chunks) if c[0] in (10, 32) and c[-1] not in (10, 32)]
        parts: list[np.ndarray] = [np.zeros(0, np.int32)] * len(chunks)
        for at in range(0, len(joined), 500):
            some = joined[at: at + 500]
            ids, _ = self.whole(["".join(texts[i] for i in some)])
            stops = np.searchsorted(np.cumsum(self.bytes_of[ids]), np.cumsum([len(chunks[i]) for i in some])) + 1
            for i, part in zip(some, np.split(ids, stops[:-1])):
                parts[i] = part
        alone = sorted(set(range(len(chunks))) - set(joined))
        if alone:
            ids, counts = self.whole([texts[i] for i in alone])
            for i, part in zip(alone, np.split(ids, np.cumsum(counts)[:-1])):
                parts[i] = part
        return np.concatenate(parts).astype(np.int32), np.array([len(p) for p in parts], np.int64)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text column laid end to end, and the number of ids of each text; null is empty."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for _, block in text_blocks(column):
            odd = np.full(len(block), not self.by_chunk)
            if self.by_chunk:
                odd |= pc.match_substring_regex(block, OTHER_SPACE).to_numpy(zero_copy_only=False)
                for token in self.added:
                    odd |= pc.match_substring(block, token).to_numpy(zero_copy_only=False)
            if not odd.any():
                got, n = self.encode_block(block)
            else:
                some, n_some = self.encode_block(block.filter(pa.array(~odd)))
                rest, n_rest = self.whole(block.filter(pa.array(odd)).to_pylist())
                n = np.zeros(len(block), np.int64)
                n[~odd], n[odd] = n_some, n_rest
                got = np.zeros(n.sum(), np.int32)
                from_rest = np.repeat(odd, n)
                got[~from_rest], got[from_rest] = some, rest
            ids.append(got)
            counts.append(n)
        return np.concatenate(ids), np.concatenate(counts)


_loaded: dict[str, TextTokenizer] = {}


def tokenizer_for(path: str) -> TextTokenizer:
    """The tokenizer of a file, kept for the next task of the same Python worker."""
    if path not in _loaded:
        _loaded[path] = TextTokenizer(path)
    return _loaded[path]


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
