"""SentencePiece encoding and decoding of text columns with a BPE model.

A text is cut into marked words: a word with the blanks before it, written as the model's word mark. The
distinct ones are sorted, so that they follow one another as in a depth-first walk of their trie. A forward
pass keeps, for every prefix of a word, the last piece of that prefix's encoding, and the next word goes on
from where it parts from the one before.

For BPE the last piece of a prefix is the one that fits the encoding before it: two pieces stand side by
side exactly if no merge across their border comes before the merges that made them. This gives the pieces
that merging letter by letter gives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paddock.llm.tokens import ChunkEncoder
from paddock.llm.words import text_blocks

MARK = "▁"


class PieceModel(ChunkEncoder):
    """Encoder and decoder for a SentencePiece BPE model file with byte fallback."""

    def __init__(self, path: str):
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(n)]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in range(n) if not special[i] and not model.is_byte(i)]
        if any(MARK in names[i].lstrip(MARK) for i in plain):
            raise ValueError("the model has pieces that go beyond a word")
        self.ids = {names[i]: i for i in plain}
        self.names = names
        self.longest = max(map(len, self.ids))
        by_score = sorted((i for i in plain if len(names[i]) > 1), key=lambda i: -model.get_score(i))
        self.rank = dict.fromkeys(plain, -1) | {i: r for r, i in enumerate(by_score)}
        self.halves: dict[int, tuple[int, int]] = {}
        for i in by_score:  # the last merge of each piece joins two that were there before it
            name = names[i]
            for cut in range(1, len(name)):
                a, b = self.ids.get(name[:cut]), self.ids.get(name[cut:])
                if (a is not None and b is not None and self.made(a) and self.made(b)
                        and max(self.rank[a], self.rank[b]) < self.rank[i] and self.border_holds(a, b, self.rank[i])):
                    self.halves[i] = a, b
                    break
        self.fits: dict[tuple[int, int], bool] = {}
        spelled = [b"" if special[i] else bytes([self.byte_ids.index(i)]) if model.is_byte(i)
                   else names[i].replace(MARK, " ").encode() for i in range(n)]
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.length = np.array([len(s) for s in spelled], np.int64)
        self.begin = np.cumsum(self.length) - self.length

    def made(self, piece: int) -> bool:
        """Whether merging can make the piece at all."""
        return self.rank[piece] < 0 or piece in self.halves

    def border_holds(self, a: int, b: int, limit: float) -> bool:
        """Whether no merge across the border of two pieces comes before ``limit`` or their own merges."""
        while True:
            joined = self.ids.get(self.names[a] + self.names[b])
            if joined is not None and self.rank[joined] < limit:
                return False
            if self.rank[a] < 0 and self.rank[b] < 0:
                return True
            if self.rank[a] > self.rank[b]:
                limit, a = self.rank[a], self.halves[a][1]
            else:  # of equal merges the left one comes first, here the one across
                limit, b = self.rank[b] + 0.5, self.halves[b][0]

    def encode_chunks(self, chunks: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = [c.decode().replace(" ", MARK) for c in chunks]
        result: list[list[int]] = [[]] * len(words)
        before, last, start = "", [-1], [0]
        for i in sorted(range(len(words)), key=words.__getitem__):
            word = words[i]
            same = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                same += 1
            del last[same + 1:], start[same + 1:]
            for end in range(same + 1, len(word) + 1):
                piece, begin = self.last_piece(word, end, last)
                last.append(piece)
                start.append(begin)
            pieces, end = [], len(word)
            while end:
                piece, begin = last[end], start[end]
                pieces += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(word[begin:end].encode())]
                end = begin
            result[i] = pieces[::-1]
            before = word
        return (np.array([p for pieces in result for p in pieces], np.int32),
                np.array([len(pieces) for pieces in result], np.int64))

    def last_piece(self, word: str, end: int, last: list[int]) -> tuple[int, int]:
        """The piece that ends the encoding of ``word[:end]``, and its start; -1 for an unknown letter."""
        for begin in range(max(0, end - self.longest), end):
            piece = self.ids.get(word[begin:end])
            if piece is None or not self.made(piece):
                continue
            left = last[begin]
            if left < 0:
                return piece, begin
            fits = self.fits.get((left, piece))
            if fits is None:
                if len(self.fits) > 2_000_000:
                    self.fits.clear()
                fits = self.fits[left, piece] = self.border_holds(left, piece, np.inf)
            if fits:
                return piece, begin
        return -1, end - 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts laid end to end, and the number of ids of each. A blank goes before every text."""
        marked = pc.binary_join_element_wise(" ", pc.replace_substring(texts, MARK, " "), "")
        return self.encode_block(pc.if_else(pc.equal(pc.binary_length(texts), 0), "", marked))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Texts of the ids; the blank before each text is left out again."""
        length = self.length[ids]
        take = np.repeat(self.begin[ids] - (np.cumsum(length) - length), length)
        take += np.arange(len(take))
        data = self.spelled[take]
        ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(counts)])]
        first = ends[:-1][(ends[:-1] < ends[1:])]
        first = first[data[first] == 32]
        ends -= np.searchsorted(first, ends)
        data = np.delete(data, first)
        return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


_loaded: dict[str, PieceModel] = {}


def model_for(path: str) -> PieceModel:
    """The model of a file, kept for the next task of the same Python worker."""
    if path not in _loaded:
        _loaded[path] = PieceModel(path)
    return _loaded[path]


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and the SentencePiece ``ids`` of each text; none for null and empty texts.

    Rows that repeat are encoded alike. Other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = model_for(model)
        for batch in batches:
            for row, texts in text_blocks(batch.column(1)):
                ids, counts = encoder.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), lists], ["doc_id", "ids"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add the ``text`` that the ``ids`` spell; null ids give an empty text.

    The word mark itself, if a text had it, comes back as a blank; all else comes back as it was. Ids that
    spell no valid UTF-8 have their stray bytes replaced.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = model_for(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                lists = part.column(1)
                counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                texts = decoder.decode(lists.flatten().to_numpy(zero_copy_only=False), counts)
                try:
                    texts = texts.cast(pa.string())
                except pa.ArrowInvalid:
                    texts = pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), lists, texts], ["doc_id", "ids", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids array<int>, text string")
