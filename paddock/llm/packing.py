"""Packing token documents into fixed-length training sequences by the sum-of-squares rule.

Open sequences are counted by the room left in them. A piece goes where the sum of the squared counts
becomes smallest: into a room that many sequences have, leaving one that few have, so that rooms stay
varied and later pieces of any length still find a fit. Pieces are placed longest first, and a new
sequence is opened only when no open one has room.

Each task packs its own documents in blocks of bounded size, so memory does not grow with the input. Sequences
that it can't fill are taken apart again, and their pieces are packed together with those of other tasks. Small
partitions thus waste no room, and large ones shuffle little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from paddock.llm.storage import materialize
from paddock.llm.tokens import tokenizer_for
from paddock.llm.words import text_blocks


def place_pieces(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Place pieces of 1 to ``capacity`` tokens in sequences; returns each sequence's piece numbers."""
    sequences: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1)
    counts[0] = -0.5  # a sequence that a piece fills up leaves its count and joins none
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        rooms = counts[size:capacity]
        change = np.where(rooms > 0, counts[:capacity - size] - rooms, np.inf)  # half the sum's change, less 1
        left = int(change.argmin()) if len(change) else 0
        if len(change) and change[left] < np.inf:
            sequence = with_room[left + size].pop()
            counts[left + size] -= 1
        else:
            left, sequence = capacity - size, len(sequences)
            sequences.append([])
        sequences[sequence].append(piece)
        if left:
            with_room[left].append(sequence)
            counts[left] += 1
    return sequences


def _placed(pieces: list[tuple], capacity: int, first_sequence: int, schema: pa.Schema,
            most_room: int) -> Iterator[pa.RecordBatch]:
    """Pieces with their sequence and place; both are null in sequences with more than ``most_room`` tokens left."""
    sizes = np.array([len(p[3]) // 4 for p in pieces], np.int64)
    rows: list[tuple] = []
    for number, sequence in enumerate(place_pieces(sizes, capacity), first_sequence):
        full = capacity - int(sizes[sequence].sum()) <= most_room
        offset = 0
        for i in sequence:
            rows.append((*pieces[i], number, offset) if full else (*pieces[i], None, None))
            offset += int(sizes[i])
    for at in range(0, len(rows), 4096):
        columns = zip(*rows[at: at + 4096])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _in_blocks(pieces: Iterator[list[tuple]], capacity: int, first_sequence: int, block: int, schema: pa.Schema,
               most_room: int) -> Iterator[pa.RecordBatch]:
    """Pack a task's pieces ``block`` at a time. No block has more sequences than pieces, which keeps numbers apart."""
    waiting: list[tuple] = []
    for some in pieces:
        waiting += some
        while len(waiting) >= block:
            yield from _placed(waiting[:block], capacity, first_sequence, schema, most_room)
            first_sequence += block
            del waiting[:block]
    if waiting:
        yield from _placed(waiting, capacity, first_sequence, schema, most_room)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int) -> Iterator[list[tuple]]:
    """Document id, piece number, start and token bytes of all pieces of some documents."""
    encoder = tokenizer_for(tokenizer)
    for batch in batches:
        keys = batch.column(0).to_pylist()
        for row, texts in text_blocks(batch.column(1)):
            ids, counts = encoder.encode(texts)
            stops = np.cumsum(counts)
            for key, stop, count in zip(keys[row:], stops.tolist(), counts.tolist()):
                whole = np.append(ids[stop - count: stop], end_id).astype("<u4").tobytes()
                first = (count + 1) % capacity or capacity  # the remainder leads, so later pieces are full
                cuts = [0, *range(first, count + 2, capacity)]
                yield [(key, n, a, whole[4 * a: 4 * b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                   id_column: str = "doc_id", text_column: str = "text", block: int = 16_384) -> DataFrame:
    """Tokenize documents, end each with ``end_id``, and pack them into sequences of ``capacity`` tokens.

    Only a document longer than a sequence is cut: into full pieces after a first one that takes the
    remainder. Returns one row per piece: the document's id, ``piece`` (from 0), ``start`` (the document's
    tokens before it), ``tokens`` (its ids as little-endian unsigned 32-bit integers), ``sequence_id`` and
    ``offset`` (its place in the sequence; pieces follow one another without gaps).

    Null text counts as empty and yields the end token alone. Rows that repeat, or have a null id, are
    packed like any others. Other columns are ignored. ``block`` bounds the pieces placed at once. A task keeps
    only sequences with at most 1/256 of their room left; the rest is packed again across tasks.
    """
    key = documents.schema[id_column].dataType
    out = T.StructType([
        T.StructField(id_column, key), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("tokens", T.BinaryType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(out)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 33
        yield from _in_blocks(_pieces(batches, tokenizer, capacity, end_id), capacity, task, block, schema, capacity // 256)

    def pack_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = (TaskContext.get().partitionId() << 33) + (1 << 62)
        left = (list(zip(*(column.to_pylist() for column in batch.columns[:4]))) for batch in batches)
        yield from _in_blocks(left, capacity, task, block, schema, capacity)

    packed = materialize(documents.select(id_column, text_column).mapInArrow(pack, out), "packed-pieces")
    left = packed.where("sequence_id IS NULL")
    tasks = max(1, left.count() // block)
    again = materialize(left.repartition(tasks).mapInArrow(pack_again, out), "packed-again")
    return packed.where("sequence_id IS NOT NULL").unionByName(again)
