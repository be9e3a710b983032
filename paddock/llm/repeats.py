"""Removing passages that also stand earlier in the corpus, found in a two-level suffix tree.

Every word begins a suffix, and a passage of 20 words that stands twice is a node 20 words deep with two
suffixes below it. Tasks hold parts of the tree by prefix. Prefixes of six words come first: a suffix whose
prefix nothing else shares is a leaf already and goes no further. Only shared prefixes are followed to 20
words, where the nodes with more than one suffix are the repeats; runs of them make up the longest ones.

Of any 20 words in a row the six with the lowest hash stand for the rest at the first level, the same ones
wherever the passage stands, so that about one suffix in eight has to be looked at. Prefixes are compared by
hashes, of 128 bits at the deep level. Of texts that are equal as a whole only the first enters. Each batch
of texts settles its own repeats and sends every prefix on once, so a passage that is everywhere is no
heavier than others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.near_copies import by_group
from paddock.llm.words import Words, mix, text_blocks, whole_windows, window_hashes

#: Words of a passage, and of the prefixes of the first level.
PASSAGE, PREFIX = 20, 6


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Least or greatest of every ``width`` values in a row."""
    result, size = values, 1
    while 2 * size <= width:
        result, size = pick(result[:-size], result[size:]), 2 * size
    return pick(result[:len(values) - width + 1], result[width - size:][:len(values) - width + 1])


def _prefixes(hashes: np.ndarray, whole: np.ndarray, passage: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the short prefixes at all words, and the lowest within each passage (0: not one text)."""
    prefixes = window_hashes(hashes, PREFIX) | np.uint64(1)
    return prefixes, np.where(whole, _sliding(np.minimum, prefixes, passage - PREFIX + 1), np.uint64(0))


def _spread(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1).astype(np.uint64)).view(np.int64)


def _first_level(passage: int) -> Callable:
    """Each text's standing prefixes, once: as ``key``, or as ``prefix`` where this batch has it again."""

    def level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows, often = [], [], []
            for row, texts in text_blocks(batch.column(2)):
                words = Words.of(texts)
                if words.first[-1] < passage:
                    continue
                whole = whole_windows(words.first, passage)
                prefixes, lowest = _prefixes(words.hashes(), whole, passage)
                width = passage - PREFIX + 1
                edge = np.zeros(width - 1, np.uint64)
                standing = np.flatnonzero(prefixes == _sliding(np.maximum, np.concatenate([edge, lowest, edge]), width))
                text = np.searchsorted(words.first, standing, "right") - 1
                order = np.lexsort((text, prefixes[standing]))
                prefix, text = prefixes[standing][order], text[order]
                start = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (text[1:] != text[:-1])))[:len(prefix)]
                found.append(prefix[start])
                rows.append(text[start] + row)
                often.append(np.diff(np.append(start, len(prefix))) > 1)
            if not found:
                continue
            prefix, row, again = np.concatenate(found), np.concatenate(rows), np.concatenate(often)
            order = np.argsort(prefix, kind="stable")
            prefix, row, again = prefix[order], row[order], again[order]
            start = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))[:len(prefix)]
            size = np.diff(np.append(start, len(prefix)))
            sure = np.repeat((size > 1) | np.logical_or.reduceat(again, start), size) if len(start) else again
            # Sure ones go anywhere; one of each prefix still has to meet those of other batches.
            key = np.concatenate([_spread(int(sure.sum())), prefix[start].view(np.int64)])
            take = np.concatenate([np.flatnonzero(sure), start])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), batch.column(0).take(pa.array(row[take])), batch.column(1).take(pa.array(row[take])),
                 pa.array(np.where(np.arange(len(take)) < sure.sum(), prefix[take].view(np.int64), 0))],
                ["key", "doc_id", "version", "prefix"])

    return level


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, first in by_group(batches, 1):
        size, sure = np.diff(first), table["prefix"].to_numpy() != 0
        prefix = np.where(sure, table["prefix"].to_numpy(), table["key"].to_numpy())
        kept = table.select(["doc_id", "version"]).append_column("prefix", pa.array(prefix))
        yield from kept.filter(pa.array(np.repeat(size > 1, size) | sure)).to_batches()


def _runs(row: np.ndarray, start: np.ndarray, *same: np.ndarray) -> np.ndarray:
    """Where runs of consecutive passages of one row begin, and the end; also cut where ``same`` changes."""
    if not len(row):
        return np.zeros(1, np.int64)
    cut = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
    for values in same:
        cut |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(cut) + 1, [len(row)]])


def _later_ones(rank: np.ndarray, start: np.ndarray, *passage: np.ndarray) -> np.ndarray:
    """Which passages also start earlier, by document (``rank``) and word; ``passage`` tells them apart."""
    order = np.lexsort((start, rank, *passage))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for values in passage:
        new[1:] |= values[order][1:] != values[order][:-1]
    head = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    result = np.zeros(len(order), bool)
    result[order] = (rank[order] != rank[head]) | (start[order] != start[head])
    return result


def _ranks(ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.unique(ids.to_numpy(zero_copy_only=False) if isinstance(ids, pa.Array) else ids.to_numpy(), return_inverse=True)[1]


def _second_level(passage: int) -> Callable:
    """Passages below shared prefixes.

    Consecutive ones below one prefix make up a row: their hashes, and where the first starts. Those that
    this batch has earlier are settled; runs of them become rows with ``stop`` instead.
    """

    def level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nothing = np.zeros(0, np.int64)
            parts, copies = [(nothing.view(np.uint64), nothing.view(np.uint64), nothing, nothing)], [(nothing, nothing)]
            for row, texts in text_blocks(batch.column(2)):
                lists = batch.column(3).slice(row, len(texts))
                shared = lists.flatten().to_numpy(zero_copy_only=False)
                words = Words.of(texts)
                if not len(shared) or words.first[-1] < passage:
                    continue
                hashes = words.hashes()
                prefixes, lowest = _prefixes(hashes, whole_windows(words.first, passage), passage)
                owner = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))[-len(shared):]
                copy = np.zeros(len(texts), bool)
                copy[owner[shared == 0]] = True
                copy &= words.counts >= passage
                copies.append((np.flatnonzero(copy) + row, words.counts[copy] - passage + 1))
                shared = np.sort(np.unique(shared).view(np.uint64))
                at = np.minimum(np.searchsorted(shared, prefixes), len(shared) - 1)
                marked = np.where(shared[at] == prefixes, prefixes, np.uint64(2**64 - 1))
                start = np.flatnonzero((_sliding(np.minimum, marked, passage - PREFIX + 1) == lowest) & (lowest > 0))
                text = np.searchsorted(words.first, start, "right") - 1
                start, text = start[~copy[text]], text[~copy[text]]
                parts.append((lowest[start], window_hashes(hashes, passage)[start], text + row, start - words.first[text]))
            prefix, window, row, start = map(np.concatenate, zip(*parts))
            later = _later_ones(_ranks(batch.column(0))[row], start, window, prefix)
            known = _runs(row[later], start[later])
            one = _runs(row[~later], start[~later], prefix[~later])
            copied, stop = map(np.concatenate, zip(*copies))
            rows = np.concatenate([row[~later][one[:-1]], row[later][known[:-1]], copied])
            settled = len(rows) - len(one) + 1
            offsets = np.concatenate([one, np.full(settled, one[-1])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([prefix[~later][one[:-1]].view(np.int64), _spread(settled)])),
                 batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                 pa.array(np.concatenate([start[~later][one[:-1]], start[later][known[:-1]], np.zeros_like(copied)]), pa.int32()),
                 pa.array(np.concatenate([np.zeros(len(one) - 1, np.int64), start[later][known[1:] - 1] + 1 if len(known) > 1
                                          else nothing, stop]), pa.int32()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(window[~later].view(np.int64)))],
                ["key", "doc_id", "version", "start", "stop", "windows"])

    return level


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of passages that are not the first of their kind below a prefix, and all settled ones."""
    for table, first in by_group(batches, 1):
        table = table.combine_chunks()
        lists = table["windows"].chunk(0)
        counts = np.diff(lists.offsets.to_numpy())
        row = np.repeat(np.arange(len(table)), counts)
        start = table["start"].to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        prefix = np.repeat(np.arange(len(first) - 1), np.diff(first))[row]
        later = _later_ones(_ranks(table["doc_id"])[row], start, lists.flatten().to_numpy(), prefix)
        row, start = row[later], start[later]
        runs = _runs(row, start)
        settled = np.flatnonzero(table["stop"].to_numpy())
        rows = pa.array(np.concatenate([row[runs[:-1]], settled]))
        ends = start[runs[1:] - 1] + 1 if len(row) else start
        yield pa.RecordBatch.from_arrays(
            [table["doc_id"].chunk(0).take(rows), table["version"].chunk(0).take(rows),
             pa.array(np.concatenate([start[runs[:-1]], table["start"].to_numpy()[settled]]), pa.int32()),
             pa.array(np.concatenate([ends, table["stop"].to_numpy()[settled]]), pa.int32())],
            ["doc_id", "version", "start", "stop"])


def _without(passage: int) -> Callable:
    """Texts without the words of the given passages. A word that stays keeps the white space before it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_blocks(batch.column(1)):
                words = Words.of(texts)
                spans = batch.column(2).slice(row, len(texts))
                counts = np.diff(spans.offsets.to_numpy()) * spans.is_valid().to_numpy(zero_copy_only=False)
                flat = spans.flatten()
                removed = np.zeros(len(texts), np.int64)
                result = batch.column(1).slice(row, len(texts))
                if len(flat):
                    base = np.repeat(words.first[:-1], counts)
                    depth = np.zeros(words.first[-1] + 1, np.int64)
                    np.add.at(depth, base + flat.field(0).to_numpy(), 1)
                    np.add.at(depth, base + flat.field(1).to_numpy() + passage - 1, -1)
                    gone = np.cumsum(depth[:-1]) > 0
                    total = np.concatenate([[0], np.cumsum(gone)])
                    removed = total[words.first[1:]] - total[words.first[:-1]]
                    changed = result.to_pylist()
                    for i in np.flatnonzero(removed).tolist():
                        a, b = words.first[i], words.first[i + 1]
                        edges = np.append(words.ends[a: b - 1], words.ends[b - 1])
                        begin = np.append(words.starts[a], edges[:-1])
                        stay = np.flatnonzero(~gone[a:b])
                        runs = np.split(stay, np.flatnonzero(np.diff(stay) > 1) + 1) if len(stay) else []
                        kept = b"".join(words.data[begin[r[0]]: edges[r[-1]]].tobytes() for r in runs)
                        changed[i] = kept.decode().lstrip(" \t\n\x0b\x0c\r")
                    result = pa.array(changed, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), result, pa.array(words.counts), pa.array(removed),
                     batch.column(3).slice(row, len(texts))], ["doc_id", "text", "n_words", "n_removed", "others"])

    return cut


def remove_repeats(documents: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Remove every word within ``passage`` words in a row that also start earlier in the corpus.

    Earlier means in a document of smaller id, or before in the same one; passages are judged as the
    documents came, not on what is left. Returns the documents with the text that remains (null stays null)
    and with ``n_words`` (before) and ``n_removed``, which replace columns of these names. Rows with a null id
    stay whole and make no passage a repeat; rows that repeat one id count as the same document, so neither
    makes the other's words repeats where they start alike.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    names = [c for c in documents.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    version = F.xxhash64("text").bitwiseAND(0xFFFF).cast("int")  # tells texts apart that repeat an id
    keyed = documents.select("doc_id", version.alias("version"), "text",
                             F.struct(F.lit(0).alias("_"), *names).alias("others"))
    # Two joins below meet the same texts with the same columns, so that they are dealt out once.
    texts = keyed.repartition(parts, "doc_id", "version")
    named = keyed.where("doc_id IS NOT NULL")

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.repartition(parts, "key").sortWithinPartitions("key")

    def listed(rows: DataFrame, name: str, value: str | Column) -> DataFrame:
        return rows.groupBy("doc_id", "version").agg(F.collect_list(value).alias(name))

    owner = f"doc_id {id_type}, version int"
    whole = named.select("doc_id", "version", F.xxhash64("text").alias("a"), F.hash("text").alias("b"))
    firsts = whole.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Prefix 0, which no words have, marks a text that an earlier document has as a whole.
    copies = whole.join(firsts, ["a", "b"]).where("doc_id > first").select("doc_id", "version", F.lit(0).cast("long").alias("prefix"))
    prefixes = named.select("doc_id", "version", "text").mapInArrow(_first_level(passage), f"key long, {owner}, prefix long")
    shared = grouped(prefixes).mapInArrow(_shared, f"{owner}, prefix long").unionByName(copies)
    followed = texts.join(listed(shared, "shared", "prefix"), ["doc_id", "version"], "left").select(
        "doc_id", "version", "text", "shared", "others").mapInArrow(
        _second_level(passage), f"key long, {owner}, start int, stop int, windows array<long>")
    later = grouped(followed).mapInArrow(_later, f"{owner}, start int, stop int")
    spans = listed(later, "spans", F.struct("start", "stop"))
    others = keyed.schema["others"].dataType.simpleString()
    return texts.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans", "others").mapInArrow(
        _without(passage), f"doc_id {id_type}, text string, n_words long, n_removed long, others {others}").select(
        *[F.col("others")[c].alias(c) if c in names else c for c in documents.columns if c not in ("n_words", "n_removed")],
        "n_words", "n_removed")
