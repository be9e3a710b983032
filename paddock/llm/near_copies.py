"""Joining documents whose sets of five-word runs are alike, along randomly chosen paths.

A run of the join splits all sets by one sampled token each: sets that share much of their tokens mostly
choose the same one. A part of few sets is compared in full at once; a larger one is split again the same
way with fresh choices, at most four times. Two sets of similarity s stay together with chance s^4 or more,
and the join is run again until the chance to have missed a pair is below the wanted one.

Texts of the same words count as one and enter only once. A pair that meets in several runs is compared
in the first of them, so links are counted once, in the task that finds them, and never listed in pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.listed import mark_listed
from paddock.llm.storage import materialize
from paddock.llm.words import Words, mix, text_blocks, window_hashes

DEPTH, SHINGLE = 4, 5
#: Least chance that a pair just similar enough meets in some run.
RECALL = 0.9997
#: Parts of at most this many sets are not split any further.
SMALL = 8
#: Sets of one part that a task compares with each other; larger parts are dealt out in tiles.
TILE = 2048


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and the first of each text (and the end).

    A text of fewer words has one run of them all; one without words has none.
    """
    hashes = words.hashes()
    windows = window_hashes(np.concatenate([hashes, np.zeros(SHINGLE - 1, np.uint64)]), SHINGLE)
    counts = words.counts
    number = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(number)])
    at = np.repeat(words.first[:-1] - first[:-1], number) + np.arange(first[-1])
    result = windows[at]
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE)):
        own = hashes[words.first[i]: words.first[i + 1]]
        result[first[i]] = window_hashes(own, len(own))[0]
    return result, first


def text_keys(words: Words) -> np.ndarray:
    """A hash of each text's words in order; 0 for texts without words."""
    result = np.zeros(len(words.counts), np.uint64)
    full = np.flatnonzero(words.counts)
    if len(full):
        place = np.arange(words.first[-1]) - np.repeat(words.first[:-1], words.counts)
        terms = mix(words.hashes() + mix(place.astype(np.uint64)))
        result[full] = mix(np.add.reduceat(terms, words.first[full])) | np.uint64(1)
    return result


def chosen_paths(tokens: np.ndarray, first: np.ndarray, runs: int, depth: int) -> np.ndarray:
    """Where each non-empty set is after each split of each run: the tokens it chose so far, as one hash."""
    sizes = np.diff(first)
    paths = np.zeros((len(sizes), runs * depth), np.uint64)
    for run in range(runs):
        path = mix(np.full(len(sizes), run + 1, np.uint64))
        for split in range(depth):
            # Of a set's tokens the one with the lowest hash is chosen; the hash depends on the path so far.
            order = (tokens ^ np.repeat(path, sizes)) * np.uint64(0xD6E8FEB86659FD93)
            order ^= order >> np.uint64(32)
            path = mix(path + np.minimum.reduceat(order * np.uint64(0xD6E8FEB86659FD93), first[:-1]))
            paths[:, run * depth + split] = path
    return paths


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def distinct_counts(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of different tokens of each text."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((tokens, owner))
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[order][1:] != tokens[order][:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[new], minlength=len(first) - 1)


def fingerprints(documents: DataFrame, runs: int, depth: int) -> DataFrame:
    """``doc_id``, ``text`` (a hash of its words in order, 0 for none), ``size`` of the set and ``paths`` of each document."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_blocks(batch.column(1)):
                words = Words.of(texts)
                tokens, first = shingles(words)
                full = np.flatnonzero(np.diff(first))
                paths = np.zeros((len(texts), runs * depth), np.uint64)
                if len(full):
                    paths[full] = chosen_paths(tokens, np.append(first[full], first[-1]), runs, depth)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * runs * depth, pa.int32()), _signed(paths.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), _signed(text_keys(words)), pa.array(distinct_counts(tokens, first)), lists],
                    ["doc_id", "text", "size", "paths"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(fingerprint, f"doc_id {id_type}, text long, size long, paths array<long>")


def by_group(batches: Iterator[pa.RecordBatch], keys: int, most_bytes: int = 1 << 26) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join up record batches sorted by their first ``keys`` columns so that no group is torn apart.

    Yields tables of whole groups with the first row of each (and the end).
    """
    held: list[pa.RecordBatch] = []

    def edges(table: pa.Table) -> np.ndarray:
        changed = np.zeros(max(len(table) - 1, 0), bool)
        for i in range(keys):
            values = table.column(i).to_numpy()
            changed |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(changed) + 1, [len(table)]])

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.nbytes for b in held) >= most_bytes:
            table = pa.Table.from_batches(held).combine_chunks()
            first = edges(table)
            if len(first) > 2:
                yield table.slice(0, first[-2]), first[:-1]
                held = table.slice(first[-2]).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, edges(table)


def _meet_first(paths: np.ndarray, others: np.ndarray, run: int) -> np.ndarray:
    """Which pairs of rows of two path tables do not meet in any run before ``run``."""
    new = np.ones((len(paths), len(others)), bool)
    for earlier in range(run):
        new &= paths[:, earlier][:, None] != others[:, earlier][None]
    return new


def _sizes_fit(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    return np.minimum(a, b) >= similarity * np.maximum(a, b) - 1e-9


def _path_table(column: pa.ChunkedArray, runs: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, runs)


def _needed(runs: int, similarity: float) -> Callable:
    """Keep the members of each part that meet someone there for the first time.

    Sets whose sizes differ too much to be alike do not count.
    """

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in by_group(batches, 3):
            paths, run = _path_table(table["paths"], runs), table["run"].to_numpy()
            crossing = table["left"].to_numpy() != table["right"].to_numpy()
            tile, own = table["tile"].to_numpy(), table["size"].to_numpy()
            sizes = np.diff(first)
            keep = np.zeros(len(table), bool)
            pairs = first[:-1][sizes == 2]  # most parts are pairs: all of them at once
            if len(pairs):
                same = (paths[pairs] == paths[pairs + 1]) & (np.arange(runs) < run[pairs][:, None])
                new = ~same.any(1) & (~crossing[pairs] | (tile[pairs] != tile[pairs + 1]))
                new &= _sizes_fit(own[pairs], own[pairs + 1], similarity)
                keep[pairs[new]] = keep[pairs[new] + 1] = True
            for a, b in zip(first[:-1][sizes > 2], first[1:][sizes > 2]):
                new = _meet_first(paths[a:b], paths[a:b], run[a]) & _sizes_fit(own[a:b, None], own[None, a:b], similarity)
                np.fill_diagonal(new, False)
                if crossing[a]:
                    new &= tile[a:b][:, None] != tile[a:b][None]
                keep[a:b] = new.any(1)
            yield from table.filter(pa.array(keep)).to_batches()

    return needed


def common_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """Numbers of common elements of every two sets of distinct hashes."""
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(place, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    on = shared[place]
    owner, column = owner[on], column[place[on]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    result = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        result += part @ part.T
    return result


def _linked(runs: int, similarity: float) -> Callable:
    """Compare what meets in each part; yields each linked text with its links there and one neighbour."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in by_group(batches, 3):
            sets = {}
            for row, texts in text_blocks(table["words"].chunk(0)):
                words = Words.of(texts)
                tokens, at = shingles(words)
                same = text_keys(words).view(np.int64) == table["text"].to_numpy()[row: row + len(texts)]
                for i in np.flatnonzero(same):
                    sets[row + int(i)] = np.unique(tokens[at[i]: at[i + 1]])
            paths, run, copies = _path_table(table["paths"], runs), table["run"].to_numpy(), table["copies"].to_numpy()
            text, tile = table["text"].to_numpy(), table["tile"].to_numpy()
            crossing = table["left"].to_numpy() != table["right"].to_numpy()
            out: list[np.ndarray] = []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                rows = [i for i in range(a, b) if i in sets]
                rows = np.array(rows)[np.unique(text[rows], return_index=True)[1]] if len(rows) > 1 else rows
                if len(rows) < 2:
                    continue
                own = [sets[i] for i in rows]
                size = np.array([len(s) for s in own], np.float64)
                common = common_tokens(own).astype(np.float64)
                alike = common >= similarity * (size[:, None] + size[None] - common) - 1e-9
                alike &= _meet_first(paths[rows], paths[rows], run[a])
                if crossing[a]:
                    alike &= tile[rows][:, None] != tile[rows][None]
                np.fill_diagonal(alike, False)
                on = np.flatnonzero(alike.any(1))
                if len(on):
                    # Naming its least neighbour alone would tear groups apart; its part's root does not.
                    out.append(np.stack([text[rows[on]], _roots(alike, text[rows])[on], alike[on] @ copies[rows]]))
            found = np.concatenate(out, axis=1) if out else np.zeros((3, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], ["text", "root", "links"])

    return linked


def _roots(alike: np.ndarray, names: np.ndarray) -> np.ndarray:
    """The least name among all rows that links connect with each row."""
    root = names.copy()
    while True:
        near = np.array([root[row].min(initial=own) for row, own in zip(alike, root)])
        if (near == root).all():
            return root
        root = near


def connected(edges: DataFrame) -> DataFrame:
    """The least node (``root``) that edges (``a``, ``b``) connect with each node.

    Alternates between tying each node's greater neighbours to its least one, and its smaller ones, until
    only stars are left. Tables shrink to one row per node, and every step is written, so that neither a
    hub nor a long chain piles up work or lineage.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = materialize(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .where("a != b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        following = materialize(small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                                .unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")
        sums = [t.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() for t in (edges, following)]
        edges = following
        if sums[0] == sums[1]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def runs_for(recall: float, similarity: float, depth: int) -> int:
    """Runs after which a pair of this similarity has met with chance ``recall`` even if all its parts are split to the end."""
    return 1 if similarity >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth))


def split_parts(texts: DataFrame, runs: int, depth: int, small: int) -> DataFrame:
    """Split all sets in every run until parts are small; returns the members of parts of two or more.

    Columns are ``run``, ``path`` (names the part), ``text`` and ``n``, the size of the part.
    """
    def counted(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy("run", "path").agg(F.count("*").alias("n")).where("n > 1")
        return materialize(rows.join(sizes, ["run", "path"]), "parts")

    first = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda run: F.col("paths")[run * depth])
    rows = counted(texts.select("text", F.posexplode(first).alias("run", "path")))
    done = rows.where(F.col("n") <= small) if depth > 1 else rows
    for split in range(1, depth):
        crowded = rows.where(F.col("n") > small)
        if crowded.isEmpty():
            break
        if split == 1:  # only texts in crowded parts bring their further choices along
            crowded = crowded.join(texts.select("text", "paths"), "text").withColumn(
                "further", F.slice("paths", F.col("run") * depth + 1, depth))
        rows = counted(crowded.select("text", "run", F.col("further")[split].alias("path"), "further"))
        done = done.unionByName((rows.where(F.col("n") <= small) if split < depth - 1 else rows).drop("further"))
    return done


def near_copy_classes(documents: DataFrame, similarity: float = 0.8, recall: float = RECALL, depth: int = DEPTH,
                      small: int = SMALL) -> DataFrame:
    """Class and number of links of every document.

    Two documents are linked if their sets of five-word runs have a Jaccard similarity of ``similarity`` or
    more; words are split at white space and compared as they are. A link just that close is found with
    chance ``recall`` or more, closer ones more surely. Returns ``doc_id``, ``class_id`` (the
    least id that links connect with the document) and ``n_links`` (other documents linked to it, copies
    included). Documents without words, null text included, have no links and form their own class. Rows
    that repeat count as copies of each other; null ids are counted but never name a class.
    """
    runs = runs_for(recall, similarity, depth)
    prints = materialize(fingerprints(documents, runs, depth), "fingerprints")
    texts = materialize(prints.where("text != 0").groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("paths").alias("paths")), "distinct-texts")

    parts = split_parts(texts, runs, depth, small)
    # Where a text ended up in each run; its own hash, which no other text has, where it was alone.
    ends = F.map_from_entries(F.collect_list(F.struct("run", "path")))
    ended = parts.groupBy("text").agg(ends.alias("ends")).select("text", F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)), lambda run: F.coalesce(F.col("ends")[run], F.col("text"))).alias("paths"))
    # A part of n texts is dealt out in tiles; every two of them, and each with itself, meet in one task.
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    members = (parts.withColumn("tile", F.pmod(F.xxhash64("text"), tiles).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
               .select("path", F.least("tile", "other").alias("left"), F.greatest("tile", "other").alias("right"),
                       "run", "tile", "text"))
    meeting = _sorted_groups(members.join(ended, "text").join(texts.select("text", "copies", "size"), "text").select(
        "path", "left", "right", "run", "tile", "text", "copies", "size", "paths"))
    first_met = materialize(meeting.mapInArrow(_needed(runs, similarity), meeting.schema), "first-meetings")

    wanted = materialize(first_met.select("text").distinct().join(texts.select("text", "doc_id"), "text")
                         .select("doc_id", F.col("text").alias("key")), "texts-to-compare")
    words = (mark_listed(documents.select("doc_id", F.col("text").alias("words")), "doc_id", wanted, "wanted").where("wanted")
             .join(wanted, "doc_id").select(F.col("key").alias("text"), "words"))
    compared = _sorted_groups(first_met.join(words, "text").select(*first_met.columns, "words"))
    links = materialize(compared.mapInArrow(_linked(runs, similarity), "text long, root long, links long"), "links-by-part")

    roots = connected(links.select(F.col("text").alias("a"), F.col("root").alias("b")))
    found = (texts.select("text", "doc_id", "copies")
             .join(links.groupBy("text").agg(F.sum("links").alias("links")), "text", "left")
             .join(roots.withColumnRenamed("node", "text"), "text", "left")
             .select("text", "doc_id", F.coalesce("root", "text").alias("root"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    found = materialize(found, "text-classes")
    classes = found.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    named = found.join(classes, "root").select("text", "class_id", "n_links")
    return prints.select("doc_id", "text").join(named, "text", "left").select(
        "doc_id", F.when(F.col("text") == 0, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _sorted_groups(members: DataFrame) -> DataFrame:
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return members.repartition(parts, "path", "left", "right").sortWithinPartitions("path", "left", "right")


def drop_near_copies(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep the document with the least id of each class, once.

    Of rows that share an id each text is judged by itself. Rows with a null id are kept.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("version")))
    rows = documents.select(key.alias("doc_id"), "text", F.struct("*").alias("row"))
    extra = materialize(near_copy_classes(rows.select("doc_id", "text"), similarity).where("doc_id != class_id")
                        .select("doc_id").distinct(), "near-copies")
    repeated = rows.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    # Only rows that may have to go are dealt out by id; the others stay where they are.
    marked = mark_listed(rows, "doc_id", materialize(extra.unionByName(repeated), "near-copies-and-repeated-rows"), "marked")
    judged = marked.where("marked").join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return marked.where("NOT marked").unionByName(judged).select("row.*")
