"""Phrases whose words stand together more often than their parts would by chance.

Phrases are counted from two words up. A phrase can only be frequent if the two phrases one word shorter
within it are, so each length counts only places where both may be frequent, by a Bloom filter of the ones
found before. Tasks count phrases in quotient filters, which are merged across tasks range by range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.coded_words import CodedWords, coded_words
from paddock.llm.quotient_filter import QUOTIENT_BITS, QuotientFilter, permuted, unpermuted
from paddock.llm.storage import materialize
from paddock.llm.words import mix

#: Marks that end a piece of text; no phrase crosses them.
PIECE_END = np.zeros(256, bool)
PIECE_END[[*b".,;:!?", *range(10, 14)]] = True
LETTER = ~PIECE_END
LETTER[[9, 32]] = False
#: Bits of word ids; tests lower it to see ids that clash.
ID_BITS = 64
#: Entries a task holds before it sends its filter on.
MOST_ENTRIES = 1 << 20
#: Bits of the Bloom filter every task holds. With more phrases it lets more rare ones through, which are counted in vain.
MOST_FILTER_BITS = 1 << 28


def word_ids(batch: pa.RecordBatch, seed: int, bits: int) -> Iterator[tuple[int, CodedWords, np.ndarray]]:
    """Blocks of texts with the id of the word at each place; words of different langs have different ids."""
    langs = batch["lang"].dictionary_encode()
    keep = np.uint64(2**bits - 1)
    hashed = lambda values: np.array([xxhash.xxh64_intdigest(v, seed) for v in values.to_pylist()], np.uint64)
    lang_ids = mix(hashed(langs.dictionary) + np.uint64(seed + 1))[langs.indices.to_numpy()]
    for row, block in coded_words(batch["text"], LETTER, PIECE_END):
        yield row, block, mix(hashed(block.words)[block.codes] ^ lang_ids[row + block.texts]) & keep


def count_words(docs: DataFrame) -> tuple[DataFrame, int]:
    """``lang``, ``word``, ``id`` and count ``n`` of all words, and the seed under which no two share an id."""
    bits = ID_BITS
    for seed in range(1000):

        def count(batches: Iterator[pa.RecordBatch], seed: int = seed) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, block, ids in word_ids(batch, seed, bits):
                    # An id may be shared by mistake, so words are told apart by their codes as well.
                    text_lang = batch["lang"].dictionary_encode().indices.to_numpy().astype(np.int64)[row + block.texts]
                    key, where, n = np.unique(text_lang * max(len(block.words), 1) + block.codes, return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch["lang"].take(pa.array(row + block.texts[where])),
                         block.words.take(pa.array(block.codes[where])).cast(pa.string()),
                         pa.array(ids[where].view(np.int64)), pa.array(n)], ["lang", "word", "id", "n"])

        words = materialize(docs.mapInArrow(count, "lang string, word string, id long, n long").groupBy(
            "lang", "word", "id").agg(F.sum("n").alias("n")), "words")
        if words.groupBy("id").count().where("count > 1").isEmpty():
            return words, seed
    raise ValueError(f"the words need ids of more than {bits} bits")


def frequent_filter(phrases: DataFrame) -> np.ndarray:
    """Bits of a Bloom filter with one place per ``hash``; its size follows the number of phrases up to a bound."""
    bits = min(MOST_FILTER_BITS, 1 << max(15, (16 * phrases.count()).bit_length()))
    place = phrases.select(F.col("hash").bitwiseAND(bits - 1).alias("place"))
    parts = place.groupBy(F.shiftright("place", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("place").bitwiseAND(32767)).alias("bits")).toArrow()
    result = np.zeros((bits >> 15, 4096), np.uint8)
    for part, held in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        result[part] = np.frombuffer(held, np.uint8)
    return result.ravel()


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(len(bits) * 8 - 1)
    return bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def count_phrases(docs: DataFrame, size: int, shorter: DataFrame, seed: int, n_words: int, least: int) -> DataFrame:
    """Phrases of ``size`` words that occur ``least`` times: their word ``ids``, ``hash`` and count ``n``.

    ``shorter`` holds the frequent phrases of one word less.
    """
    bits, frequent = ID_BITS, frequent_filter(shorter)
    # A range of the merged filter takes about a million places of the corpus, so that it fits a task.
    range_bits = min(QUOTIENT_BITS, max(3, (n_words >> 20).bit_length()))

    def phrases_of(block: CodedWords, ids: np.ndarray) -> list[np.ndarray]:
        bounds = np.append(np.flatnonzero(block.starts_piece), len(ids))
        room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(ids))  # words to the end of the piece
        at = np.flatnonzero(room >= size - 1)
        good = np.zeros(len(ids) + 1, bool)
        good[at] = _passes(frequent, permuted([ids[at + i] for i in range(size - 1)])[0])
        at = np.flatnonzero((room >= size) & good[:-1] & good[1:])
        return permuted([ids[at + i] for i in range(size)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[QuotientFilter] = []
        for batch in batches:
            for _, block, ids in word_ids(batch, seed, bits):
                key = phrases_of(block, ids)
                held.append(QuotientFilter.of(key, np.ones(len(key[0]), np.int64)))
                if sum(map(len, held)) > MOST_ENTRIES:
                    held = [QuotientFilter.merged(held)]
                    if len(held[0]) > MOST_ENTRIES // 2:
                        yield sent(held.pop())
        if held:
            yield sent(QuotientFilter.merged(held))

    def sent(counted: QuotientFilter) -> pa.RecordBatch:
        ranges = counted.ranges(range_bits) if len(counted) else []
        return pa.RecordBatch.from_arrays([pa.array([r for r, _ in ranges], pa.int32()),
                                           pa.array([f.to_bytes(range_bits) for _, f in ranges], pa.binary())], ["range", "filter"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            for number, data in zip(batch["range"].to_pylist(), batch["filter"]):
                if number != now and held:
                    yield found(QuotientFilter.merged(held))
                    held = []
                now = number
                held.append(QuotientFilter.from_bytes(data.as_py(), number, range_bits, size))
                if len(held) > 1 and sum(map(len, held[1:])) > max(MOST_ENTRIES, len(held[0])):
                    held = [QuotientFilter.merged(held)]
        if held:
            yield found(QuotientFilter.merged(held))

    def found(counted: QuotientFilter) -> pa.RecordBatch:
        often = counted.counts >= least
        key = [k[often] for k in counted.key]
        ids = np.stack(unpermuted(key), 1).astype(np.uint64).view(np.int64)
        offsets = np.arange(0, ids.size + 1, size, dtype=np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.ravel())), pa.array(key[0].view(np.int64)),
             pa.array(counted.counts[often])], ["ids", "hash", "n"])

    parts = min(1 << range_bits, max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_words >> 22))
    return docs.mapInArrow(count, "range int, filter binary").repartition(parts, "range").sortWithinPartitions(
        "range").mapInArrow(merge, "ids array<long>, hash long, n long")


def find_collocations(docs: DataFrame, longest: int = 5, least: int = 100, covered_percent: int = 100,
                      best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each lang by how much more often they occur than their parts suggest.

    ``docs`` has ``text`` and ``lang``; a null text is empty, a null lang is ``und``. Texts are put in lower
    case (A-Z only), cut at ``.,;:!?`` and line ends, and cut into words at blanks and tabs. Phrases have 2
    to ``longest`` words and occur at least ``least`` times. With ``n`` words in the lang, a phrase that
    occurs ``a`` times, cut into parts that occur ``l`` and ``r`` times, scores ``floor(1000 a n / (l r))``;
    the cut with the lowest score counts, the first of equal ones. Phrases of which a longer one covers
    ``covered_percent`` of the occurrences are left out. Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n``, ``score``, ranked by score and ``a`` from high to low, then by phrase. All counts
    are exact. Rows that repeat count each time.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    words, seed = count_words(docs)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    single = materialize(words.where(F.col("n") >= least), "frequent-words")
    hashed = single.select(F.array("id").alias("ids"), "n", "id").mapInArrow(_add_hash, "ids array<long>, n long, hash long")
    lengths = [materialize(hashed, "phrases-1")]
    for size in range(2, longest + 1):
        lengths.append(materialize(count_phrases(docs, size, lengths[-1], seed, n_words, least), f"phrases-{size}"))
    counts = lengths[0].select("ids", "n")
    for phrases in lengths[1:]:
        counts = counts.unionByName(phrases.select("ids", "n"))

    candidates = counts.where("size(ids) > 1")
    # If any longer phrase covers this one, then so does one that is a single word longer.
    longer = candidates.where("size(ids) > 2").select("n", F.explode(F.array(
        F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids) - 1)"))).alias("ids"))
    longer = longer.groupBy("ids").agg(F.max("n").alias("longer_n"))
    candidates = candidates.join(longer, "ids", "left").where(
        f"longer_n IS NULL OR 100 * longer_n < {int(covered_percent)} * n").select("ids", F.col("n").alias("a"))
    spelled = candidates.select("ids", F.posexplode("ids").alias("place", "id")).join(
        single.select("id", "lang", "word"), "id").groupBy("ids", "lang").agg(
        F.concat_ws(" ", F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"])).alias("phrase"))
    part = lambda name: counts.select(F.col("ids").alias(f"{name}_ids"), F.col("n").alias(name))
    cuts = candidates.select("ids", "a", F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("cut")).withColumns(
        {"l_ids": F.expr("slice(ids, 1, cut)"), "r_ids": F.expr("slice(ids, cut + 1, size(ids) - cut)")})
    wide = lambda column: f"CAST({column} AS DECIMAL(19, 0))"
    scored = cuts.join(part("l"), "l_ids").join(part("r"), "r_ids").join(spelled, "ids").join(totals, "lang").withColumn(
        "score", F.expr(f"({wide('1000 * a')} * {wide('total')}) div ({wide('l')} * {wide('r')})"))
    lowest = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("_")).select("lang", "phrase", "a", "n", "_.score", "_.l", "_.r")
    order = (F.desc("score"), F.desc("a"), "phrase")
    # Ranks within parts of a lang first, so that no task has to sort all its phrases.
    dealt = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    ranked = lowest.withColumn("rank", F.row_number().over(dealt)).where(F.col("rank") <= best)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _add_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = mix(batch["id"].to_numpy(zero_copy_only=False).view(np.uint64)).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch["ids"], batch["n"], pa.array(hashes)], ["ids", "n", "hash"])
