"""Choosing documents that resemble good ones, by importance resampling.

Two generative models give the chance of a text's words and word pairs, hashed into buckets: one of good
documents, one of the whole corpus. The ratio of the two is a document's weight. Adding Gumbel noise to
the logarithms of the weights and taking the highest ones draws documents by weight, without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import materialize
from paddock.llm.words import Words, text_blocks, window_hashes, whole_windows


def _features(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of some texts, and the text each belongs to."""
    hashes = words.hashes()
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    inside = whole_windows(words.first, 2)
    pairs = window_hashes(hashes, 2)[inside]
    found = np.concatenate([hashes, pairs]) % np.uint64(buckets)
    return found.astype(np.int64), np.concatenate([text, text[:len(inside)][inside]])


def log_ratios(documents: DataFrame, good: DataFrame, buckets: int = 1 << 16) -> np.ndarray:
    """Logarithm of each bucket's chance in good documents over its chance in all ``documents``.

    ``good`` has the ``doc_id`` of known good documents, few enough to send to every task. The model of the
    whole corpus counts every document.
    """
    marked = documents.select("doc_id", "text").join(
        F.broadcast(good.select("doc_id", F.lit(True).alias("good"))), "doc_id", "left").select("text", "good")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, buckets), np.int64)
        for batch in batches:
            is_good = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            for row, texts in text_blocks(batch.column(0)):
                bucket, text = _features(Words.of(texts), buckets)
                seen[0] += np.bincount(bucket, minlength=buckets)
                seen[1] += np.bincount(bucket[is_good[row:][text]], minlength=buckets)
        at = np.flatnonzero(seen[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[0][at]), pa.array(seen[1][at])], ["bucket", "every", "good"])

    counts = marked.mapInArrow(count, "bucket long, every long, good long").groupBy("bucket").agg(
        F.sum("every").alias("every"), F.sum("good").alias("good")).toArrow()
    seen = np.full((2, buckets), 0.1)
    seen[:, counts["bucket"].to_numpy()] += [counts["every"].to_numpy(), counts["good"].to_numpy()]
    return np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 1024) -> float:
    """The ``k``-th largest value of a column, found by counting ever finer bins."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low is not None and low < high:
        width = (high - low) / bins
        if low + width == low or high - width == high:
            break
        bin_of = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counts = sorted(rows.where(F.col(column).between(low, high)).groupBy(bin_of.alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect(), reverse=True)
        for r in counts:
            low, high = r.low, r.high
            if k <= r.n:
                break
            k -= r.n
    return low


def resample(documents: DataFrame, labels: DataFrame, share: float | None = None, most_good: int = 20_000) -> DataFrame:
    """Draw documents by how much more likely they are among good ones than in the corpus.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). The good model learns from at most ``most_good`` of
    the good documents, drawn by the hash of their ids. ``share`` of the documents are drawn; by default the
    share of good ones among all labels. Returns ``doc_id``, ``n_words``, ``log_weight`` and ``kept`` for
    every document; those without words have weight 1 (logarithm 0). Noise follows the document's id, so
    that a repeated run draws the same ones, and rows that repeat stand or fall together. Without labels all
    documents are kept.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    good = labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_good)
    if share is None:
        share = labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
        share = 1.0 if share is None else share
    ratios = log_ratios(documents, materialize(good, "good-documents"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_blocks(batch.column(1)):
                words = Words.of(texts)
                bucket, text = _features(words, len(ratios))
                # Without any words the sums come out as integers.
                weight = np.bincount(text, ratios[bucket], minlength=len(texts)).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(words.counts), pa.array(weight)],
                    ["doc_id", "n_words", "log_weight"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    weighed = documents.select("doc_id", "text").mapInArrow(weigh, f"doc_id {id_type}, n_words long, log_weight double")
    even = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("noise")), 11) + 0.5) / float(1 << 53)
    keyed = materialize(weighed.withColumn("_key", F.col("log_weight") - F.log(-F.log(even))), "weights")
    drawn = round(share * keyed.count())
    least = kth_largest(keyed, "_key", drawn) if drawn else None
    kept = F.lit(False) if least is None else F.col("_key") >= least
    return keyed.select("doc_id", "n_words", "log_weight", kept.alias("kept"))
