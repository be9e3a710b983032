"""Judging page addresses against long lists without joins, by cascades of Bloom filters.

A Bloom filter never misses a listed key but also lets some others through. The keys that can ever be
asked for are known: those of the corpus. So the first filter holds the listed keys, the next one the
other corpus keys that pass the first, the one after that the listed keys that pass the second, until no
key is left over. Asking the filters in turn then answers exactly for every key of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import materialize
from paddock.llm.words import mix


@dataclass
class BloomFilter:
    """Bits of one level. A key's places follow from its two hashes and the level."""

    level: int
    bits: int
    hashes: int
    words: np.ndarray | None = None

    def places(self, a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
        seed = np.uint64((self.level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        for i in range(self.hashes):
            yield mix(a + (b | np.uint64(1)) * np.uint64(i + 1) + seed) % np.uint64(self.bits)

    def passes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        result = np.ones(len(a), bool)
        for place in self.places(a, b):
            result &= (self.words[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) > 0
        return result


def _hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in (0, 1))


def build_filter(keys: DataFrame, level: int, bits_per_key: int, most_bits: int) -> BloomFilter:
    """Set the bits of all ``keys`` (columns a and b); tasks merge theirs before the driver gets them."""
    bits = max(64, -(-keys.count() * bits_per_key // 64) * 64)
    if bits > most_bits:
        raise ValueError(f"the list needs a filter of {bits} bits; at most {most_bits} are allowed on every task")
    result = BloomFilter(level, bits, max(1, round(bits_per_key * 0.693)))

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.unique(np.concatenate(list(result.places(*_hashes(batch))) or [np.zeros(0, np.uint64)]))
            word, first = np.unique(place >> np.uint64(6), return_index=True)
            value = np.bitwise_or.reduceat(np.uint64(1) << (place & np.uint64(63)), first) if len(place) else place
            yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array(value.view(np.int64))], ["word", "value"])

    merged = keys.select("a", "b").mapInArrow(set_bits, "word long, value long").groupBy("word").agg(
        F.bit_or("value").alias("value")).toArrow()
    result.words = np.zeros(bits // 64, np.uint64)
    result.words[merged["word"].to_numpy()] = merged["value"].to_numpy().view(np.uint64)
    return result


@dataclass
class BloomCascade:
    """Exact membership in a list for every key of the corpus it was built for."""

    levels: list[BloomFilter] = field(default_factory=list)

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        # A key is listed if the first filter that stops it stands at an odd place (from 0), and
        # a key that passes all of them belongs to those the last one was built from.
        listed = np.full(len(a), len(self.levels) % 2 == 1)
        left = np.arange(len(a))
        for level in self.levels:
            on = level.passes(a[left], b[left])
            listed[left[~on]] = level.level % 2 == 1
            left = left[on]
        return listed


def build_cascade(listed: DataFrame, corpus: DataFrame, most_bits: int = 1 << 30) -> BloomCascade:
    """Build the cascade of ``listed`` keys over all ``corpus`` keys; both have a string column ``key``.

    Nulls and repeated keys count for nothing. Listed keys that the corpus lacks are left out. A list
    whose first filter would exceed ``most_bits`` raises an error, as every task holds the filters.
    """
    corpus = materialize(_hashed(corpus), "corpus-keys")
    inside = materialize(_hashed(listed).join(corpus, ["a", "b"], "left_semi"), "listed-keys")
    outside = corpus.join(inside, ["a", "b"], "left_anti")
    cascade = BloomCascade()
    while not inside.isEmpty():
        level = build_filter(inside, len(cascade.levels), 10 if not cascade.levels else 4, most_bits)
        cascade.levels.append(level)

        def passing(batches: Iterator[pa.RecordBatch], level: BloomFilter = level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(level.passes(*_hashes(batch))))

        inside, outside = materialize(outside.mapInArrow(passing, "a long, b long"), "passing-keys"), inside
    return cascade


def key_hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key, F.lit(1)), F.xxhash64(key, F.lit(2))


def _hashed(keys: DataFrame) -> DataFrame:
    a, b = key_hashes(F.col("key"))
    return keys.where("key IS NOT NULL").select(a.alias("a"), b.alias("b")).distinct()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1))


def judge_urls(pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to each page.

    ``rules`` has ``rule``, a host followed by the start of a path such as ``example.org/es/``, and
    ``verdict``. A rule fits its host and all subdomains; the longest that fits decides. Pages that no rule
    fits are blocked if ``blocked_hosts`` (column ``host``) lists their host or a domain above it, else
    allowed. Rows with a null rule, verdict or host say nothing; a rule with both verdicts allows. Null
    addresses, and ones without ``://``, have an empty host and path and are allowed. Existing columns of
    the added names are replaced.
    """
    host, path = host_and_path(F.col(url_column))
    pages = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    rules = rules.where("rule IS NOT NULL AND verdict IS NOT NULL")
    slash = F.instr("rule", "/")
    # A page can only fit rules as deep and as long as there are: few shapes, however many rules.
    shapes = sorted((tuple(r) for r in rules.select(
        F.size(F.split(F.substring("rule", F.lit(1), slash - 1), r"\.")).alias("labels"),
        (F.length("rule") - slash + 1).alias("length")).distinct().collect()))
    depths = sorted(r[0] for r in blocked_hosts.where("host IS NOT NULL").select(
        F.size(F.split("host", r"\."))).distinct().collect())
    rule_keys = [F.when(F.length("path") >= length, F.concat(
        F.substring_index("host", ".", -labels), F.substring("path", 1, length))) for labels, length in shapes]
    host_keys = [F.when(F.col("host") != "", F.substring_index("host", ".", -labels)) for labels in depths]
    none = F.lit(None).cast("string")
    asked = pages.select(F.explode(F.array(none, *rule_keys, *host_keys)).alias("key")).where("key IS NOT NULL").distinct()
    corpus = materialize(asked, "page-keys")
    allowed = rules.where("verdict = 'allow'").select(F.col("rule").alias("key"))
    blocked = rules.where("verdict = 'block'").select(F.col("rule").alias("key"))
    lists = [build_cascade(keys, corpus) for keys in (allowed, blocked, blocked_hosts.select(F.col("host").alias("key")))]

    @F.pandas_udf("int")
    def list_of(a: pd.Series, b: pd.Series) -> pd.Series:
        """1: an allowing rule, 2: a blocking rule, 3: a blocked host, 0: none of them."""
        a, b = a.to_numpy(np.int64).view(np.uint64), b.to_numpy(np.int64).view(np.uint64)
        return pd.Series(np.select([x.holds(a, b) for x in lists], [1, 2, 3], 0).astype(np.int32))

    names = [f"_list{i}" for i in range(len(rule_keys) + len(host_keys))]
    judged = pages.withColumns({n: list_of(*key_hashes(k)) for n, k in zip(names, [*rule_keys, *host_keys])}) if names else pages
    fits = [F.when(k.isNotNull() & F.col(n).isin(1, 2), F.struct(
        F.length(k).alias("length"), k.alias("rule"), F.col(n).alias("list"))) for n, k in zip(names, rule_keys)]
    on_host = F.lit(False)
    for n, k in zip(names[len(rule_keys):], host_keys):
        on_host |= k.isNotNull() & (F.col(n) == 3)
    empty = F.lit(None).cast("struct<length:int,rule:string,list:int>")
    best = F.array_max(F.array(empty, *fits))
    verdict = (F.when(F.col("_best.list") == 1, "allow").when(F.col("_best.list") == 2, "block")
               .when(on_host, "block").otherwise("allow"))
    return judged.withColumn("_best", best).withColumns({"rule": F.col("_best.rule"), "verdict": verdict}).drop("_best", *names)


def hosts_without_content(pages: DataFrame, least_text: int = 200, least_pages: int = 5, share: float = 0.5,
                          url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Hosts whose pages mostly say nothing or repeat each other, as ``host``.

    A page counts if ``least_text`` characters or more are left without tags and white space, and pages of a host
    with the same text count once. Hosts are listed if less than ``share`` of their pages count; ones with
    fewer than ``least_pages`` are left alone. Null pages are empty; addresses without a host say nothing.
    """
    host, _ = host_and_path(F.col(url_column))
    # Marks end at the next "<" too, so that pages full of open ones take no longer than others.
    text = F.regexp_replace(F.coalesce(html_column, F.lit("")), r"<[^<>]*>|\s+", "")
    texts = pages.select(host.alias("host"), text.alias("text")).where("host != ''").select(
        "host", F.when(F.length("text") >= least_text, F.xxhash64("text")).alias("text"))
    return (texts.groupBy("host", "text").agg(F.count("*").alias("pages"))
            .groupBy("host").agg(F.sum("pages").alias("pages"), F.count("text").alias("telling"))
            .where((F.col("pages") >= least_pages) & (F.col("telling") < share * F.col("pages"))).select("host"))
