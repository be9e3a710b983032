"""Phrase counts and scores against plain Python versions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from paddock.llm import collocations, jobs
from paddock.llm.quotient_filter import QuotientFilter, permuted, unpermuted

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_filters_keep_every_key_and_count():
    dice = np.random.default_rng(3)
    key = [dice.integers(0, 2**64, 5000, dtype=np.uint64), dice.integers(0, 9, 5000).astype(np.uint64)]
    assert all((a == b).all() for a, b in zip(unpermuted(permuted(key)), key))
    places = dice.integers(0, 400, 60_000) * dice.integers(0, 12, 60_000)
    hashed = permuted([k[places] for k in key])
    hashed[0][::7] = np.uint64(5)  # different keys whose hashes are equal
    halves = [QuotientFilter.of([k[h] for k in hashed], np.ones(30_000, np.int64)) for h in (slice(0, 30_000), slice(30_000, None))]
    for bits in (0, 4, 16):
        stored = [(r, f.to_bytes(bits)) for half in halves for r, f in half.ranges(bits)]
        back = QuotientFilter.merged([QuotientFilter.from_bytes(data, r, bits, 2) for r, data in stored])
        assert dict(zip(zip(*(k.tolist() for k in back.key)), back.counts.tolist())) == Counter(zip(*(k.tolist() for k in hashed)))


def plain(rows, longest, least, percent, best):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        covered = Counter()
        for phrase, n in f.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    covered[phrase[i:i + size]] = max(covered[phrase[i:i + size]], n)
        ranked = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least or 100 * covered[phrase] >= percent * a:
                continue
            score, cut = min((1000 * a * totals[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:cut]], f[phrase[cut:]]))
        result += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(result)


def made_up_texts():
    dice = random.Random(5)
    words = [*"abcdefghij", "É", "日本", "New", "york", "\x1f", "x-y", " "]
    text = lambda: "".join(dice.choices(words, range(1, len(words) + 1), k=1)[0] + dice.choices([" ", "\t ", ", ", "\n", "."], [9, 2, 1, 1, 1])[0]
                           for _ in range(dice.randint(0, 80)))
    rows = [(text(), dice.choice(["en", "de", None])) for _ in range(700)]
    return rows + [(None, "en"), ("", None), ("a b c d e f g. " * 20_000, "en"), ("a a a a a a a", "fr"), *[("once upon a time there was", "de")] * 150]


def test_query_equals_plain_python(spark, tmp_path):
    rows = made_up_texts()
    spark.createDataFrame([(*r, 0) for r in rows], "text string, lang string, ids int").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, jobs.common_phrases(spark, str(tmp_path)).collect())) == plain(rows, 5, 100, 100, 2000)


def test_clashing_ids_small_filters_and_other_bounds(spark, monkeypatch):
    monkeypatch.setattr(collocations, "ID_BITS", 10)  # some seeds give two words one id
    monkeypatch.setattr(collocations, "MOST_FILTER_BITS", 1 << 15)
    monkeypatch.setattr(collocations, "MOST_ENTRIES", 50)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    got = collocations.find_collocations(docs, longest=3, least=20, covered_percent=60, best=30).collect()
    assert sorted(map(tuple, got)) == plain(rows, 3, 20, 60, 30)


@pytest.mark.parametrize("rows", [[], [(None, None), (" , ", "en")]])
def test_no_words(spark, rows):
    assert collocations.find_collocations(spark.createDataFrame(rows, "text string, lang string")).collect() == []
