"""Distances of sources against a plain Python version."""

import random
import re
from collections import Counter, defaultdict

import pytest

from paddock.llm import jobs, source_divergence

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, top):
    counts, documents, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        lang, source = lang or "", source or ""
        langs[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    result = set()
    for lang, sources in langs.items():
        terms = [t for t, n in documents[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in terms}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in terms), o.encode(), o) for o in sources if o != s]
            own = [(-f(p[s][t], q[t]), t.encode(), t) for t in terms if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                result |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return result


@pytest.mark.parametrize("most_nodes", [source_divergence.MOST_NODES, 5])
def test_query_equals_plain_python(spark, tmp_path, monkeypatch, most_nodes):
    monkeypatch.setattr(source_divergence, "MOST_NODES", most_nodes)
    dice = random.Random(7)
    words = [f"{a}{b}" for a in ("The", "of", "é", "zu", "日本") for b in "abcdefgh"]
    rows = [(" ".join(dice.choices(words, range(1, 41), k=dice.randint(0, 60))), dice.choice(["en", "de"]),
             dice.choice(["s1", "s2", "s3", "ü", "s5"])) for _ in range(300)]
    rows += [(None, None, None), (None, "fr", "s1"), ("--- 12", "fr", "s2"), ("the", "en", "quiet"), ("the", "en", None),
             ("A long text, " * 100_000, "en", "s1"), ("one", "it", "alone")] + rows[:20]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, n int")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in jobs.diverging_sources(spark, str(tmp_path)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 10, 10)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.source_divergences(docs).collect() == []
