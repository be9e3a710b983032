"""Secrets in very long texts, and the spread of the work on labelled documents."""

import random
import re
import string
import time

from pyspark.sql import functions as F

from paddock.llm import quality_rules, secret_scan


def test_long_strings_and_many_matches_take_little_time(spark):
    # Random strings made up for the test; none is a real key.
    dice = random.Random(11)
    key = lambda n: "".join(dice.choices(string.ascii_letters + string.digits, k=n))
    rows = [(1, key(1_000_000)), (2, " ".join(f"token={key(9)}" for _ in range(100_000))),
            (3, " ".join(f"{key(30)} token={key(30)}" for _ in range(30_000))), (4, "ab " * 1_000_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    limits, started = secret_scan.RandomnessLimits({}), time.monotonic()
    found = {r.doc_id: (r.base, r.all) for r in secret_scan.find_secrets(docs, limits).select(
        "doc_id", F.size("base_spans").alias("base"), F.size("secret_spans").alias("all")).collect()}
    assert time.monotonic() - started < 60
    assert found[2] == (100_000, 100_000) and found[3][0] == 30_000 and found[3][1] > 55_000 and found[4] == (0, 0)
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs.where("doc_id IN (2, 4)")).collect()}
    assert masked == {2: " ".join(["[secret]"] * 100_000), 4: rows[3][1]}
    assert time.monotonic() - started < 120


def test_overlaps_equal_plain_python(spark):
    dice = random.Random(4)
    rows = []
    for i in range(300):
        spans, at = [], 0
        for _ in range(dice.randint(0, 12)):
            at += dice.randint(0, 6)
            spans.append((at, dice.randint(0, 3), "x", at + dice.randint(1, 9)))
        rows.append((i, sorted(spans)))
    found = spark.createDataFrame(rows, f"i int, s {secret_scan.SPAN}").select("i", secret_scan._without_touching("s").alias("s"))
    for i, left in found.collect():
        spans = rows[i][1]
        base = [s for s in spans if s[1] < 3]
        assert [tuple(s) for s in left] == [s for s in spans if s[1] < 3 or not any(b[0] < s[3] and s[0] < b[3] for b in base)]


def test_spans_equal_regular_expressions(spark):
    # Made-up texts with parts of secrets in odd places.
    dice = random.Random(8)
    parts = ["token", "=", ": ", "'", "API_KEY", "secret", "AKIA", "0123456789abcdef" * 2, "ABCDEFGH12345678", "é", "\n", "x.y", "日本 ", "-"]
    texts = ["".join(dice.choices(parts, k=dice.randint(0, 25))) for _ in range(400)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for i, spans in secret_scan.find_secrets(docs, secret_scan.RandomnessLimits({})).select("doc_id", "base_spans").collect():
        expected = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, group, least) in enumerate(secret_scan.PATTERNS)
                    for m in re.finditer(pattern, texts[i] or "") if len(m.group(group)) >= least]
        assert [tuple(s) for s in spans] == sorted(expected)


def test_labelled_texts_are_measured_in_as_many_tasks_as_their_scan(spark, monkeypatch):
    tasks = []
    keep = quality_rules.materialize
    monkeypatch.setattr(quality_rules, "materialize", lambda df, name: tasks.append((name, df.rdd.getNumPartitions())) or keep(df, name))
    docs = spark.range(60).selectExpr("id AS doc_id", "concat('some text ', id) AS text").repartition(30)
    labels = spark.range(60).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS quality")
    quality_rules.learn_decision_list(quality_rules.labelled_sample(docs, labels))
    assert dict(tasks)["labelled-texts"] == 30
