"""Corpus operators against plain Python versions, on small made-up rows with nulls, ties and repeats."""

import math
import operator
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from paddock.llm import jobs, pieces, quality_rules, resampling, secret_scan, token_files, url_filter, vector_search
from paddock.llm.listed import mark_listed
from paddock.llm.near_copies import chosen_paths, drop_near_copies, near_copy_classes, split_parts
from paddock.llm.packing import pack_documents, place_pieces
from paddock.llm.repeats import remove_repeats
from paddock.llm.storage import new_folder
from paddock.llm.tokens import default_tokenizer
from paddock.llm.words import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows():
    """Invented word salad: passages that documents share, near copies, odd white space, null and empty texts."""
    r = random.Random(5)
    words = ["".join(r.choice("abcdefgh") for _ in range(4)) for _ in range(400)]
    passages = [[r.choice(words) for _ in range(n)] for n in (19, 20, 50)]
    rows = []
    for _ in range(60):
        text = [r.choice(words) for _ in range(r.choice([0, 3, 20, 40, 150]))]
        if r.random() < 0.4:
            text[len(text) // 2:len(text) // 2] = r.choice(passages)
        for _ in range(r.choice([1, 1, 3])):
            copy = list(text)
            if copy and r.random() < 0.7:
                copy[r.randrange(len(copy))] = r.choice(words)
            rows.append((len(rows), r.choice([" ", "  ", "\n", "\t "]).join(copy)))
    return rows + [(900, None), (901, ""), (902, " \n"), (903, "x " * 50), (904, "né <|endoftext|> 日本  x")]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("own column"))


@pytest.fixture(scope="module")
def ids(rows):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t in rows}


def test_packed_pieces_hold_every_token_once(docs, ids):
    got = pack_documents(docs, default_tokenizer(), capacity=64).collect()
    by_document = Counter()
    for p in got:
        assert ids[p.doc_id][p.start:p.start + len(p.tokens) // 4].tobytes() == bytes(p.tokens)
        by_document[p.doc_id] += len(p.tokens) // 4
    assert by_document == {i: len(x) for i, x in ids.items()}
    places = {}
    for p in sorted(got, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == places.get(p.sequence_id, 0)
        places[p.sequence_id] = p.offset + len(p.tokens) // 4
    assert max(places.values()) <= 64


def test_packing_wastes_little():
    sizes = np.random.default_rng(1).integers(1, 1025, 4000)
    assert len(place_pieces(sizes, 1024)) <= 1.01 * sizes.sum() / 1024


def test_token_files_give_ids_back_in_order(spark, docs, ids):
    path = new_folder(spark, "tokens")
    token_files.write_token_files(docs, path, default_tokenizer(), files=3)
    start = 0
    for r in sorted(token_files.token_digests(token_files.read_token_files(spark, path)).collect()):
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids[r.doc_id]), zlib.crc32(ids[r.doc_id].tobytes()))
        start += r.n_tokens


def test_sentencepiece_ids_equal_the_library(docs, rows):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    texts = dict(rows)
    for r in pieces.decode_pieces(pieces.encode_pieces(docs, path), path).collect():
        assert r.ids == model.encode(texts[r.doc_id] or "")
        assert r.text == (texts[r.doc_id] or "")


def test_repeated_passages_go_but_their_first_place_stays(docs, rows):
    seen, expected = set(), {}
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            passage = tuple(words[at:at + 20])
            if passage in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(passage)
        expected[i] = [w for w, g in zip(words, gone) if not g]
    assert {r.doc_id: WORD.findall(r.text or "") for r in remove_repeats(docs).collect()} == expected


def test_near_copies_lose_no_link(docs, rows):
    sets = {}
    for i, text in rows:
        w = WORD.findall(text or "")
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(len(w) - 4, min(len(w), 1)))}
    links = {i: {j for j in sets if i != j and a and len(a & sets[j]) >= 0.8 * len(a | sets[j])} for i, a in sets.items()}
    got = near_copy_classes(docs).collect()
    assert {r.doc_id: r.n_links for r in got} == {i: len(x) for i, x in links.items()}
    classes = {r.doc_id: r.class_id for r in got}
    assert all(classes[i] == classes[j] for i in links for j in links[i])
    assert all(classes[i] == i for i in links if not links[i])


def test_parts_are_split_only_while_they_are_large(spark):
    tokens = np.concatenate([np.append(np.arange(9), 100 + i) for i in range(40)] + [[500, 501], [500, 501, 502]]).astype(np.uint64)
    first = np.concatenate([np.arange(41) * 10, [402, 405]])
    paths = chosen_paths(mix(tokens), first, 3, 4).view(np.int64).tolist()
    texts = spark.createDataFrame(list(enumerate(paths)), "text long, paths array<long>")
    parts = split_parts(texts, 3, 4, small=8).collect()
    place = {(r.text, r.run): paths[r.text].index(r.path) - 4 * r.run for r in parts}
    assert all(place.get((text, run), 0) == 0 for text in (40, 41) for run in range(3))
    assert any(place[key] > 0 for key in place if key[0] < 40)
    sizes = Counter((r.run, r.path) for r in parts)
    assert all(sizes[r.run, r.path] == r.n > 1 for r in parts)
    assert all(r.n <= 8 or place[r.text, r.run] == 3 for r in parts)


def test_each_text_of_a_repeated_id_is_judged_by_itself(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (2, b), (3, None), (None, a)], "doc_id long, text string")
    left = [tuple(r) for r in drop_near_copies(docs).collect()]
    assert sorted(left, key=str) == sorted([(1, a), (2, b), (3, None), (None, a)], key=str)


def test_few_rows_besides_the_listed_ones_are_marked(spark):
    rows = spark.range(20000).select(F.when(F.col("id") < 19990, F.col("id")).alias("key"), F.col("id").alias("bits"))
    marked = mark_listed(rows, "key", spark.range(0, 20000, 10).withColumnRenamed("id", "key"), "marked")
    got = {r.bits: r.marked for r in marked.collect()}
    assert len(got) == 20000 and all(got[i] for i in range(0, 19990, 10))
    assert sum(got.values()) < 1999 + 600 and not any(got[i] for i in range(19990, 20000))
    assert not mark_listed(rows, "key", rows.select("key").where("key < 0"), "marked").where("marked").count()


def test_texts_without_copies_stay_where_they_are(spark):
    rows = [(i, " ".join(f"{i // 2 if i < 20 else i}w{j}" for j in range(30))) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    before = {r.doc_id: r.part for r in documents.select("doc_id", F.spark_partition_id().alias("part")).collect()}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a list too long to broadcast
    try:
        left = {r.doc_id: r.part for r in drop_near_copies(documents).withColumn("part", F.spark_partition_id()).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert set(left) == set(range(0, 20, 2)) | set(range(20, 400))
    assert sum(left[i] == before[i] for i in range(20, 400)) > 350


def test_vector_search_is_exact(spark):
    r = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in r.normal(size=8).round(1)]) for i in range(300)]
    odd = [(300, None), (350, [float("nan")] * 8), (400, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = vector_search.top_inner_products(table, F.col("vec_id") % 50 == 0, ring=16, pivots=5)
    ints = np.floor(np.array([v for _, v in vectors]) * 256).astype(int)
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(ints[q] @ ints[i]), i) for i in range(300) if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == expected


def test_vector_search_takes_vectors_of_any_length(spark):
    r = np.random.default_rng(3)
    sizes = r.choice([0.01, 1.0, 30.0, 5e3, 1e6, 1e9], 400)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate((r.normal(size=(400, 6)) * sizes[:, None]).round(2))]
    vectors += [(400 + i, [2.0] * 6) for i in range(60)]  # ties
    table = spark.createDataFrame(vectors + vectors[:5], "vec_id long, embedding array<double>")
    got = vector_search.top_inner_products(table, F.col("vec_id") % 20 == 0, ring=16, pivots=5, sample=50, block=8)
    ints = [[math.floor(x * 256) for x in v] for _, v in vectors]
    ends = np.iinfo(np.int64)
    expected = []
    for q in range(0, 460, 20):
        # Rows that repeat are answers of their own.
        scores = [(max(ends.min, min(ends.max, sum(map(operator.mul, ints[q], ints[i])))), i) for i in [*range(460), *range(5)] if i != q]
        expected += [(q, n, i, s) for n, (s, i) in enumerate(sorted(scores, key=lambda x: (-x[0], x[1]))[:5], 1)]
    assert sorted(map(tuple, got.collect())) == expected


def test_urls_follow_the_longest_rule_then_the_host_list(spark):
    urls = ["http://A.example.org/es/1", "http://example.org", "x", None, "https://bad.net/?q", "http://m.bad.net/en", "http://ok.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("org/", "allow"), ("example.org/es/", "block")], "rule string, verdict string")
    hosts = spark.createDataFrame([("bad.net",), (None,)], "host string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, hosts).collect()}
    assert got == {0: ("example.org/es/", "block"), 1: (None, "allow"), 2: (None, "allow"), 3: (None, "allow"),
                   4: (None, "block"), 5: (None, "block"), 6: (None, "allow")}


def test_pages_are_judged_by_rules_and_by_what_their_sites_hold(spark):
    # Invented sites: one with texts, one with empty pages, one that repeats a page, one too small to tell.
    story = lambda i: f"<p>{'word ' * 60}{i}</p>"
    html = {"good.net": story, "empty.net": lambda i: "<p>" * 300 if i else None, "same.net": lambda i: story(0), "small.net": lambda i: ""}
    rows = [(f"http://{host}/{i}", make(i)) for host, make in html.items() for i in range(3 if host == "small.net" else 6)]
    rows += [("https://x.EXAMPLE.org/en/12?q", None), ("http://a.com/fr/", ""), (None, None), ("no address", "")]
    folder = new_folder(spark, "pages")
    spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    got = {r.page_id: r for r in jobs.judged_pages(spark, folder).collect()}
    assert len(got) == len(rows)
    for i, (url, _) in enumerate(rows[:-4]):
        assert (got[i].rule, got[i].verdict) == (None, "block" if "empty" in url or "same" in url else "allow")
    last = [tuple(got[i])[1:] for i in range(len(rows) - 4, len(rows))]
    assert last == [("x.example.org", "/en/12", "example.org/en/1", "block"), ("a.com", "/fr/", "com/fr/", "allow"),
                    ("", "", None, "allow"), ("", "", None, "allow")]


def test_secrets_are_found_and_masked(spark):
    # Invented credentials, made up for this test.
    rows = [(1, "é Token = 'abcdefgh1' end"), (2, "key AKIA" + "Q7" * 8), (3, "deadbeef" * 5), (4, "token=short plain text"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()} == {
        1: "é [secret]' end", 2: "key [secret]", 3: "[secret]", 4: "token=short plain text", 5: None}


def test_a_lone_random_key_is_found(spark):
    # An invented key, made up for this test.
    docs = spark.createDataFrame([(1, "see q7Rz/T0uXb9LmE2+vKc5WyHa8dPf1NsGj4Qo6ZiU here")], "doc_id long, text string")
    assert secret_scan.mask_secrets(docs).first().text == "see [secret] here"


def test_random_keys_of_every_alphabet_are_found_and_names_are_not(spark):
    # Invented keys, drawn for this test.
    r = random.Random(4)
    small, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = (small + digits, small.upper() + digits, small + small.upper() + digits)
    keys = ["".join(r.choice(a) for _ in range(40)) for a in alphabets for _ in range(40)]
    names = ["getElementsByTagName2", "Donaudampfschifffahrt1829"]
    docs = spark.createDataFrame(list(enumerate(keys + names)), "doc_id long, text string")
    found = [r.doc_id for r in secret_scan.find_secrets(docs).where(F.size("secret_spans") > 0).collect()]
    assert all(sum(i // 40 == a for i in found) >= 35 for a in range(3)) and max(found) < len(keys)


def test_copies_of_one_string_leave_the_limits_alone(spark):
    # Invented keys, drawn for this test.
    r = random.Random(6)
    keys = ["".join(r.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40)) for _ in range(2200)]
    texts = [" ".join(keys[i::40]) for i in range(40)]
    alone, copied = (secret_scan.learn_limits(spark.createDataFrame([(t,) for t in rows], "text string"))
                     for rows in (texts, texts + [" ".join([keys[28]] * 100)] * 80))
    assert alone.limits and alone == copied


def test_random_letters_without_digits_are_found(spark):
    # An invented key, made up for this test.
    docs = spark.createDataFrame([(1, "qZtRbWmKxYpLdVhNcGsJ or getElementsByTagName or Geschwindigkeitsbegrenzung")], "doc_id long, text string")
    assert secret_scan.mask_secrets(docs).first().text == "[secret] or getElementsByTagName or Geschwindigkeitsbegrenzung"


def test_quality_judgements_agree_with_labels(spark, data_root):
    base = os.path.join(data_root, "sf0.1")  # half the labels of smaller tables are too few to learn from
    documents, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    learned_from, held_out = (labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == k) for k in (0, 1))
    for judged in (quality_rules.judge_documents(documents, learned_from), resampling.resample(documents, learned_from)):
        shares = {r.quality: r.kept for r in held_out.join(judged, "doc_id").groupBy("quality").agg(
            F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
        assert shares[1] > 0.9 and shares[0] < 0.6


def test_stages_keep_the_columns_of_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet").withColumn("base_spans", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert stage(spark, docs, base).columns == docs.columns
