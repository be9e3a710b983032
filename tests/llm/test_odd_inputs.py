"""Every corpus operator and pipeline stage on tables without rows, and on ones with clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import (collocations, packing, pieces, quality_rules, resampling, secret_scan, source_divergence,
                         token_files, url_filter, vector_search, warc)
from paddock.llm.near_copies import near_copy_classes
from paddock.llm.repeats import remove_repeats
from paddock.llm.storage import new_folder
from paddock.llm.tokens import default_tokenizer

#: Names that the operators use for columns of their own.
CLASHING = ("a", "b", "key", "path", "run", "root", "copies", "paths", "words", "version", "others", "spans", "start",
            "ids", "ids_crc32", "piece", "rule", "kept", "reject", "good", "base_spans", "n_lines", "_words", "_runs",
            "_c", "_candidates", "_best", "_list0", "id", "v", "host", "verdict", "rank", "log_weight", "_key")


def token_round_trip(docs, labels):
    path = new_folder(docs.sparkSession, "odd-tokens")
    token_files.write_token_files(docs, path, default_tokenizer(), files=2)
    return token_files.token_digests(token_files.read_token_files(docs.sparkSession, path))


def piece_round_trip(docs, labels):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.decode_pieces(pieces.encode_pieces(docs, model), model)


def searched(docs, labels):
    vectors = docs.withColumnRenamed("doc_id", "vec_id").withColumn("embedding", F.array(F.lit(0.5), F.lit(0.25)))
    return vector_search.top_inner_products(vectors, F.col("vec_id") > 0, k=1)


def judged_urls(docs, labels):
    pages = docs.withColumn("url", F.lit("http://a.org/x"))
    rules = docs.sparkSession.createDataFrame([("org/", "allow")], "rule string, verdict string")
    return url_filter.judge_urls(pages, rules, rules.select(F.lit("b.net").alias("host")).where("host IS NULL"))


def archived(docs, labels):
    path = new_folder(docs.sparkSession, "odd-warc")
    warc.write_warc(docs, path, "doc_id", "host", "text")
    return warc.read_warc(docs.sparkSession, path)


OPERATORS = {
    "packing": lambda docs, labels: packing.pack_documents(docs, default_tokenizer()),
    "vector_search": searched,
    "pieces": piece_round_trip,
    "repeats": lambda docs, labels: remove_repeats(docs),
    "resampling": resampling.resample,
    "secret_scan": lambda docs, labels: secret_scan.find_secrets(docs),
    "near_copies": lambda docs, labels: near_copy_classes(docs),
    "url_filter": judged_urls,
    "quality_rules": quality_rules.judge_documents,
    "token_files": token_round_trip,
    "warc": archived,
}


@pytest.fixture(scope="module")
def odd(spark):
    """Three short documents, two of them alike, with a column of every clashing name."""
    rows = spark.createDataFrame([(1, "one two"), (2, "one two"), (3, None)], "doc_id long, text string")
    return rows.withColumns({c: F.lit("own") for c in CLASHING})


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (2, 0), (None, None)], "doc_id long, quality int")


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows_give_no_rows(odd, labels, name):
    assert OPERATORS[name](odd.where("doc_id < 0"), labels.where("quality > 5")).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_columns_with_clashing_names_do_no_harm(odd, labels, name):
    assert len(OPERATORS[name](odd, labels).collect()) == 3


def test_counts_over_columns_with_clashing_names(odd):
    clashing = odd.withColumns({c: F.lit("own") for c in ("term", "word", "n", "lang", "source", "docs", "payload", "digest", "total")})
    found = collocations.find_collocations(clashing, least=2).collect()
    assert [(r.lang, r.phrase, r.a, r.n, r.score) for r in found] == [("own", "one two", 2, 4, 2000)]
    assert source_divergence.source_divergences(clashing, least_documents=1).collect() == []  # one source, no other to differ from


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_tables_without_rows_and_clashing_names(spark, odd, labels, name, stage):
    folder = new_folder(spark, "stage-labels")
    labels.write.parquet(f"{folder}/labels.parquet")
    assert stage(spark, odd.where("doc_id < 0"), folder).collect() == []
    got = stage(spark, odd, folder)
    assert name == "packing" or got.columns == odd.columns
    assert len(got.collect()) == {"quality_rules": 0, "near_copies": 2}.get(name, 3)


def test_rows_that_repeat_and_null_ids(spark, labels):
    """Every row comes back from the operators that return documents, repeated ones and null ids included."""
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (None, None)], "doc_id long, text string")
    for name in ("packing", "pieces", "repeats", "resampling", "secret_scan", "near_copies", "quality_rules", "token_files"):
        assert len(OPERATORS[name](docs, labels).collect()) == 5, name
