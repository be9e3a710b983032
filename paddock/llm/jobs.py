"""Corpus jobs over the tables of a folder; each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (collocations, packing, pieces, quality_rules, resampling, secret_scan, source_divergence,
                         token_files, url_filter, vector_search, warc)
from paddock.llm.near_copies import near_copy_classes
from paddock.llm.repeats import remove_repeats
from paddock.llm.storage import materialize, new_folder
from paddock.llm.tokens import default_tokenizer


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens: one row per piece with its place."""
    return piece_digests(packing.pack_documents(_table(spark, base_dir, "documents"), default_tokenizer()))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with their length and checksum in place of the tokens."""
    return pieces.select("doc_id", "piece", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def token_file_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents written as ORC token files and read back: place, length and checksum of each."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, base_dir, "documents"), path, default_tokenizer())
    return token_files.token_digests(token_files.read_token_files(spark, path))


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    judged = quality_rules.judge_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: how many of each fixed pattern, and the places of all."""
    found = secret_scan.find_secrets(_table(spark, base_dir, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(secret_scan.spans_text("base_spans"), 256).alias("base_sha256"),
                        secret_scan.spans_text("secret_spans").alias("spans"))


#: Addresses to allow or block, most specific first by length.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to keep each page by its address: the rule that fits best, else a list of sites whose pages say nothing."""
    pages = _table(spark, base_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "verdict string, rule string")
    hosts = materialize(url_filter.hosts_without_content(pages), "hosts-without-content")
    return url_filter.judge_urls(pages.select("page_id", "url"), rules, hosts).select(
        "page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return vector_search.top_inner_products(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of every document by its likeness to good ones, and whether resampling draws it."""
    return resampling.resample(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return near_copy_classes(_table(spark, base_dir, "documents"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated passages of 20 words leaves of every document, as counts and a checksum."""
    left = remove_repeats(_table(spark, base_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and a checksum of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = pieces.decode_pieces(pieces.encode_pieces(_table(spark, base_dir, "documents"), model), model)
    return decoded.select("doc_id", "ids", F.sha2("text", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back: size and digest of each, and the page that keeps its payload."""
    path = new_folder(spark, "warc")
    warc.write_warc(_table(spark, base_dir, "pages"), path)
    page = lambda record_id: F.regexp_extract(record_id, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return warc.read_warc(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem")


def diverging_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each one apart."""
    return source_divergence.source_divergences(_table(spark, base_dir, "documents"))


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language that stand out most from chance, with their counts."""
    return collocations.find_collocations(_table(spark, base_dir, "documents"))
