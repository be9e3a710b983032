"""From raw documents to training sequences: rules, near copies, repeated passages, secrets, packing.

Each stage takes the documents its predecessor kept and returns documents with the same columns; the last
one returns packed pieces. ``run`` applies them all to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import quality_rules
from paddock.llm.near_copies import drop_near_copies
from paddock.llm.packing import pack_documents
from paddock.llm.repeats import remove_repeats
from paddock.llm.secret_scan import mask_secrets
from paddock.llm.storage import materialize
from paddock.llm.tokens import default_tokenizer


def _with_text(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of documents whose text has changed, with ``n_chars`` brought up to date."""
    length = F.coalesce(F.length("text"), F.lit(0))
    return changed.select(*[length.cast(changed.schema[c].dataType).alias(c) if c == "n_chars" else c for c in columns])


def _unpacked(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The columns packed in ``_row``, with the changed text in place of the old one."""
    return changed.select("text", *[F.col("_row")[c].alias(c) for c in columns if c != "text"])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also stand earlier in the corpus. Documents left without words stay, empty."""
    cut = remove_repeats(docs.select(F.struct("*").alias("_row"), "doc_id", "text"))
    return _with_text(_unpacked(cut, docs.columns), docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    masked = mask_secrets(docs.select(F.struct("*").alias("_row"), "text"))
    return _with_text(_unpacked(masked, docs.columns), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; one row per piece."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality_rules", keep_good),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each writes its result for the next one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
