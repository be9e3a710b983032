"""Token ids of a corpus as ORC files in document order.

ORC writes integer columns run-length encoded in stripes that tasks read in parallel. Row indexes and
Bloom filters on the document id let a reader skip stripes and row groups that lack the ids it wants.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from paddock.llm.tokens import tokenizer_for
from paddock.llm.words import text_blocks


def _encoder(tokenizer: str, end_id: int, schema: pa.Schema) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = tokenizer_for(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, texts in text_blocks(batch.column(1)):
                ids, counts = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                ends = np.cumsum(counts + 1)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int32()))
                starts = before + ends - counts - 1
                before += int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(np.full(len(texts), shard), pa.int32()),
                     pa.array(starts, pa.int64()), lists.cast(schema.field(3).type)], schema=schema)

    return encode


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 2, files: int | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Tokenize documents, end each with ``end_id``, and write them to ORC files in ascending id order.

    Columns: the document id, ``shard`` (number of the file's part of the id range), ``shard_start``
    (tokens before the document within its shard) and ``ids``. Null text counts as empty; null ids come
    first; rows that repeat an id are all written, ordered by their text's hash. Other columns are ignored.
    """
    spark = documents.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = T.StructType([
        T.StructField(id_column, documents.schema[id_column].dataType), T.StructField("shard", T.IntegerType()),
        T.StructField("shard_start", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    rows = documents.select(id_column, text_column)
    order = [F.col(id_column), F.xxhash64(text_column)]
    (rows.repartitionByRange(files, *order).sortWithinPartitions(*order)
     .mapInArrow(_encoder(tokenizer, end_id, to_arrow_schema(out)), out)
     .write.option("orc.bloom.filter.columns", id_column).option("orc.row.index.stride", 10_000)
     .option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Read token files: document id, ``start`` (tokens of all documents before it) and ``ids``."""
    rows = spark.read.orc(path)
    # One row per shard holds the tokens it has; their running sum places shards one after another.
    last = rows.groupBy("shard").agg(F.max(F.col("shard_start") + F.size("ids")).alias("n"))
    before = last.select("shard", F.coalesce(F.sum("n").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(before), "shard").select(
        id_column, (F.col("before") + F.col("shard_start")).alias("start"), "ids")


def token_digests(tokens: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Length and checksum of each document's ids: ``n_tokens`` and ``ids_crc32``, the unsigned CRC-32 of
    the ids as little-endian unsigned 32-bit integers."""
    out = T.StructType([
        T.StructField(id_column, tokens.schema[id_column].dataType), T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType())])
    schema = to_arrow_schema(out)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            data = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            at = lists.offsets.to_numpy()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(at), pa.int64()), pa.array(sums, pa.int64())],
                schema=schema)

    return tokens.select(id_column, "start", "ids").mapInArrow(digest, out)
