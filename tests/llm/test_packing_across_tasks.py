"""Small partitions need hardly more sequences than the tokens fill."""

from pyspark.sql import functions as F

from paddock.llm.packing import pack_documents
from paddock.llm.tokens import default_tokenizer


def test_many_small_partitions_waste_little_room(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").repartition(211)
    packed = pack_documents(docs, default_tokenizer()).select(
        "doc_id", "piece", "sequence_id", "offset", (F.octet_length("tokens") / 4).cast("long").alias("n")).cache()
    tokens, sequences, pieces = packed.agg(F.sum("n"), F.count_distinct("sequence_id"), F.count_distinct("doc_id", "piece")).first()
    assert pieces == packed.count() and packed.select("doc_id").distinct().count() == docs.count()
    assert sequences <= 1.01 * -(-tokens // 1024)
    filled = packed.groupBy("sequence_id").agg(F.sum("n").alias("n"), F.max(F.col("offset") + F.col("n")).alias("end"), F.min("offset").alias("start"))
    assert filled.where("n <> end OR start <> 0 OR end > 1024").isEmpty()
    print(tokens / 1024, sequences)
