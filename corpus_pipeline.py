"""Turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir): the documents that the stage before it kept, and the
folder of stored tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedcurator.llm import contamination, packing, passages, simhash, toxicity
from feedcurator.llm.encoding import tokenizer_file
from feedcurator.llm.jobs import stored
from feedcurator.session import work_dir


#: Most bytes of rows that Spark hands to a Python task at once; its own limit is 64 MB, which
#: every running task needs several times beside the heap.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Makes the session hand rows to Python in small batches, from here on. No result depends on it."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that compress like toxic ones."""
    bound_batches(spark)
    return toxicity.drop_toxic(docs, toxicity.fit(docs, stored(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    bound_batches(spark)
    return simhash.keep_one(docs, simhash.near_duplicates(docs, shingle=4, max_bits=4))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 50 words and more from all documents but the first that holds them."""
    bound_batches(spark)
    return passages.cut_passages(docs, passages.shared_passages(docs, min_words=50, similarity=0.8))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold a passage of a benchmark item."""
    bound_batches(spark)
    found = contamination.find_contamination(docs, stored(spark, sf_dir, "benchmark"), window=10)
    return docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of 2,048 tokens, and returns the tokens with their places."""
    bound_batches(spark)
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, size=2048, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_overlap", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written before the next stage reads it."""
    docs = stored(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
