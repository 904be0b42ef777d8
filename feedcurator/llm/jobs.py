"""Training-text jobs over a folder of stored tables.

Each job takes (spark, tables_dir) and applies one operator, with production settings,
to the whole of its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcurator.llm import (
    centroids,
    contamination,
    html_text,
    language_model,
    merkle,
    minhash,
    packing,
    passages,
    simhash,
    token_counts,
    token_files,
    top_k,
    toxicity,
)
from feedcurator.llm.encoding import tokenizer_file
from feedcurator.session import work_dir


def stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """Which of so many parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and stored as compressed id blocks; what the files hold of each."""
    path = work_dir(spark, "token-files")
    documents = stored(spark, tables_dir, "documents")
    token_files.write_token_files(documents, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into training sequences of 2,048 tokens."""
    documents = stored(spark, tables_dir, "documents")
    return packing.pack_documents(documents, tokenizer_file("byte_bpe_50k.json"), end_id=0, size=2048)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is above 4,096 tokens."""
    return token_counts.count_tokens(stored(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), limit=4096)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return html_text.extract_text(stored(spark, tables_dir, "pages"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of 10 words of a benchmark item."""
    documents, benchmark = (stored(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return contamination.find_contamination(documents, benchmark, window=10)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest stored vectors of every fiftieth one."""
    vectors = stored(spark, tables_dir, "embeddings")
    return top_k.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near copies."""
    return simhash.near_duplicates(stored(spark, tables_dir, "documents"), shingle=4, max_bits=4)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from training."""
    documents, labels = (stored(spark, tables_dir, name) for name in ("documents", "labels"))
    classifier = toxicity.fit(documents, labels.where(fold(4) != 2))
    scored = toxicity.score_toxicity(documents, classifier)
    return scored.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document also holds."""
    return passages.shared_passages(stored(spark, tables_dir, "documents"), min_words=50, similarity=0.8)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model that a seventh of them is held out of."""
    documents = stored(spark, tables_dir, "documents").withColumn("held_out", fold(7) == 2)
    return language_model.score_texts(documents)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored vector with its cluster of 8 and the quality of the clustering."""
    return centroids.cluster_vectors(stored(spark, tables_dir, "embeddings"), k=8, rounds=10)


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document checked against a manifest of them all, half of them after losing their line feeds."""
    documents = stored(spark, tables_dir, "documents")
    whole = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 1
    received = F.when(whole, F.col("text")).otherwise(F.replace("text", F.lit("\n"), F.lit("")))
    return merkle.verify(merkle.write_manifest(documents, work_dir(spark, "manifest"), {"text": received}))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of those that share 85% of their five-word shingles."""
    return minhash.near_duplicate_sets(stored(spark, tables_dir, "documents"), shingle=5, percent=85)
