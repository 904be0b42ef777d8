"""Every stage of the corpus pipeline on a small corpus with planted cases."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

from feedcurator.llm.encoding import tokenizer_file


def test_each_stage_does_its_part(spark, scratch):
    from tokenizers import Tokenizer

    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    insult = lambda: " ".join(rng.choices(["zzgrub", "qqvenk", "xxtorv"], k=1) + rng.choices(words, k=2))  # stands for toxic words
    toxic = {i: " ".join(insult() for _ in range(30)) for i in range(100, 180)}
    item, shared = prose(15), prose(60)
    texts = {i: prose(120) for i in range(100)} | toxic
    texts |= {200: texts[5], 201: texts[6] + "\n", 202: f"{prose(80)} {shared} {prose(80)}", 203: f"{prose(80)} {shared} {prose(80)}"}
    texts |= {204: f"{prose(90)} {item} {prose(90)}", 205: None, 206: prose(5000)}
    rows = [(i, text, "en", f"s{i % 3}", text and len(text), [i]) for i, text in texts.items()]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _spans array<long>"),
        "labels": spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(170)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    docs, seen = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(os.path.join(scratch, name))
        before, docs = docs, spark.read.parquet(os.path.join(scratch, name))
        seen.append(({row.doc_id for row in before.select("doc_id").collect()}, {row.doc_id for row in docs.select("doc_id").collect()}))
    gone = [before - after for before, after in seen]
    assert gone == [set(toxic), {200, 201}, set(), {204}, set()]
    assert all(spark.read.parquet(f"{scratch}/{name}").columns == tables["documents"].columns for name, _ in corpus_pipeline.STAGES[:-1])
    cut = {row.doc_id: row for row in spark.read.parquet(f"{scratch}/repeated_passages").collect()}
    assert cut[202].text == texts[202] and cut[203].text == texts[203].replace(shared + " ", "") and cut[203].n_chars == len(cut[203].text)
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    packed = docs.groupBy("doc_id").agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("piece", "ids"))), lambda x: x.ids)).alias("ids"))
    kept = {row.doc_id: row.text for row in spark.read.parquet(f"{scratch}/benchmark_overlap").collect()}
    assert {row.doc_id: row.ids for row in packed.collect()} == {
        i: [*plain.encode(text or "", add_special_tokens=False).ids, 0] for i, text in kept.items()
    }
    assert np.isin(docs.groupBy("sequence_id").agg(F.sum("length")).toPandas().iloc[:, 1], range(2049)).all()
