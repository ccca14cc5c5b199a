"""The whole pipeline over a small corpus with planted copies, benchmark items and texts without words."""

import os
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lablens.llm import queries


def test_pipeline(spark, sf0001, scratch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    bench = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    item = max((r[0] or "" for r in bench.select("text").collect()), key=len)
    texts = {r.doc_id: r.text for r in docs.collect()}
    source = max(texts, key=lambda d: len(texts[d] or ""))
    top = max(texts)
    # Made up for this test: an exact copy, a copy in capitals, a benchmark item inside a text, and texts without letters.
    planted = {top + 1: texts[source], top + 2: texts[source].upper(), top + 3: f"{texts[source][:200]} {item} and more",
               top + 4: None, top + 5: "", top + 6: "12 34 !!"}
    like = docs.where(F.col("doc_id") == source)
    added = spark.createDataFrame(list(planted.items()), "doc_id long, text string").select(
        *(F.col(c) if c in ("doc_id", "text") else F.lit(like.first()[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))
    docs.unionByName(added).write.parquet(f"{scratch}/documents.parquet")
    bench.write.parquet(f"{scratch}/benchmark.parquet")
    texts |= planted

    rows = corpus_pipeline.run(spark, scratch).collect()
    kept = Counter(r.doc_id for r in rows)
    assert not kept.keys() & {top + 3, top + 4, top + 5, top + 6}
    assert len(kept.keys() & {source, top + 1, top + 2}) <= 1
    assert len(kept) >= 0.5 * len(texts) and max(kept.values()) <= 3
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    start = 0
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == start and r.n_tokens == len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids) + 1
        start += r.n_tokens


def test_pipeline_without_documents(spark, sf0001, scratch):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
