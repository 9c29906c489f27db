"""Tokens, languages, quality, mixing, search and the pipeline.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from kcentric.llm import byte_bpe, language_id, mixing, quality, topk_search
from tests import oracle


@pytest.fixture(scope="module")
def rank_file():
    return byte_bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


def test_bpe_equals_public_encoder(spark, rank_file):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    random.seed(1)
    texts = ["", "a" * 5000, "ab" * 4000, " " * 3000, "<|endoftext|> it's 12  \n\n x", "\0"]
    for _ in range(300):
        pick = lambda: random.choice(
            [chr(random.randrange(1, 0xD7FF)), random.choice("aabcd  \n\t'stne"), random.choice(["the", "ing", "\U0001f600", "0" * 9])]
        )
        texts.append("".join(pick() for _ in range(random.randrange(60))))
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, None)]
    found = byte_bpe.encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), rank_file).collect()
    assert len(found) == len(rows)
    for r in found:
        text = "" if r.doc_id is None else texts[r.doc_id]
        assert r.ids == known.encode_ordinary(text) and r.decoded == text and r.n_tokens == len(r.ids)


def test_languages_held_out(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = language_id.identify_languages_job(spark, sf01).where("held_out").join(docs, "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_languages_of_odd_texts(spark):
    model = language_id.train(["the cat sat"] * 30 + ["der hund lief"] * 30, ["en"] * 30 + ["de"] * 30)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "the cat"), (5, "der hund")], "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["und", "und", "und", "en", "de"]
    assert not found[1].accepted and 0 <= found[4].score <= 1
    assert {r.lang_pred for r in language_id.identify_languages(docs, None).collect()} == {"und"}


def test_quality_keeps_good_and_rejects_junk(spark):
    random.seed(6)
    good = [" ".join(random.choice(["sun", "rain", "wind", "cloud", "warm"]) for _ in range(40)) for _ in range(300)]
    junk = [" ".join(random.choice(["$$$", "BUY!!", "click", "now"]) for _ in range(40)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(good + junk)) + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.score_quality(docs, labels).where("selected").collect()}
    assert len(kept & set(range(300))) >= 290 and len(kept & set(range(300, 400))) <= 5
    assert quality.score_quality(docs, labels.limit(0)).where("selected").count() == 402


def test_kth_largest(spark):
    random.seed(8)
    values = [random.choice([random.gauss(0, 1e-6), random.gauss(0, 1e6), 2.5]) for _ in range(500)]
    scores = spark.createDataFrame([(v,) for v in values], "x double").cache()
    for k in (1, 7, 250, 500):
        assert quality.kth_largest(scores, "x", k) == sorted(values, reverse=True)[k - 1]


def test_mixing_reaches_weights(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 5000, "big").when(F.col("id") < 5900, "mid").alias("source"), F.lit(1).alias("mix_copy")
    )
    mixed = mixing.mix_sources(docs, {"big": 1, "mid": 1, None: 2})
    assert mixed.columns == docs.columns
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 1500) < 150 and abs(counts["mid"] - 1500) < 150 and abs(counts[None] - 3000) < 250
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_rows_without_an_id_draw_separately(spark, monkeypatch):
    rows = [(None, f"text {i}", "a" if i % 2 else "b") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs)
    found = sorted(map(tuple, mixed.collect()), key=str)
    assert 850 < len(found) < 1150 and 550 < len(set(found)) < 720  # Poisson with mean 1 leaves out 37 %
    monkeypatch.setattr(mixing, "FEW_SOURCES", 1)  # more sources than are sent to every task
    assert sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str) == found


def test_mixing_spreads_large_rates(spark):
    source = F.when(F.col("id") < 100, "tiny").otherwise("big")
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), source.alias("source"))
    copies = mixing.mix_sources(docs, {"tiny": 99, "big": 1}).where("source = 'tiny'").groupBy("doc_id").count()
    found = copies.agg(F.avg("count").alias("mean"), F.variance("count").alias("spread")).first()
    print("mean and variance of copies", *found)
    assert abs(found["mean"] - 1980) < 25 and 1000 < found["spread"] < 3200  # a Poisson variance is its mean


def test_top_k_matches_sql(spark, sf01, monkeypatch):
    monkeypatch.setattr(oracle, "TABLES", ["embeddings"])
    oracle.assert_same(topk_search.top_k_inner_product_job(spark, sf01), sf01, topk_search.TOP_K_INNER_PRODUCT_SQL)


@pytest.mark.parametrize("scale", [1.0, 3e5])
def test_top_k_of_long_and_empty_vectors(spark, monkeypatch, scale):
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(300, 6)) * scale * rng.choice([0.01, 1.0], size=(300, 1))
    rows[200:] = rows[100:200] + rng.integers(0, 2, size=(100, 6)) / 256  # nearly equal scores
    rows = [(i, [] if i % 90 == 7 else row.tolist()) for i, row in enumerate(rows)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk_search.top_k_inner_product(vectors, F.col("vec_id") % 10 == 7).collect()
    whole = {i: [math.floor(256 * x) for x in row] for i, row in rows}
    wanted = set()
    for query in range(7, 300, 10):
        scores = [(-sum(x * y for x, y in zip(whole[query], v)), i) for i, v in whole.items() if i != query]
        wanted |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5], 1)}
    assert {tuple(r) for r in found} == wanted


def test_top_k_of_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [-1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk_search.top_k_inner_product(vectors, F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 65536), (0, 2, 2, 65536), (0, 3, 6, -65536)]
    assert topk_search.top_k_inner_product(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_text_blocks_cover_all_rows():
    from kcentric.llm.hashing import text_blocks

    column = pa.array(["ab", None, "", "é"])[1:]
    assert [(s, d.tobytes(), o.tolist()) for s, d, o in text_blocks(column)] == [(slice(0, 3), "é".encode(), [0, 0, 0, 2])]
