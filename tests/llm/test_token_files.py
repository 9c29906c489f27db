"""Token files give back the tokenizer's ids, whole and in part. Texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kcentric.llm import token_files
from kcentric.llm.token_files import BLOCK_IDS, TokenFile, TokenFileWriter, pack, unpack


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def plain_ids(tokenizer_json, texts):
    """Ids by the tokenizer alone, each text ended by 1."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return [e.ids + [1] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31, 32])
def test_packing_takes_the_stated_bits_and_is_undone(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1003).astype(np.uint32)
    packed = pack(ids, bits)
    assert len(packed) == -(-1003 * bits // 8)
    assert (unpack(packed, bits, 1003) == ids).all()


def test_any_run_of_ids_is_read_alone(monkeypatch):
    monkeypatch.setattr(token_files, "IDS_AT_ONCE", 3 * BLOCK_IDS)
    rng = np.random.default_rng(5)
    documents = [rng.integers(0, 49408, n).astype(np.uint32) for n in (1, 0, 5000, 40_000, 3, BLOCK_IDS)]
    out = pa.BufferOutputStream()
    writer = TokenFileWriter(out, 16)
    writer.add(pa.array([4, 5, 6]), documents[:3])
    writer.add(pa.array([7, 8, 9]), documents[3:])
    writer.finish()
    file = TokenFile(pa.BufferReader(out.getvalue()))
    whole = np.concatenate(documents)
    assert file.n_ids == len(whole) and file.doc_ids.to_pylist() == [4, 5, 6, 7, 8, 9]
    for row, ids in enumerate(documents):
        assert (file.document(row) == ids).all()
    for start, stop in [(0, 1), (4095, 4097), (4096, 8192), (100, 100), (30_000, len(whole))]:
        assert (file.ids(start, stop) == whole[start:stop]).all()
    assert (np.concatenate([ids for _, _, ids in file.slices()]) == whole).all()


def test_files_give_back_the_tokenizers_ids(spark, scratch_dir, tokenizer_json):
    rng = random.Random(3)
    odd = ["", None, " \n", "<|endoftext|> a", "a\x1cb c d", "É́ ́x é", "It's 1,000.50!", "字" * 300, "Ω\x00ßİ"]
    words = ["Don't", "naïve", "42nd", "(so)", "\tend.\r\n", "zebra"]
    texts = odd + [" ".join(rng.choices(words, k=rng.randint(1, 3000))) for _ in range(60)]
    rows = [(i * 7 - 20, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string").repartition(5)
    folder = f"{scratch_dir}/tokens"
    files = token_files.write_token_files(docs, tokenizer_json, folder)
    assert files.agg(F.sum("n_docs")).first()[0] == len(rows)
    found = token_files.read_token_files(spark, folder).orderBy("doc_id").collect()
    expected = plain_ids(tokenizer_json, texts)
    assert [r.ids for r in found] == expected
    assert [r.start for r in found] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    digests = token_files.digest_token_files(spark, folder).orderBy("doc_id").collect()
    assert [(r.start, r.n_tokens) for r in digests] == [(r.start, len(r.ids)) for r in found]
    assert [r.ids_crc32 for r in digests] == [zlib.crc32(np.array(e, "<u4").tobytes()) for e in expected]
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, tokenizer_json, folder)


def test_rows_without_or_with_repeated_ids_all_count(spark, scratch_dir, tokenizer_json):
    rows = [(None, "b"), (2, "same"), (2, "same"), (None, None), (2, "other"), (1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write_token_files(docs, tokenizer_json, f"{scratch_dir}/repeated")
    found = token_files.read_token_files(spark, f"{scratch_dir}/repeated").orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 1, 2, 2, 2]
    assert sorted(r.ids for r in found) == sorted(plain_ids(tokenizer_json, [t for _, t in rows]))


def test_no_documents_give_no_files(spark, scratch_dir, tokenizer_json):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.write_token_files(docs, tokenizer_json, f"{scratch_dir}/none").count() == 0
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0
