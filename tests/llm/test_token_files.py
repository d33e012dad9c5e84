"""Token files read back exactly, against the tokenizer's own ids of whole texts."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from peerlens.llm import token_files as files

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = f"{FOLDER}/word_bpe_49k.json"


def counted(documents):
    return documents.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(WORDS)


@pytest.fixture(scope="module")
def encoder():
    with open(WORDS, "rb") as file:
        return files.Encoder(file.read(), by_piece=True)


@settings(max_examples=200, deadline=None)
@given(ids=st.lists(st.one_of(st.integers(0, 5), st.integers(0, 200_000)), max_size=400))
def test_packed_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    ranked, control, data = files.pack(ids)
    assert (files.unpack(ranked, control, data, len(ids)) == ids).all() and len(control) == -(-len(ids) // 4)


def test_every_length_of_code():
    ids = np.concatenate([np.arange(70_000), np.zeros(5, int)]).astype(np.uint32)
    ranked, control, data = files.pack(ids)
    assert len(data) == 256 + 5 + 2 * (65_536 - 256) + 3 * (70_000 - 65_536)
    assert (files.unpack(ranked, control, data, len(ids)) == ids).all()
    four = files.unpack(np.arange(1 << 25, dtype=np.uint32), np.array([0b0111], np.uint8), np.array([4, 3, 2, 1, 9, 1], np.uint8), 2)
    assert four.tolist() == [0x01020304, 0x0109]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.one_of(st.text(max_size=60), st.text("aΣéÉ 　 \n'sLl0９.<|endoftext|>", max_size=60), st.none()), max_size=5))
def test_pieces_encode_as_in_their_text(tokenizer, encoder, texts):
    ids, ends = encoder.texts(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, ends)[:-1]] == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name, by_piece", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_round_trip_of_a_table(spark, tmp_path, monkeypatch, name, by_piece):
    monkeypatch.setattr(files, "PART_BYTES", 1 << 16)
    rows = [(i, f"Text {i}, it's <|endoftext|> 語 " * (i % 7)) for i in range(0, 900, 3)] + [(None, "no id"), (-5, None), (7, " \n"), (8, "long " * 50_000)]
    rows += [(30, "again"), (30, "again"), (30, None)]
    df = spark.createDataFrame([(i, text, i) for i, text in rows], "doc_id bigint, text string, start bigint").repartition(5)
    # Tasks take these from the function they run, so files close after few ids.
    monkeypatch.setattr(files, "FILE_TOKENS", 5000)
    files.write_tokens(df, f"{FOLDER}/{name}", f"{tmp_path}/tokens", by_piece=by_piece)
    read = files.with_starts(counted(files.read_tokens(spark, f"{tmp_path}/tokens"))).orderBy("start").collect()
    own, start = Tokenizer.from_file(f"{FOLDER}/{name}"), 0
    assert [r.doc_id for r in read] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    expected = sorted(((i, own.encode(text or "", add_special_tokens=False).ids + [files.END_ID]) for i, text in rows), key=str)
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in read), key=str) == expected
    for r in read:
        assert r.start == start
        start += len(r.ids) // 4


def test_no_documents(spark, tmp_path):
    files.write_tokens(spark.createDataFrame([], "doc_id bigint, text string"), WORDS, f"{tmp_path}/tokens")
    assert files.with_starts(counted(files.read_tokens(spark, f"{tmp_path}/tokens"))).count() == 0
