"""The filter report against plain sets of documents, and word counts against regular expressions."""

import itertools
import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from peerlens.llm import filter_audit as audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(), st.text("aAbß語# \n  ", max_size=200)), max_size=6))
def test_counts_of_any_text(texts):
    found = audit.measure(pa.array(texts, pa.string()))
    texts = [text or "" for text in texts]
    words = [WORD.findall(text) for text in texts]
    assert found["words"].tolist() == list(map(len, words))
    assert found["distinct"].tolist() == [len(set(w)) for w in words]
    assert found["characters"].tolist() == list(map(len, texts))
    assert found["capitals"].tolist() == [len(re.findall("[A-Z]", text)) for text in texts]
    assert found["symbols"].tolist() == [len(re.findall(r"[#$%&*|]", text)) for text in texts]


def test_words_with_equal_beginnings_or_hashes(monkeypatch):
    rng = random.Random(3)
    words = ["x" * 63 + c for c in "abc"] + ["y" * 500 + c for c in "abc"] + ["x" * n for n in range(1, 90)]
    text = " ".join(rng.choices(words, k=4000))
    expected = [len(set(text.split()))] * 2
    assert audit.measure(pa.array([text, text]))["distinct"].tolist() == expected
    monkeypatch.setattr(audit.Spans, "hashes", lambda spans: spans.lengths.astype("u8") % 3)
    assert audit.measure(pa.array([text, text]))["distinct"].tolist() == expected


def brute_force(docs):
    """The report from (part, failed letters, good, toxic) of every document."""
    rows = []
    for part in {d[0] for d in docs}:
        mine, removed = [d for d in docs if d[0] == part], dict.fromkeys(audit.LETTERS, 0)
        for order in itertools.permutations(audit.LETTERS):
            left, gone = mine, []
            for step, letter in enumerate(order, 1):
                here = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                removed[letter] += len(here)
                rows.append([part, "".join(order), step, len(left), len(here), sum(letter in d[1] for d in gone),
                             sum(d[1] == letter for d in mine), sum(d[2] for d in here), sum(d[3] for d in here)])
                gone += here
        for row in rows:
            if row[0] == part:
                row.append(removed[row[1][row[2] - 1]])
    return sorted(map(tuple, rows))


def test_report_of_small_documents(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(200))
    rows = [  # id, text, source, failed letters
        (1, long, "a", ""), (2, long, "a", "E"), (2, long, None, "E"), (1, long, "b", ""), (3, long + " |", "a", "D"),
        (4, "one " * 300, "a", "B"), (5, long.replace("w", "W"), "b", "C"), (6, "", "a", "A"), (7, None, "", "AE"), (None, "", "b", "A"),
        (8, "A A A A *", None, "ABCD"), (9, "A A A A *", "b", "ABCDE"), (10, "語 " * 300 + long, "a", "B"), (11, " ".join("abcdef"), "b", "A"),
    ]
    labels = [(2, 1, 0), (2, 0, 0), (4, 1, None), (5, 0, 1), (8, None, 1), (9, 1, 1), (None, 1, 1), (77, 1, 1)]
    spark.createDataFrame([(i, t, s, 0, "x") for i, t, s, _ in rows], "doc_id bigint, text string, source string, failed int, part string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    good, toxic = ({i for i, *marks in labels if marks[place] == 1 and i} for place in (0, 1))
    expected = brute_force([(s or "", f, i in good, i in toxic) for i, _, s, f in rows])
    assert sorted(map(tuple, audit.filter_audit(spark, str(tmp_path)).collect())) == expected and len(expected) == 3 * 600


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert audit.filter_outcomes(df).count() == 0
