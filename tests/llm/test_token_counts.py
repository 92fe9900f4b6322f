"""Token counts against the library that the vocabulary belongs to, on invented texts."""

import os
import random

import pytest
import sentencepiece

from shoplake.llm import token_counts as counting
from shoplake.llm.token_counts import TokenCounter, merge_tables, token_counts
from shoplake.llm.token_shards import read_vocabulary

PARTS = ["a", "e", "th", "ing", "the", "▁", " ", "  ", "\n", "\t", "é", "ß", "漢", "字", "の", "😀", "\x00", "Ⅷ", "<s>", "0", "=", "-", "�", "́", "Ж"]


@pytest.fixture(scope="module")
def model():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    made = ["".join(draw.choices(PARTS, k=draw.choice([1, 2, 3, 5, 20, 200, 2000]))) for _ in range(400)]
    return made + ["", " ", "\n", " " * 3000, "x" * 5000, "ab" * 3000, "=-" * 2000, "the " * 9000, made[0], made[0]]


def expected(model, texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [len(library.encode(text or "")) for text in texts]


@pytest.mark.parametrize("block, remembered", [(1 << 19, 1 << 19), (64, 50)])
def test_counts_match_the_library(model, texts, block, remembered, monkeypatch):
    monkeypatch.setattr(counting, "BLOCK", block)
    monkeypatch.setattr(counting, "REMEMBERED", remembered)
    counter = TokenCounter(model, merge_tables(model))
    assert counter.count([text.encode() for text in texts]).tolist() == expected(model, texts)


def test_every_row_is_counted(spark, model, texts):
    rows = [(i if i % 9 else None, text, "clash") for i, text in enumerate([None, *texts])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    got = [(-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(docs, model, limit=500).collect()]
    counts = expected(model, [text for _, text, _ in rows])
    assert sorted(got) == sorted((-1 if i is None else i, len((text or "").encode()), n, n > 500) for (i, text, _), n in zip(rows, counts))
    assert token_counts(docs.limit(0), model).collect() == []
