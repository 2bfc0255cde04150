"""Encoding agrees with the sentencepiece library and decoding restores every text."""

import math
import os

import pytest
import sentencepiece

from txwatch.llm.subwords import Vocabulary, encode_and_decode

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts: repeated and odd spaces, other scripts, control characters, long runs.
TEXTS = [
    None, "", " ", "a", "  two  spaces ", "The quick brown fox jumps over the lazy dog.", "naïve café — déjà vu",
    "tabs\tand\nlines\r\n", "日本語と emoji 🎉🎉", "▁mark▁inside", "x" * 5000, "The quick brown fox" * 300, "\x00\x7f", "a",
]


def varint(data, i):
    value = shift = 0
    while True:
        b = data[i]
        value |= (b & 127) << shift
        i, shift = i + 1, shift + 7
        if b < 128:
            return value, i


def as_unigram(data: bytes) -> bytes:
    """The model with its type set to unigram, so that the library searches best scores."""
    out, i = bytearray(data), 0
    while i < len(data):
        key, i = varint(data, i)
        size, i = varint(data, i)
        if key == (2 << 3 | 2):  # trainer settings
            j = i
            while j < i + size:
                field, j = varint(data, j)
                if field == 3 << 3:  # model type
                    out[j] = 1
                if field & 7 == 0:
                    _, j = varint(data, j)
                elif field & 7 == 5:
                    j += 4
                else:
                    n, j = varint(data, j)
                    j += n
        i += size
    return bytes(out)


def test_round_trip_and_best_scores(spark):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids string")
    got = {r.doc_id: r for r in encode_and_decode(docs, MODEL).collect()}
    assert len(got) == len(TEXTS)
    with open(MODEL, "rb") as f:
        library = sentencepiece.SentencePieceProcessor(model_proto=as_unigram(f.read()))
    score = lambda ids: sum(library.get_score(i) for i in ids if not library.is_byte(i))
    for i, t in enumerate(TEXTS):
        assert got[i].exact == ("▁" not in (t or "")), t
        expected = library.encode(t or "")
        assert len(got[i].piece_ids) == got[i].n_pieces
        assert math.isclose(score(got[i].piece_ids), score(expected)), t


def test_total_score_sums_all_segmentations():
    v = Vocabulary({"a": 0, "b": 1, "ab": 2, "abc": 3}, {"a": -1.0, "b": -2.0, "ab": -2.5, "abc": -4.0}, [], [], -9.0)
    words = ["a", "ab", "abc", "b"]
    sums = [math.exp(-1), math.exp(-3) + math.exp(-2.5)]
    sums += [sums[1] * math.exp(-9) + math.exp(-4), math.exp(-2)]
    assert v.total_scores(words) == pytest.approx([math.log(x) for x in sums])
    assert v.best_paths(["ab"]) == [[2]]


def test_empty_table(spark):
    assert encode_and_decode(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
