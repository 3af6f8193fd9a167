"""SentencePiece ids in merge rounds, against the library's own."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from rowsweep.llm import sentence_pieces

#: Invented texts with runs of spaces, unknown characters, written control tokens and very long words.
ODD = [
    "", None, " ", "  ", " " * 1300, " " * 40 + "x" + " " * 17, "▁x ▁", "a ▁ b", "a\tb\n\nc", "\r\n", "日本語のテキスト🎉 é é",
    "<s> </s><0x0A>", "\x00a", "-" * 300, "=" * 700 + " ab", "ab" * 3000, "x" * 5000, "ＡＢ　ﬁ", "Hello World" * 3, "word " * 30_000,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=sentence_pieces.default_model())


def test_ids_equal_the_library(library):
    rng = random.Random(1)
    mixed = ["".join(rng.choices(" ▁ab-=\n\te中🎉é01tha in  er", k=rng.randint(0, 700))) for _ in range(400)]
    column = pa.array([*ODD, *mixed])
    for part in (column, column[7:], column[:0]):
        ids, bounds = sentence_pieces.piece_encoder(sentence_pieces.default_model()).encode(part)
        assert len(bounds) == len(part) + 1
        for i, text in enumerate(part.to_pylist()):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == library.encode(text or "", add_bos=True, add_eos=True)


def test_rows_come_back_as_the_library_decodes_them(spark, library):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(3, ODD[3], "x"), (None, "a text without an id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    model = sentence_pieces.default_model()
    found = sentence_pieces.decode_ids(sentence_pieces.encode_texts(docs, model), model)
    assert found.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    got = sorted((r["doc_id"] is None, r["doc_id"], r["decoded"]) for r in found.where("doc_id IS NOT NULL").collect())
    assert got == sorted((False, i, library.decode(library.encode(t or ""))) for i, t, _ in rows if i is not None)
    assert found.where("doc_id IS NULL").first()["decoded"] == "a text without an id"
    assert sentence_pieces.encode_texts(docs.where("false"), model).count() == 0


def test_digests_of_documents(spark, sf001, library):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = sentence_pieces.round_trip_documents(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_bos=True, add_eos=True)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
