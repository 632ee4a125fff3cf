import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from duesbook.llm.pieces import Encoder, decode_texts, encode_texts
from made_up import documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=FILE)


def test_ids_equal_those_of_the_library(model):
    r = random.Random(4)
    common = [model.id_to_piece(r.randrange(259, 32000)).replace("▁", " ") for _ in range(30_000)]
    texts = ["".join(r.choices(common, k=r.randint(1, 12))) for _ in range(5000)] + ["".join(r.choices("aeinrst hl", k=60)) for _ in range(3000)]
    texts += [" ", "   x  ", "a\x00b▁c", "aaaaaaaaaaaaaaaaaaaaaaa", "<s> </s> <0x41>", "漢字 🙂\n\n\t é", "▁", "\x00", "x" * 5000, "=" * 300 + " " * 200]
    encoder = Encoder(FILE)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == model.encode(text), text


def test_round_trip_of_whole_texts(spark, model):
    rows = documents(seed=8, originals=20, copies=2)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, decoded string")
    found = decode_texts(encode_texts(df, FILE), FILE).collect()
    assert sorted((r.doc_id, r.decoded) for r in found) == sorted((i, t or "") for i, t in rows)
    assert all(r.token_ids == model.encode(r.text or "") for r in found)
    assert decode_texts(encode_texts(df.limit(0), FILE), FILE).collect() == []
