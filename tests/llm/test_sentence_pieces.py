import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from reviewlens.llm.sentence_pieces import Pieces, decode_ids, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["Hello world, this is a test.", "  two  spaces ", "Ünïcode ñandú 中文 😀 க", "tab\tline\nend\r\n",
         "", None, " ", "a", "aaaaaaaaaaaaaaaaaaaaaaaaaaaa", "https://example.com/?a=1&b=2", "\x00\x01"]


@pytest.fixture(scope="module")
def model():
    """The pieces of the file as a unigram model, which the public library can read too."""
    spec = sentencepiece_model_pb2.ModelProto()
    with open(MODEL, "rb") as file:
        spec.ParseFromString(file.read())
    spec.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    return spec.SerializeToString()


def test_ids_equal_the_public_library(model):
    pick = random.Random(2)
    # Unknown characters and runs of spaces score so low that the library, which adds up single
    # precision numbers, loses the scores of the other pieces; the random texts have none.
    letters = "etaoinshrdlu.ñé中XQ"
    texts = TEXTS + [" ".join("".join(pick.choice(letters) for _ in range(pick.randrange(1, 14)))
                              for _ in range(pick.randrange(9))) for _ in range(500)]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = Pieces(model)
    encoded = pieces.encode(pa.array(texts)).to_pylist()
    for text, ids in zip(texts, encoded, strict=True):
        assert ids == library.encode(text or ""), text


def test_round_trip(spark, model):
    pieces = Pieces(model)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("ids", F.lit("x"))
    encoded = encode_texts(docs, pieces)
    assert [r.exact for r in encoded.collect()] == [True] * len(TEXTS)
    decoded = {r.doc_id: r.text for r in decode_ids(encoded, pieces).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(TEXTS)}
    assert encode_texts(docs.limit(0), pieces).count() == 0
