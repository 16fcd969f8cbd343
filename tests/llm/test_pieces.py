"""Piece encoding against the model's own library; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from episcope.llm import pieces
from episcope.llm.tokens import tokenizer_path

ODD = ["", " ", "  a  b ", "▁a", "</s> <s>", "ﬁ x　y\n z\t", "é\x00​", "\U0010ffff", " " * 5000, "x" * 5000]


def scrambled(n: int) -> list[str]:
    """Texts of letters that the character maps treat in many ways."""
    rng = random.Random(4)
    letters = "ab ééﬁＡ　\t\n½①ガ​▁İ\U0001f600가가"
    return ["".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(n)]


def test_normalisation_follows_the_compiled_map():
    for rule in ("nmt_nfkc", "nfkc_cf", "identity"):
        library = SentencePieceNormalizer(rule_name=rule)
        own = pieces.Normalizer(ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
        for text in [*ODD, *scrambled(2000)]:
            plain, steps = own(text.encode())
            assert plain.decode() == library.normalize(text), (rule, text)
            points = np.arange(len(plain) + 1)
            for step in reversed(steps):
                points = step.source(points)
            assert (np.diff(points) >= 0).all() and points[-1] <= len(text.encode())


def test_source_positions_of_replaced_letters():
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    plain, steps = pieces.Normalizer(ModelProto.FromString(rules).normalizer_spec)("  ﬁ　 é x ".encode())
    assert plain.decode() == "▁fi▁é▁x"
    points = np.arange(len(plain) + 1)
    for step in reversed(steps):
        points = step.source(points)
    # the mark before the text, f and i of one letter, the wide space, both bytes of the accented letter, a space, x
    assert points.tolist() == [2, 2, 2, 2, 2, 5, 5, 5, 9, 10, 11, 11, 11, 12, 13]


def test_ids_and_text_equal_the_library(spark):
    texts = [None, *ODD, *scrambled(300)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = pieces.encode_pieces(docs)
    found = {r.doc_id: r for r in encoded.collect()}
    back = {r.doc_id: r.text for r in pieces.decode_pieces(encoded).collect()}
    library = SentencePieceProcessor(model_file=tokenizer_path(None, pieces.MODEL))
    for i, text in enumerate(texts):
        source = (text or "").encode()
        ids, bounds = np.frombuffer(found[i].ids, "<u4").tolist(), np.frombuffer(found[i].bounds, "<u8").tolist()
        assert ids == library.encode(text or "", add_bos=True, add_eos=True)
        assert back[i] == library.decode(ids)
        assert len(bounds) == len(ids) + 1 and (bounds[0], bounds[-1]) == (0, len(source))
        for k, number in enumerate(ids[1:-1], 1):  # this model changes nothing but spaces
            piece, own = library.id_to_piece(number), source[bounds[k]:bounds[k + 1]]
            if library.is_byte(number):
                assert own == bytes([int(piece[3:5], 16)])
            else:
                assert own.decode().replace(" ", "▁") == piece[len(piece) - len(own.decode()):]
    assert pieces.decode_pieces(pieces.encode_pieces(docs.limit(0))).count() == 0
