import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as formats

from roadlens.llm.piece_codec import BLANK, Normaliser, PieceCodec, encode_texts

ODD = [*"ab  ｶﾞﬁ①é", "é", " 　", "​", "\t", "\n", "𝒳", "한", "½", "ﷺ", "\x01", "word ", " the", "<s>", "▁"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def character_starts(text):
    return [i for i, byte in enumerate(text) if byte & 0xC0 != 0x80] + [len(text)]


def test_compiled_map_normalises_like_the_library():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    rules = formats.NormalizerSpec()
    rules.ParseFromString(library.serialized_normalizer_spec())
    normalise = Normaliser(rules.precompiled_charsmap, True, True, BLANK)
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choice(ODD) for _ in range(rng.randint(0, 12)))
        want, places = library.normalize(text, with_offsets=True)
        got, source = normalise(text.encode())
        assert got.decode() == want
        starts = character_starts(text.encode())
        # where the blank in front comes from is a matter of definition
        assert [starts.index(source[i]) for i in character_starts(got)][1:] == places[1:]


def test_pieces_and_places_equal_the_library(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    codec = PieceCodec(model)
    rng = random.Random(3)
    texts = ["".join(rng.choice(ODD) for _ in range(rng.randint(0, 30))) for _ in range(500)]
    for text, (ids, bounds) in zip(texts, codec.encode([text.encode() for text in texts])):
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        starts = character_starts(text.encode())
        places = [starts.index(at) for at in bounds[1:-1]]
        assert list(zip(places, places[1:])) == library.encode_as_offset_mapping(text)["offsets"]


@pytest.mark.parametrize("docs", ["odd_docs", "clashing_docs", "stored_docs"])
def test_round_trip(docs, model, request):
    docs = request.getfixturevalue(docs)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = encode_texts(docs, model, decoded=True).collect()
    want = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want.append((doc_id, len(ids), np.array(ids, "<u4").tobytes(), library.decode(ids)))
    assert sorted((r.doc_id, r.n_tokens, bytes(r.ids), r.decoded) for r in rows) == sorted(want)


def test_no_documents(no_docs, model):
    found = encode_texts(no_docs, model)
    assert found.columns == ["doc_id", "n_tokens", "ids", "bounds"] and found.count() == 0
