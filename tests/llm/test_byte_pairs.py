import os
import random

import numpy as np
import pytest

from curbtrace.llm.byte_pairs import Vocabulary, decode, encode
from tests.llm.texts import ODD, documents, prose

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


def test_random_strings_encode_as_by_the_library(library):
    rng = random.Random(2)
    own = Vocabulary(open(FILE, encoding="utf-8").read())
    letters = ["a", "th", "e", " ", "  ", "\n", "\t", "'s", "'", "é", "漢", "🙂", "1", "½", "٣", "!", "...", "\x1c", "\x85", "\xa0", "​", "　", "<|endoftext|>", "<|", "İ", "́", "\x00"]
    for _ in range(4000):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(30)))
        expected = library.encode(text, add_special_tokens=False).ids
        packed = own.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == expected, text
        assert own.decode(packed) == library.decode(expected, skip_special_tokens=False)


def test_documents_round_trip(spark, library):
    texts = [*ODD, *(prose(k, 50) for k in range(20))]
    found = decode(encode(documents(spark, texts), FILE), FILE).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for r in found:
        text = texts[r.doc_id] or ""
        assert r.text == text
        assert np.frombuffer(r.tokens, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_no_documents(spark):
    assert decode(encode(documents(spark, []), FILE), FILE).count() == 0
