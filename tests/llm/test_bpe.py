import os
import random

import pytest
from tokenizers import Tokenizer

from marquee.llm import bpe
from tests.llm.texts import documents, shared_passages


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.vocabulary_file()


def test_tokens_match_the_tokenizers_library(spark, vocabulary):
    whole = Tokenizer.from_file(vocabulary)
    whole.no_truncation()
    whole.no_padding()
    special = next(iter(bpe.encoder(bpe.read_vocabulary(vocabulary)).special), "<|endoftext|>")
    rng = random.Random(1)
    rows = shared_passages(60)
    texts = [t or "" for _, t in rows]
    # Long texts, with and without blanks at which chunks can be joined.
    rows += [(1000 + n, rng.choice(["", " ", "\n", "  ", special]).join(rng.choices(texts, k=60)))
             for n in range(40)]
    rows += [(2000, "a" * 9000), (2001, "日本" * 3000), (2002, " " * 5000), (2003, special * 400),
             (2004, "".join(chr(rng.randrange(33, 0x2FFF)) for _ in range(9000)))]
    docs = documents(spark, rows + rows[:5])
    got = bpe.encode_documents(docs, vocabulary).collect()
    assert len(got) == len(rows) + 5
    by_id = dict(rows)
    for row in got:
        ids = whole.encode(by_id[row.row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == whole.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(documents(spark, []), vocabulary).count() == 0


def test_shared_passages_are_encoded_once(vocabulary):
    rng = random.Random(3)
    passage = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(8000))
    encoder = bpe.Encoder(bpe.read_vocabulary(vocabulary))
    encoder.encode("first " + passage)
    known = len(encoder._known)
    encoder.encode("another beginning " + passage)
    assert known > 10 and len(encoder._known) <= known + 2
