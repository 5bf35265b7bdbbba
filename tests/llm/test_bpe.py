"""Encoding and decoding against the tokenizers library, on random text."""

import os
import random

import numpy as np
import pyarrow as pa

from tessera.llm import bpe

VOCABULARY = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_equals_the_library():
    coder = bpe.coder_for(VOCABULARY)
    rng = random.Random(1)
    parts = list("abAB 'strevemld09.,!<>|\n\t\x0b\x1c\x85  　́éßİΣσςÅ한글漢字🙂\x00\x7f")
    parts += ["<|endoftext|>", "<|startoftext|>", "aaaa", "I'LL", "don't"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(5000)]
    texts += ["", "a" * 5000, "ab" * 3000 + "é" * 1000, "<|endoftext|>"]
    packed = coder.encode(pa.array(texts))
    for text, ids, decoded in zip(texts, packed.to_pylist(), coder.decode(packed).to_pylist(), strict=True):
        expected = coder.library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text
        assert decoded == coder.library.decode(expected, skip_special_tokens=False), text


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "k"), (2, "", "k"), (None, "to be", "k"), (2, "to be", "k")], "doc_id long, text string, token_ids string")
    tokens = bpe.encode(docs, VOCABULARY)
    got = [(r.doc_id, r.decoded) for r in bpe.decode(tokens, VOCABULARY).collect()]
    assert got == [(1, ""), (2, ""), (None, "to</w> be</w>"), (2, "to</w> be</w>")]
    assert bpe.encode(docs.limit(0), VOCABULARY).count() == 0
