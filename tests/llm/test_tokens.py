"""Ids of random and odd texts, against the tokenizers library on whole texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnwise.llm import tokens

PIECES = [
    " ", " ", " ", "  ", "\n", "\n\n", "\t", " \n", "\r\n", "a", "the", "House", "don't", "I'LL", "'s", "x1", "42", "3.14", "½", "²", ".", ",", "...", "!?", "###", "_",
    "é", "É", "ß", "İ", "ı", "Å", "é", "क़", "नमस्ते", "你好", "🙂", " ", " ", "\0", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "\"", "–", "ǅ", "ŉ",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(monkeypatch, name):
    monkeypatch.setattr(tokens, "KNOWN_PARTS", 500)  # parts are forgotten and met again
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder, dice = tokens.Encoder(tokens.read_tokenizer(name)), random.Random(4)
    texts = ["", " ", "\n", "A.İ.", "İ,", "क़. x", *("".join(dice.choices(PIECES, k=dice.randint(1, 40))) for _ in range(20_000))]
    for first in range(0, len(texts), 700):
        some = texts[first : first + 700]
        for text, ids in zip(some, encoder.encode(some), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
    assert encoder.encode([]) == []
