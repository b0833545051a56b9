import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pickwise.llm.encoding import Encoder, tokenizer_path

# Made-up fragments that tokenizers treat specially next to one another.
FRAGMENTS = [
    " ", "  ", "\n", "\t", "\x01", "\u00a0", "\u0301", "\u3000", "a", "Word", "word", "été", "ß", "'s", "'", "12", "3.5", "#",
    "<|endoftext|>", "漢字", "🙂", "\r\n", "x" * 70, "...", "don't", "\x00", "Ω", "σς", "İ",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_whole_text(name):
    rng = random.Random(4)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 60))) for _ in range(1500)] + ["", None, " ", "one two " * 30_000]
    plain = Tokenizer.from_file(os.path.join(tokenizer_path(name)))
    plain.encode_special_tokens = True
    encoder = Encoder(tokenizer_path(name))
    for _ in range(2):  # the second time from remembered pieces
        found = []
        for first, ids, bounds in encoder.encode(pa.array(texts)):
            assert first == len(found)
            found += [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        assert len(found) == len(texts)
        for text, ids in zip(texts, found, strict=True):
            assert np.array_equal(ids, plain.encode(text or "", add_special_tokens=False).ids), text[:200]
