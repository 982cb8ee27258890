"""Packed pieces hold every id of the tokenizer once, and sequences are nearly full."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanlake.llm.packing import encode_by_word, for_letters, pack_texts
from loanlake.llm.tables import tokenizer_file


def check(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tokenizer, pieces, filled = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), {}, {}
    for row in pack_texts(docs).collect():
        pieces.setdefault(row.doc_id, []).append(row)
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc_id, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4"), 0
        for row in sorted(pieces[doc_id], key=lambda r: r.start):
            assert row.start == at and row.doc_tokens == len(ids)
            assert row.ids_crc32 == zlib.crc32(ids[at:at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for places in filled.values():
        places.sort()
        assert [p[0] for p in places] == np.cumsum([0, *(p[1] for p in places)])[:-1].tolist() and sum(places[-1]) <= 4096
    return sum(length for places in filled.values() for _, length in places) / (4096 * len(filled))


def test_pieces_equal_the_tokenizer(spark):
    odd = ["Hello, WORLD... it's", "ends in. Stops!? a.b,c 'quoted.' x²? ΣΑΣ. İstanbul, straße; naïve: éte. 1990s,", None, "", " \t\r\n",
           "<|endoftext|>. <|startoftext|>, <|EndOfText|>!", "ªº, ⅷ. word word. ..., ?!", "long " * 30_000, "hello, world...", "Hello, WORLD... it's"]
    check(spark, odd)


def test_new_words_are_encoded_many_at_a_time():
    tokenizer, encoded = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), []

    class Counting:
        def encode(self, text, **options):
            return tokenizer.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    draw = random.Random(2)
    words = ["".join(draw.choices("abcdeéß", k=9)) for _ in range(3000)]
    (ids,) = encode_by_word(Counting(), [" ".join(words)], {})
    assert ids == np.array(tokenizer.encode(" ".join(words), add_special_tokens=False).ids, dtype="<u4").tobytes()
    assert len(encoded) < 30


def test_plain_words_skip_normalising():
    """Words of letters get the ids of the whole tokenizer without its slow part; every other word still goes through it."""
    tokenizer, encoded = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), []

    class Whole:
        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    characters = [chr(c) for c in range(33, 0x3000) if not chr(c).isspace()]
    words = [word for c in characters for word in (c, f"a{c}b", f"A{c}.", f"{c}{c}&&", f"Word{c}'s")]
    ids = encode_by_word(Whole(), words, {}, for_letters(tokenizer))
    assert ids == [np.array(e.ids, dtype="<u4").tobytes() for e in tokenizer.encode_batch(words, add_special_tokens=False)]
    assert not {"a", "aéb", "aßb"} & set(encoded)


@pytest.mark.parametrize("words", [(32, 32), (1, 700)])
def test_sequences_are_nearly_full(spark, words):
    draw = random.Random(1)
    assert check(spark, ["a " * draw.randint(*words) for _ in range(4000)]) >= 0.95


def test_no_rows(spark):
    assert pack_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
