import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import ODD_TEXTS, documents
from tillroll.llm import packing

TEXTS = ODD_TEXTS + ("It's DON'T 'stop' \"'s x,y;z", "<|endoftext|> <|ENDOFTEXT|> a", "Ünï, (Cöde)… ´é Å", "word, " * 9000)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


def test_pieces_hold_every_id_once_and_fill_sequences_without_gaps(spark, tokenizer):
    docs = documents(spark, TEXTS).selectExpr("*", "1 as length", "2 as salt")
    rows = packing.pack_documents(docs.union(docs.limit(4))).collect()
    by_text, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_text[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], np.uint32)
        for r in by_text[i]:
            assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length]), text
        assert sum(r.length for r in by_text[i]) == len(ids) * (2 if i < 4 else 1)
    for parts in by_sequence.values():
        end = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= packing.SEQUENCE


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50), max_size=20))
@settings(max_examples=200, deadline=None)
def test_packs_never_overflow(histogram):
    plan, packs = packing.pack_histogram(histogram, 64)
    used = np.zeros(packs, int)
    for length in sorted(histogram, reverse=True):
        rows = plan[plan[:, 0] == length]
        for (_, rank, first, offset), end in zip(rows, [*rows[1:, 1], histogram[length]]):
            assert (used[first:first + end - rank] == offset).all()
            used[first:first + end - rank] += length
    assert (used <= 64).all() and used.sum() == sum(k * n for k, n in histogram.items())


def test_words_are_forgotten_when_there_are_too_many(tokenizer):
    import pyarrow as pa

    from tillroll.llm.texts import chunks
    tokens = packing.WordTokens(tokenizer.to_str(), most=5)
    for text in ("a b c d", "c d e f g h", "a b, c d e f g h i j"):
        ids, n = tokens.of(next(chunks(pa.array([text]))))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids and n[0] == len(ids)


def test_empty_table(spark):
    assert packing.pack_documents(documents(spark, ["x"]).limit(0)).count() == 0
