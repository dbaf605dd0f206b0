import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from quiosque.llm.byte_bpe import RANKS, ByteBpe, encode_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def bpe(tokenizer_dir):
    return ByteBpe(os.path.join(tokenizer_dir, RANKS))


@pytest.fixture(scope="module")
def library(bpe):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})


def odd_texts():
    rng = random.Random(3)
    parts = ["'s", "'re", "'", "''", " ", "  ", "\n", "\t ", " ", "　", "a", "été", "Über", "12",
             "٣", "!?", "…", "😀", "日本", " the", "'LL", "'ll", "re", "s", "\x1f", "é", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(3000)]
    return texts + ["a" * 5000, " " * 3000, "ab" * 40 + "\n", "", "!" * 333, "ß" * 99, "x" * 25, "qz" * 12]


def test_ids_equal_the_library(bpe, library):
    texts = odd_texts()
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    offsets = np.cumsum([0] + [len(t) for t in raw])
    ids, places, edges = bpe.encode(data, offsets)
    for k, text in enumerate(texts):
        assert ids[edges[k]:edges[k + 1]].tolist() == library.encode_ordinary(text), repr(text)
    assert bpe.decode(ids).tobytes() == b"".join(raw)
    assert all(data[p:p + bpe.sizes[i]].tobytes() == bpe.decode(np.array([i])).tobytes()
               for i, p in zip(ids[:500], places[:500]))


def test_documents_with_nulls_and_clashing_columns(spark, library, tokenizer_dir):
    docs = spark.createDataFrame([(1, "it's a test", 5, "x"), (1, "it's a test", 5, "x"), (None, None, 1, None)],
                                 "doc_id bigint, text string, n_tokens int, ids string")
    path = os.path.join(tokenizer_dir, RANKS)
    got = encode_documents(docs, path).collect()
    ids = library.encode_ordinary("it's a test")
    assert [r.ids for r in got] == [ids, ids, []] and got[0].row.n_tokens == 5
    assert got[0].offsets == [0, 2, 4, 6] and got[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert encode_documents(docs.limit(0), path).count() == 0
