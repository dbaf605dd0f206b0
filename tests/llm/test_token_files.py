import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from quiosque.llm.perfect_hash import PerfectHash, build
from quiosque.llm.token_files import TOKENIZER, read_documents, write_token_files


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(-2 ** 62, 2 ** 62, 5000))
    assert sorted(PerfectHash(build(keys))(keys).tolist()) == list(range(len(keys)))


def test_files_hold_what_the_library_encodes(spark, tmp_path, tokenizer_dir):
    texts = ["It's  a test\n", None, "", "ÉCOLE café Σας　x", "a" * 4000, "rock'n'roll 1234 !!", "the the"]
    rows = [(k * 7 - 9, texts[k % len(texts)]) for k in range(50)] + [(5, "twice"), (5, "twice"), (None, "null id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(6)
    path = os.path.join(tokenizer_dir, TOKENIZER)
    folder = f"file://{tmp_path}/tokens"
    write_token_files(docs, folder, path, shards=4)
    library = Tokenizer.from_file(path)
    encoded = sorted((-2 ** 63 if d is None else d, library.encode(t or "", add_special_tokens=False).ids + [2])
                     for d, t in rows)
    want, start = [], 0
    for doc, ids in encoded:
        want.append((doc, len(ids), zlib.crc32(np.array(ids, "<u4"))))
    got = read_documents(docs.select("doc_id"), folder).collect()
    assert sorted((-2 ** 63 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == sorted(want)
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == start
        start += r.n_tokens
    assert read_documents(spark.range(900, 903).withColumnRenamed("id", "doc_id"), folder).count() == 0


def test_empty_table(spark, tmp_path, tokenizer_dir):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    folder = f"file://{tmp_path}/tokens"
    write_token_files(docs, folder, os.path.join(tokenizer_dir, TOKENIZER))
    assert read_documents(docs, folder).count() == 0
