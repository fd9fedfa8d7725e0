"""Sequence files of token ids: the ids are the tokenizer's own and come back whole."""

import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamtables.llm.token_files import TOKENIZER, Encoder, SequenceFile, document_token_files, read_checksums, with_starts, write_tokens

# Pieces of invented text that meet at every kind of boundary.
PIECES = ["a", "Be", "é", "ß", " ", "  ", "\n", "\t", "\n\n", " ", "　", "\x85", "1", "²", "'s", "'", "'re", "!", ",", "-", "…", "<|endoftext|>", "漢", "🙂", "\x1c", "\r\n"]


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    t.encode_special_tokens = True
    return t


def test_ids_are_the_tokenizers_own(tokenizer):
    draw = random.Random(3)
    texts = ["".join(draw.choices(PIECES, k=draw.randrange(40))) for _ in range(3000)] + [None, "", "x" * 50_000]
    slices = list(Encoder(tokenizer).encode_texts(pa.array(texts)))
    ids, ends = np.concatenate([a for a, _ in slices]), np.cumsum(np.concatenate([b for _, b in slices]))
    for text, start, end in zip(texts, [0, *ends[:-1]], ends, strict=True):
        assert ids[start:end].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def expected(tokenizer, rows, end_id=0):
    start, out = 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        out.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_whole_table(spark, data_dir, tokenizer):
    folder = os.path.join(data_dir, "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = document_token_files(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, got)) == expected(tokenizer, rows)


def test_odd_rows_small_files_and_random_access(spark, tokenizer):
    rows = [(7, "one two three"), (7, "one two three"), (7, None), (None, "no id"), (3, ""), (5, "word " * 700), (9, "last\n\n one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"file": F.lit("clash"), "n_tokens": F.lit(-1)})
    folder = tempfile.mkdtemp(prefix="sequences-", dir="/tmp")
    index = write_tokens(docs.repartition(3), folder, length=16, batch=4, file_ids=100)
    read = read_checksums(with_starts(index), folder).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "first").collect()
    assert sorted((tuple(r)[:4] for r in read), key=lambda r: r[1]) == expected(tokenizer, rows)
    assert len({r.file for r in read}) > 1
    for name in {r.file for r in read}:
        file, n = SequenceFile(f"{folder}/{name}"), max(r.first + r.n_tokens for r in read if r.file == name)
        ids, masks = zip(*[file.sequence(i) for i in range(-(-n // 16))], strict=True)
        assert all(len(a) == len(m) == 16 for a, m in zip(ids, masks, strict=True))
        flat = [x for m in masks for x in m.to_pylist()]
        assert flat == [i < n for i in range(len(flat))]
        assert np.concatenate([a.to_numpy() for a in ids])[:n].tolist() == np.concatenate(list(file.ids(0, n))).tolist()
        # Any Arrow reader can read the file too.
        assert pa.ipc.open_stream(pa.memory_map(f"{folder}/{name}")).read_all().num_rows == len(ids)


def test_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="sequences-", dir="/tmp")
    index = write_tokens(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert read_checksums(with_starts(index), folder).count() == 0
