"""Encoding texts as the pieces of a SentencePiece model, and decoding them.

A text is cut before every run of spaces.  The distinct words of a batch are
encoded together: words of equal length advance by one character at a time,
the substrings that end there are looked up by hash among the sorted hashes of
the pieces, and the best way to reach each character is kept.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from streamtables.llm.store import documents
from streamtables.llm.words import mix, span_hashes

SPACE = "▁"
# Stands for a SPACE character of the text itself, which must not be read as a space.
MARK = 0x110000
MODEL = "piece_bpe_32k.model"
# Characters of text that are encoded at once, about.
SLICE_CHARS = 2_000_000
FILTER_SHIFT = np.uint64(44)
_BASE = 0x9E3779B97F4A7C15


@dataclass
class Pieces:
    """A model's pieces: sorted hashes with ids and log-probabilities, byte pieces, and what each id decodes to."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    likely: np.ndarray  # by the first bits of a hash: whether any key starts with them
    first: np.ndarray  # by the same bits: index of the first such key
    crowd: int  # most keys that start with the same bits
    longest: int
    byte_ids: np.ndarray
    texts: pa.Array
    joined: np.ndarray  # by code point: whether a piece of several characters holds it


def _hash(codes: np.ndarray) -> np.ndarray:
    """Hash of each row of code points."""
    h = np.zeros(len(codes), dtype=np.uint64)
    for column in codes.T:
        h = h * np.uint64(_BASE) + column.astype(np.uint64) + np.uint64(1)
    return mix(h)


@functools.lru_cache(maxsize=4)
def load_pieces(model: bytes) -> Pieces:
    """Read a serialised model.

    A unigram model brings its own log-probabilities.  A BPE model only ranks
    its pieces by merge order, that is by frequency, so piece r gets the
    probability that Zipf's law gives rank r.
    """
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_proto=model)
    n = sp.vocab_size()
    plain = [i for i in range(n) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
    byte_ids = np.array([i for i in range(n) if sp.is_byte(i)])
    if len(byte_ids) != 256:
        raise ValueError("the model needs byte pieces, or texts could not be restored")
    given = np.array([sp.get_score(i) for i in plain])
    steps = np.diff(given)
    ranked = len(steps) > 0 and bool((steps == -1).mean() > 0.9)
    scores = -np.log(np.arange(len(plain)) + 10.0) - np.log(np.log(len(plain) + 10.0)) if ranked else given
    names = [sp.id_to_piece(i) for i in plain]
    keys = np.zeros(len(names), dtype=np.uint64)
    sizes = np.array([len(name) for name in names])
    for size in np.unique(sizes).tolist():
        some = np.flatnonzero(sizes == size)
        keys[some] = _hash(np.array([[ord(c) for c in names[i]] for i in some.tolist()]))
    order = np.argsort(keys)
    if (np.diff(keys[order]) == 0).any():
        raise ValueError("two pieces share a hash")
    texts = [b""] * n
    for i, name in zip(plain, names, strict=True):
        texts[i] = name.replace(SPACE, " ").encode()
    for value, i in enumerate(byte_ids.tolist()):
        texts[i] = bytes([value])
    joined = np.zeros(MARK + 1, dtype=bool)
    joined[[ord(c) for name in names if len(name) > 1 for c in name]] = True
    crowds = np.bincount((keys >> FILTER_SHIFT).astype(np.int64), minlength=1 << 20)
    first = (np.cumsum(crowds) - crowds).astype(np.int32)
    return Pieces(keys[order], np.array(plain)[order], scores[order], crowds > 0, first, int(crowds.max()), max(map(len, names)), byte_ids, pa.array(texts, pa.binary()), joined)


def best_pieces(words: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Most probable pieces of words of equal length (rows of code points).

    Returns, per character, the length of the piece that ends there on the best
    way, or 0, and that piece's index (-1: the character's bytes).
    """
    n, length = words.shape
    best = np.full((length + 1, n), -np.inf)
    best[0] = 0
    back = np.zeros((length + 1, n), dtype=np.int64)
    piece = np.full((length + 1, n), -1)
    lowest = pieces.scores.min() * 4  # a character that is no piece costs more than any split into pieces
    prefix = np.zeros((length + 1, n), dtype=np.uint64)
    power = [np.uint64(pow(_BASE, k, 2**64)) for k in range(pieces.longest + 1)]
    for end in range(1, length + 1):
        prefix[end] = prefix[end - 1] * power[1] + words[:, end - 1].astype(np.uint64) + np.uint64(1)
        best[end], back[end] = best[end - 1] + lowest, 1
        for size in range(1, min(end, pieces.longest) + 1):
            key = mix(prefix[end] - prefix[end - size] * power[size])
            likely = np.flatnonzero(pieces.likely[key >> FILTER_SHIFT])
            key = key[likely]
            at = pieces.first[key >> FILTER_SHIFT]
            for _ in range(1, pieces.crowd):
                at = np.minimum(at + (pieces.keys[at] < key), len(pieces.keys) - 1)
            total = best[end - size, likely] + pieces.scores[at]
            better = (pieces.keys[at] == key) & (total > best[end, likely])
            likely = likely[better]
            best[end, likely], back[end, likely], piece[end, likely] = total[better], size, at[better]
    sizes, chosen = np.zeros((n, length), dtype=np.int64), np.full((n, length), -1)
    at, rows = np.full(n, length), np.arange(n)
    while len(rows):
        here = at[rows]
        sizes[rows, here - 1], chosen[rows, here - 1] = back[here, rows], piece[here, rows]
        at[rows] -= back[here, rows]
        rows = rows[at[rows] > 0]
    return sizes, chosen


def _encode_words(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of words in a buffer of code points, end to end, and the number of tokens of each."""
    parts, owners, places = [], [], []
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for group in np.split(order, cuts):
        size = int(lengths[group[0]]) if len(group) else 0
        step = max(1, 500_000 // max(size, 1))
        for i in range(0, len(group), step):
            some = group[i : i + step]
            words = codes[starts[some][:, None] + np.arange(size)]
            sizes, chosen = best_pieces(words, pieces)
            row, end = np.nonzero(sizes)
            index = chosen[row, end]
            whole = index >= 0
            parts.append(pieces.ids[index[whole]])
            owners.append(some[row[whole]])
            places.append(end[whole] * 4)
            for r, e in zip(row[~whole].tolist(), end[~whole].tolist(), strict=True):
                spelled = (SPACE if words[r, e] == MARK else chr(words[r, e])).encode()
                parts.append(pieces.byte_ids[list(spelled)])
                owners.append(np.full(len(spelled), some[r]))
                places.append(e * 4 + np.arange(len(spelled)))
    if not parts:
        return np.zeros(0, dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
    tokens, owner, place = map(np.concatenate, (parts, owners, places))
    order = np.lexsort((place, owner))
    return tokens[order], np.bincount(owner, minlength=len(starts))


def encode_texts(texts: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, end to end, and the number of tokens of each."""
    codes = np.frombuffer("".join([" " + t if t else "" for t in texts]).encode("utf-32-le"), dtype=np.uint32).copy()
    edges = np.concatenate([[0], np.cumsum([len(t) + (t != "") for t in texts])])
    if not len(codes):
        return np.zeros(0, dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
    codes[codes == ord(SPACE)] = MARK
    codes[codes == 32] = ord(SPACE)
    # No piece reaches across a word's first space, nor joins a character that only stands alone.
    space, alone = codes == ord(SPACE), ~pieces.joined[np.minimum(codes, MARK)]
    start = np.zeros(len(codes) + 1, dtype=bool)
    start[1:-1] = (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]
    start[edges] = True
    starts = np.flatnonzero(start[:-1])
    ends = np.append(starts[1:], len(codes))
    _, first, word = np.unique(span_hashes(codes.astype(np.uint64) + np.uint64(1), starts, ends), return_index=True, return_inverse=True)
    tokens, counts = _encode_words(codes, starts[first], (ends - starts)[first], pieces)
    n = counts[word]
    total = np.concatenate([[0], np.cumsum(n)])
    at = np.repeat((np.cumsum(counts) - counts)[word] - total[:-1], n) + np.arange(total[-1])
    return tokens[at], np.diff(total[np.searchsorted(starts, edges)])


def decode_tokens(tokens: pa.ListArray, pieces: Pieces) -> pa.Array:
    """The texts that were encoded as lists of tokens; null lists give empty texts."""
    spelled = pieces.texts.take(tokens.flatten())
    ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(tokens), 0).cast(pa.int64()))
    lists = pa.LargeListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int64()), ends]), spelled)
    joined = pc.binary_join(lists, b"")
    try:
        texts = joined.cast(pa.string())
    except pa.ArrowInvalid:  # tokens that no text encodes to can spell bytes that are not UTF-8
        texts = pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())
    return pc.utf8_slice_codeunits(texts, 1)


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    held, size = [], 0
    for text in (text for i in range(0, len(texts), 256) for text in texts.slice(i, 256).to_pylist()):
        held.append(text or "")
        size += len(held[-1])
        if size >= SLICE_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _read_model(df: DataFrame, path: str | None) -> bytes:
    """The model file, read once by the driver; a model is a few megabytes."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``tokens``, the piece ids of ``text``, and ``n_tokens``.

    ``model`` is the path of a SentencePiece model on the driver; by default the
    32,000-piece model in the folder that TOKENIZER_DIR names.  Null and empty
    texts have no tokens.  Columns of these names are replaced.
    """
    docs = docs.drop("tokens", "n_tokens")
    known = docs.sparkSession.sparkContext.broadcast(_read_model(docs, model))

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(known.value)
        for batch in batches:
            done = 0
            for texts in _slices(batch["text"]):
                tokens, counts = encode_texts(texts, pieces)
                ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(tokens, pa.int32()))
                some = batch.slice(done, len(texts))
                yield pa.RecordBatch.from_arrays([*some.columns, ids, pa.array(counts, pa.int32())], [*batch.schema.names, "tokens", "n_tokens"])
                done += len(texts)

    added = [StructField("tokens", ArrayType(IntegerType())), StructField("n_tokens", IntegerType())]
    return docs.mapInArrow(over, StructType([*docs.schema.fields, *added]))


def decode(docs: DataFrame, model: str | None = None, into: str = "decoded") -> DataFrame:
    """Add the text that ``tokens`` stand for; null tokens give an empty text.  A column named ``into`` is replaced."""
    docs = docs.drop(into)
    known = docs.sparkSession.sparkContext.broadcast(_read_model(docs, model))

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(known.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                some = batch.slice(start, 200)
                yield pa.RecordBatch.from_arrays([*some.columns, decode_tokens(some["tokens"], pieces)], [*batch.schema.names, into])

    return docs.mapInArrow(over, StructType([*docs.schema.fields, StructField(into, StringType())]))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, decoded again: doc_id, tokens, n_tokens, restored (whether the text came back)."""
    both = decode(encode(documents(spark, tables_dir).select("doc_id", "text")))
    return both.selectExpr("doc_id", "tokens", "n_tokens", "coalesce(text, '') = decoded as restored")
