"""Token ids of a corpus in Arrow stream files of equal-length sequences.

The ids of all documents, in ascending order of their ids and each closed by an
end id, are packed into sequences of one length.  A file is an Arrow stream
whose record batches all hold the same number of sequences, as fixed-size lists
without nulls.  So all batches take the same number of bytes, and a reader finds
any sequence by arithmetic and uses it in place, without copying or scanning.

Columns: ``ids`` (16-bit if the vocabulary allows it, else 32-bit) and ``mask``
(true for ids, false for the padding that fills a file's last sequence).  A table
beside the files, the index, says where each document lies.  Only files that the
index names belong to the corpus: a task that is run again writes new files, and
Spark stores the index rows of one attempt only.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.llm.store import documents, saved
from streamtables.llm.words import mix, span_hashes
from streamtables.session import work_path

TOKENIZER = "byte_bpe_50k.json"
SLICE_BYTES = 1 << 22

_BYTES = np.arange(256)
_BLANK = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_VISIBLE = (_BYTES > 32) & (_BYTES < 127)
_BREAK = _BLANK & (_BYTES != 32)
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in _BYTES])
_SIGN = _VISIBLE & ~np.array([chr(b).isalnum() for b in _BYTES])
_LETTER_NEXT = _VISIBLE | (_BYTES == 0xC3)  # 0xC3 begins the letters from À to ÿ
_VALUES = mix(_BYTES.astype(np.uint64) + np.uint64(1))


# ---------------------------------------------------------------- encoding


def _spans(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Starts of spans that a byte-level BPE tokenizer encodes on their own.

    The words it forms are runs of letters, digits or other signs, with at most
    one space before them, or blanks.  So it never joins what lies on both sides
    of these places: before a blank or a sign that follows a letter or another
    visible character, before a space that precedes one, and after a lone line break.
    """
    before, at = data[:-1], data[1:]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = (_BLANK[at] & _VISIBLE[before]) | (_SIGN[at] & _LETTER[before])
    cut[2:-1] |= _BREAK[before[1:]] & _VISIBLE[at[1:]] & _VISIBLE[before[:-1]]
    cut[: len(data) - 1] |= (before == 32) & _LETTER_NEXT[at]
    cut[edges] = True
    return np.flatnonzero(cut[:-1])


class Encoder:
    """A tokenizer that remembers the ids of the spans it has seen.

    Texts consist of few distinct spans, so most are found by their 64-bit hash
    in a table of fixed size, where a new span replaces an older one.
    """

    SLOTS, MOST_IDS = 1 << 21, 1 << 24

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(self.SLOTS, dtype=np.uint64)
        self._at, self._sizes = np.zeros(self.SLOTS, dtype=np.int64), np.zeros(self.SLOTS, dtype=np.int32)
        self._pool, self._used = np.zeros(1 << 20, dtype=np.uint32), 0

    def _encode(self, spans: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Put the ids of new spans into the pool; returns their places and sizes."""
        parts = [e.ids for e in self.tokenizer.encode_batch(spans, add_special_tokens=False)]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        total = int(sizes.sum())
        if self._used + total > len(self._pool):
            self._pool = np.concatenate([self._pool, np.zeros(total + len(self._pool), dtype=np.uint32)])
        self._pool[self._used : self._used + total] = np.fromiter(chain.from_iterable(parts), np.uint32, total)
        places = self._used + np.cumsum(sizes) - sizes
        self._used += total
        return places, sizes

    def encode_slice(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that lie end to end in ``data``, and the number of ids of each."""
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(edges) - 1, dtype=np.int64)
        if self._used > self.MOST_IDS:
            self._forget()
        starts = _spans(data, edges)
        ends = np.append(starts[1:], len(data))
        keys, one, which = np.unique(span_hashes(_VALUES[data], starts, ends), return_index=True, return_inverse=True)
        slots = (keys % np.uint64(self.SLOTS)).astype(np.int64)
        at, sizes = self._at[slots], self._sizes[slots].astype(np.int64)
        new = np.flatnonzero(self._keys[slots] != keys)
        raw = data.tobytes()
        at[new], sizes[new] = self._encode([raw[a:b].decode() for a, b in zip(starts[one[new]].tolist(), ends[one[new]].tolist(), strict=True)])
        self._keys[slots[new]], self._at[slots[new]], self._sizes[slots[new]] = keys[new], at[new], sizes[new]
        counts = sizes[which]
        upto = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(at[which] - upto[:-1], counts) + np.arange(upto[-1])
        return self._pool[places], np.diff(upto[np.searchsorted(starts, edges)])

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of the texts and the number of ids of each, slice by slice; a null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        buffer = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
            yield self.encode_slice(buffer[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            first = last


@functools.lru_cache(maxsize=1)
def load_encoder(model: str) -> Encoder:
    """The encoder of a serialised tokenizer; it serves all tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return Encoder(tokenizer)


# ---------------------------------------------------------------- files


def _location(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or of a plain path."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class SequenceWriter:
    """Packs ids into sequences of ``length`` and writes them, ``batch`` sequences at a time, to a new file."""

    def __init__(self, folder: str, length: int, batch: int, id_type: pa.DataType):
        system, root = _location(folder)
        system.create_dir(root, recursive=True)
        self.name = f"{uuid.uuid4().hex}.arrows"
        self.schema = pa.schema([pa.field("ids", pa.list_(id_type, length)), pa.field("mask", pa.list_(pa.bool_(), length))])
        self.length, self.batch, self.written = length, batch, 0
        self._held, self._n_held = [], 0
        self._sink = system.open_output_stream(f"{root}/{self.name}")
        self._stream = pa.ipc.new_stream(self._sink, self.schema)

    def append(self, ids: np.ndarray) -> None:
        self.written += len(ids)
        self._held.append(ids)
        self._n_held += len(ids)
        whole = self.batch * self.length
        if self._n_held >= whole:
            ids = np.concatenate(self._held)
            for at in range(0, len(ids) - whole + 1, whole):
                self._write(ids[at : at + whole], whole)
            self._held = [ids[len(ids) - len(ids) % whole :]]
            self._n_held = len(self._held[0])

    def _write(self, ids: np.ndarray, n_real: int) -> None:
        values = pa.array(ids.astype(self.schema.field("ids").type.value_type.to_pandas_dtype()))
        mask = pa.array(np.arange(len(ids)) < n_real)
        self._stream.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(x, self.length) for x in (values, mask)], schema=self.schema))

    def close(self) -> None:
        if self._n_held:
            ids = np.concatenate(self._held)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self._stream.close()
        self._sink.close()


class SequenceFile:
    """Random access to the sequences of one file."""

    def __init__(self, path: str):
        system, place = _location(path)
        self._file = pa.memory_map(place) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(place)
        self.schema = pa.ipc.read_schema(pa.ipc.read_message(self._file))
        self.length = self.schema.field("ids").type.list_size
        self._header = self._file.tell()
        self._at, self._batch = 0, pa.ipc.read_record_batch(pa.ipc.read_message(self._file), self.schema)
        self._size = self._file.tell() - self._header
        self._rows = self._batch.num_rows

    def batch(self, i: int) -> pa.RecordBatch:
        """The i-th record batch, in place if the file is local."""
        if i != self._at:
            self._file.seek(self._header + i * self._size)
            self._at, self._batch = i, pa.ipc.read_record_batch(pa.ipc.read_message(self._file), self.schema)
        return self._batch

    def sequence(self, i: int) -> tuple[pa.Array, pa.Array]:
        """Ids and mask of the i-th sequence."""
        batch = self.batch(i // self._rows)
        return batch["ids"][i % self._rows].values, batch["mask"][i % self._rows].values

    def ids(self, first: int, n: int) -> Iterator[np.ndarray]:
        """The ``n`` ids from position ``first`` of the file on, batch by batch."""
        whole = self._rows * self.length
        while n:
            held = self.batch(first // whole)["ids"].flatten().to_numpy()
            part = held[first % whole : first % whole + n]
            yield part
            first, n = first + len(part), n - len(part)


# ---------------------------------------------------------------- Spark jobs


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 0, length: int = 2048, batch: int = 64, file_ids: int = 1 << 28
) -> DataFrame:
    """Encode ``text`` of all documents into sequence files under ``folder`` and return their index.

    Index: doc_id, file, file_no (of those of one task), first (position in the
    file) and n_tokens (with the end id).  Documents are in ascending order of
    ``doc_id``, nulls first, and rows of one id in order of their texts; repeated
    rows are all written.  A null or empty text consists of the end id alone.
    Other columns are ignored.  ``tokenizer`` is the path of a byte-level BPE
    tokenizer on the driver, by default the one in the folder that TOKENIZER_DIR
    names.  A file is closed after the document that brings it to ``file_ids`` ids.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(model.value)
        id_type = pa.uint16() if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else pa.uint32()
        writer, file_no = None, 0
        for rows in batches:
            done = 0
            for ids, counts in encoder.encode_texts(rows["text"]):
                upto, places = np.cumsum(counts), []
                ids = np.insert(ids, upto, end_id)
                ends = upto + np.arange(1, len(upto) + 1)
                at = 0
                while at < len(ends):
                    if writer is None:
                        writer = SequenceWriter(folder, length, batch, id_type)
                    begin = int(ends[at - 1]) if at else 0
                    room = max(at + 1, int(np.searchsorted(ends, begin + file_ids - writer.written, "right")))
                    starts = np.concatenate([[begin], ends[at : room - 1]])
                    places.append((writer.name, file_no, starts - begin + writer.written, ends[at:room] - starts))
                    writer.append(ids[begin : int(ends[room - 1])])
                    at = room
                    if writer.written >= file_ids:
                        writer.close()
                        writer, file_no = None, file_no + 1
                for name, number, firsts, sizes in places:
                    yield pa.RecordBatch.from_arrays(
                        [rows["doc_id"].slice(done, len(sizes)), pa.array([name] * len(sizes)), pa.array(np.full(len(sizes), number, np.int32)), pa.array(firsts), pa.array(sizes)],
                        ["doc_id", "file", "file_no", "first", "n_tokens"],
                    )
                    done += len(sizes)
        if writer is not None:
            writer.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return saved(ordered.mapInArrow(over, "doc_id long, file string, file_no int, first long, n_tokens long"), "token-index")


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start`` to an index: the number of ids of all documents before this one."""
    files = index.groupBy("file").agg(F.min(F.struct("doc_id")).alias("lowest"), F.min("file_no").alias("number"), F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("lowest", "number").rowsBetween(Window.unboundedPreceding, -1))
    return index.join(files.select("file", F.coalesce(before, F.lit(0)).alias("before")), "file").withColumn("start", F.col("before") + F.col("first")).drop("before")


def read_checksums(index: DataFrame, folder: str) -> DataFrame:
    """Read every document's ids from the files and add ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    columns = index.columns

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for rows in batches:
            sums = []
            for wanted, first, n in zip(*[rows[c].to_pylist() for c in ("file", "first", "n_tokens")], strict=True):
                if wanted != name:
                    name, file = wanted, SequenceFile(f"{folder}/{wanted}")
                crc = 0
                for part in file.ids(first, n):
                    crc = zlib.crc32(part.astype("<u4").data, crc)
                sums.append(crc)
            yield pa.RecordBatch.from_arrays([*[rows[c] for c in columns], pa.array(sums, pa.int64())], [*columns, "ids_crc32"])

    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretch = F.floor(F.col("first") / F.lit(1 << 22))
    dealt = index.repartition(tasks, "file", stretch).sortWithinPartitions("file", "first")
    return dealt.mapInArrow(over, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in index.schema)}, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as sequence files and describe each document as read back: doc_id, start, n_tokens, ids_crc32."""
    folder = work_path(spark, "token-sequences")
    index = with_starts(write_tokens(documents(spark, tables_dir), folder))
    return read_checksums(index, folder).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "first")
