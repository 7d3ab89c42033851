"""Token ids in Arrow files of equal-length sequences, for training jobs that read them at random.

A file holds one run of documents in ascending order of id, each followed by an
end token, cut into sequences of equal length. ``ids`` and ``mask`` are
fixed-size lists, so a sequence is a slice of the mapped file and nothing is
copied. Only the last sequence of a file is padded, and its mask is false there.
``documents`` names the documents that begin in a sequence and where.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from transit_spark.llm.text import stored, whole_text

SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 256
FILE_TOKENS = 1 << 26
# Longer runs of visible characters take the tokenizer's own merges, whose time grows less with a run's length.
LONGEST_RUN = 400
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class ByteTokens:
    """Token ids of texts by the file of a byte-level BPE tokenizer that splits words by ``WORDS``.

    The names of special tokens are ordinary text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        letters = letter_bytes()
        ranks = {bytes(map(letters.get, token)): rank for token, rank in vocabulary.items() if letters.keys() >= {*token}}
        self.merges = tiktoken.Encoding("bytes", pat_str=WORDS, special_tokens={}, mergeable_ranks=ranks)
        self.width = np.uint16 if max(vocabulary.values()) < 1 << 16 else np.uint32

    def encode(self, text: str) -> np.ndarray:
        if max(map(len, text.split()), default=0) > LONGEST_RUN:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.width)
        return self.merges.encode_to_numpy(text, disallowed_special=()).astype(self.width)


def letter_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves, the rest are
    spelled from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


@cache
def byte_tokens(path: str) -> ByteTokens:
    """One tokenizer for all tasks that a Python worker runs."""
    return ByteTokens(path)
class SequenceWriter:
    """Writes documents one after another into a file of sequences."""

    def __init__(self, folder: str, id_type: pa.DataType, tokens: ByteTokens, length: int, batch: int):
        # A repeated task writes under another name, and the manifest names only the files of the one that counted.
        self.path = f"{folder}/{uuid.uuid4().hex}.arrow"
        self.length, self.batch, self.width = length, batch, tokens.width
        system, path = fs.FileSystem.from_uri(self.path)
        self.stream = system.open_output_stream(path, compression=None)
        self.id_type = id_type
        begin = pa.struct([("doc_id", id_type), ("offset", pa.int32())])
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(self.width), length)),
                                 ("mask", pa.list_(pa.bool_(), length)), ("documents", pa.list_(begin))])
        self.file = ipc.new_file(self.stream, self.schema)
        self.pending: list[np.ndarray] = []
        self.begins: list[tuple[object, int]] = []
        self.waiting = self.tokens = self.documents = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.begins.append((doc_id, self.waiting))
        self.pending.append(ids)
        self.waiting += len(ids)
        self.tokens += len(ids)
        self.documents += 1
        full = self.waiting // (self.batch * self.length)
        if full:
            self.write(full * self.batch)

    def write(self, sequences: int) -> None:
        """Write so many sequences of the waiting tokens, padding the last one if they run out."""
        ids = np.concatenate(self.pending)
        size = sequences * self.length
        mask = np.arange(size) < len(ids)
        rest = ids[size:]
        ids = np.concatenate([ids[:size], np.zeros(max(size - len(ids), 0), self.width)])
        done = [begin for begin in self.begins if begin[1] < size]
        places = np.array([place for _, place in done], np.int64)
        begins = pa.StructArray.from_arrays(
            [pa.array([name for name, _ in done], self.id_type), pa.array(places % self.length, pa.int32())],
            ["doc_id", "offset"])
        bounds = np.searchsorted(places, np.arange(sequences + 1) * self.length).astype(np.int32)
        table = pa.table([pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
                          pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
                          pa.ListArray.from_arrays(pa.array(bounds), begins)], schema=self.schema)
        # Equal batches make the place of any sequence known; only the last batch of a file may be smaller.
        self.file.write_table(table, max_chunksize=self.batch)
        self.pending, self.waiting = [rest], len(rest)
        self.begins = [(name, place - size) for name, place in self.begins[len(done):]]

    def close(self) -> tuple[str, int, int]:
        """Path, tokens and documents of the finished file."""
        if self.waiting:
            self.write(-(-self.waiting // self.length))
        self.file.close()
        self.stream.close()
        return self.path, self.tokens, self.documents


class SequenceFile:
    """Random access to the sequences of a local file, which is mapped into memory."""

    def __init__(self, path: str):
        self.reader = ipc.open_file(pa.memory_map(path.removeprefix("file:")))
        self.length = self.reader.schema.field("ids").type.list_size
        self.batch = self.reader.get_batch(0).num_rows
        last = self.reader.num_record_batches - 1
        self.count = last * self.batch + self.reader.get_batch(last).num_rows

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence; the ids are a view of the file, the mask is unpacked from its bits."""
        if not 0 <= number < self.count:
            raise IndexError(number)
        batch = self.reader.get_batch(number // self.batch)
        low = number % self.batch * self.length
        ids, mask = (batch[name].values.slice(low, self.length) for name in ("ids", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2,
                      length: int = SEQUENCE_TOKENS, batch_sequences: int = BATCH_SEQUENCES, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Tokenise all documents into files under ``folder`` and return their manifest.

    The manifest has one row per file: ``path``, ``first_token`` (tokens in all
    files before it), ``n_tokens`` and ``n_documents``. Documents are in
    ascending order of id across the files, a null id first and rows that repeat
    an id in an order set by a hash of their text. A null text is empty and gives
    the end token alone; an empty table gives no files. ``folder`` and the
    tokenizer file must be reachable from every executor.
    """
    id_type = to_arrow_type(docs.schema[doc_id].dataType)
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    order = ["doc_id", F.xxhash64("text")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(tokenizer_path)
        part, files, writer = TaskContext.get().partitionId(), [], None
        end = np.array([end_id], tokens.width)
        for batch in batches:
            for name, whole in zip(batch.column(0).to_pylist(), batch.column(1)):
                writer = writer or SequenceWriter(folder, id_type, tokens, length, batch_sequences)
                writer.add(name, np.concatenate([tokens.encode(whole.as_py()), end]))
                if writer.tokens >= FILE_TOKENS:
                    files.append(writer.close())
                    writer = None
        if writer:
            files.append(writer.close())
        if files:
            path, n_tokens, n_documents = zip(*files)
            yield pa.RecordBatch.from_pydict({"part": [part] * len(files), "number": range(len(files)), "path": path,
                                              "n_tokens": n_tokens, "n_documents": n_documents})
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    files = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "part bigint, number bigint, path string, n_tokens bigint, n_documents bigint"), "token-files")
    # One row per file of some hundred megabytes, so a single task orders them easily.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token"),
                        "n_tokens", "n_documents")


def read_token_files(manifest: DataFrame, id_type: T.DataType = T.LongType()) -> DataFrame:
    """Documents of the files that a manifest names: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the tokens before the document in all files, and ``ids`` are
    little-endian 32-bit numbers with the end token.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch["path"].to_pylist(), batch["first_token"].to_pylist()):
                yield from read_documents(path, first)
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    # A fixed number of partitions, as the short manifest would otherwise be read by a single task.
    return (manifest.select("path", "first_token").repartition(max(manifest.count(), 1), "path")
            .mapInArrow(documents, schema))


def read_documents(path: str, first_token: int) -> Iterator[pa.RecordBatch]:
    """Documents of one file, read batch by batch."""
    system, place = fs.FileSystem.from_uri(path)
    with system.open_input_file(place) as stream:
        file = ipc.open_file(stream)
        id_type = file.schema.field("documents").type.value_type[0].type
        length = file.schema.field("ids").type.list_size
        open_id, start, parts = None, first_token, []

        def rows(found: list[tuple]) -> pa.RecordBatch:
            names, starts, ids = zip(*found)
            return pa.RecordBatch.from_arrays(
                [pa.array(names, id_type), pa.array(starts, pa.int64()),
                 pa.array([len(code) // 4 for code in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])
        for number in range(file.num_record_batches):
            batch, found = file.get_batch(number), []
            tokens = batch["mask"].values.true_count
            ids = batch["ids"].values.to_numpy()[:tokens].astype("<u4")
            begins = batch["documents"].flatten()
            row = np.repeat(np.arange(batch.num_rows), np.diff(batch["documents"].offsets.to_numpy()))
            places = row * length + begins.field("offset").to_numpy()
            low = 0
            for name, high in zip(begins.field("doc_id").to_pylist(), places.tolist()):
                parts.append(ids[low:high].tobytes())
                if whole := b"".join(parts):
                    found.append((open_id, start, whole))
                    start += len(whole) // 4
                open_id, parts, low = name, [], high
            parts.append(ids[low:].tobytes())
            if found:
                yield rows(found)
        if whole := b"".join(parts):
            yield rows([(open_id, start, whole)])
