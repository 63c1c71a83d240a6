"""Token ids as Arrow stream files of equal-length sequences.

A data set is a folder of shards and an index.  Every shard is an Arrow stream whose record
batches hold two columns of fixed-size lists: ``input_ids`` and ``token_mask``, which is false
on the padding after a shard's last document.  All batches but the last have the same number
of sequences, so the place of a sequence or a token follows from its number, and a
memory-mapped shard gives views of its ids without copying.  Documents follow each other in
ascending id order, across sequences, each closed by an end id.

``index`` (Parquet) has one row per document: ``doc_id``, the shard's number and file, the
document's first token in the shard, and its number of tokens.  Only files named there belong
to the data set; a task that runs twice leaves a file that nothing refers to.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.files import open_store, ship_file, shipped_path
from sparkmart.llm.tables import read_table, schema_with
from sparkmart.llm.word_encoder import word_encoder
from sparkmart.session import new_work_path

SEQUENCE_LENGTH = 2048
#: Sequences in a record batch: 256 of 2,048 ids are 1 MB of 16-bit ids.
BATCH_SEQUENCES = 256
#: Texts are encoded in blocks of about so many bytes.
BLOCK_BYTES = 16_000_000

INDEX_SCHEMA = "doc_id long, shard int, file string, shard_start long, n_tokens long"


class ShardWriter:
    """Cuts a stream of ids into equal sequences and writes them as record batches."""

    def __init__(self, uri: str, dtype: np.dtype, length: int = SEQUENCE_LENGTH, rows: int = BATCH_SEQUENCES) -> None:
        fs, path = open_store(uri)
        self._length, self._size = length, length * rows
        self._dtype, self._pending, self._held = dtype, [], 0
        self._schema = pa.schema(
            [("input_ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("token_mask", pa.list_(pa.bool_(), length))]
        )
        self._file = fs.open_output_stream(path)
        self._stream = pa.ipc.new_stream(self._file, self._schema)
        self.written = 0

    def add(self, ids: np.ndarray) -> None:
        self._pending.append(ids)
        self._held += len(ids)
        self.written += len(ids)
        if self._held >= self._size:
            ids = np.concatenate(self._pending)
            full = len(ids) - len(ids) % self._size
            for at in range(0, full, self._size):
                self._write(ids[at : at + self._size], self._size)
            self._pending, self._held = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self._length) for x in (ids, mask)]
        self._stream.write_batch(pa.RecordBatch.from_arrays(columns, schema=self._schema))

    def close(self) -> None:
        if self._held:
            ids = np.concatenate(self._pending)
            padding = np.zeros(-len(ids) % self._length, dtype=self._dtype)
            self._write(np.concatenate([ids, padding]), len(ids))
        self._stream.close()
        self._file.close()


class Shard:
    """Random access to one shard; local files are memory-mapped, so views copy nothing."""

    def __init__(self, uri: str) -> None:
        fs, path = open_store(uri)
        local = fs.type_name == "local"
        self._source = pa.memory_map(path) if local else fs.open_input_file(path)
        batches = list(pa.ipc.open_stream(self._source))
        self._ids = [b.column("input_ids").flatten().to_numpy() for b in batches]
        self._masks = [b.column("token_mask") for b in batches]
        self._size = len(self._ids[0]) if batches else 1
        self._length = batches[0].schema.field("input_ids").type.list_size if batches else 0

    def __len__(self) -> int:
        return sum(map(len, self._masks))

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of the sequence with this number."""
        batch, row = divmod(number, self._size // self._length)
        at = row * self._length
        mask = self._masks[batch][row].values.to_numpy(zero_copy_only=False)
        return self._ids[batch][at : at + self._length], mask

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from token ``start`` on; a view unless they cross record batches."""
        batch, at = divmod(start, self._size)
        parts = []
        while count > 0:
            parts.append(self._ids[batch][at : at + count])
            count -= len(parts[-1])
            batch, at = batch + 1, 0
        return parts[0] if len(parts) == 1 else np.concatenate([*parts, self._ids[0][:0]])


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``BLOCK_BYTES`` of text each."""
    sizes = np.cumsum(batch.column(1).cast(pa.large_binary()).fill_null(b"").to_pandas().str.len().to_numpy(dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        base = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, base + BLOCK_BYTES)))
        yield batch.slice(start, end - start)
        start = end


def write_sequences(docs: DataFrame, vocabulary: str, folder: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, write the shards below ``folder`` and return the index.

    Rows are dealt by ranges of ``doc_id``, so shard numbers follow the ids; each range becomes
    one shard and is written as it streams by.  A null text counts as empty and yields the end
    id alone.  A null id sorts first, rows with one id stay together in any order, other
    columns are ignored.  An empty table yields an empty index.  ``folder`` must be new and
    reachable by every executor.
    """
    spark = docs.sparkSession
    file = ship_file(spark, vocabulary)
    store, base = open_store(folder)
    store.create_dir(base, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shipped_path(file))
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex[:8]}.arrow"
        writer = None
        end = np.array([end_id], dtype=encoder.dtype)
        for batch in batches:
            for block in _blocks(batch):
                writer = writer or ShardWriter(f"{folder}/{name}", encoder.dtype)
                ids, counts = encoder.encode(block.column(1))
                start = writer.written
                writer.add(np.insert(ids, np.cumsum(counts), end))
                counts = counts + 1
                rows = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column(0),
                        pa.array(np.full(rows, shard, dtype=np.int32)),
                        pa.array([name] * rows, pa.string()),
                        pa.array(start + np.cumsum(counts) - counts, pa.int64()),
                        pa.array(counts, pa.int64()),
                    ],
                    names=["doc_id", "shard", "file", "shard_start", "n_tokens"],
                )
        if writer:
            writer.close()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_documents(index: DataFrame, folder: str) -> DataFrame:
    """The index with each document's ids, read from the shards, as 32-bit integers in ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, shard = None, None
        for batch in batches:
            ids = []
            for file, start, count in zip(*(batch.column(c).to_pylist() for c in ("file", "shard_start", "n_tokens"))):
                if file != name:
                    name, shard = file, Shard(f"{folder}/{file}")
                ids.append(shard.tokens(start, count).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], names=[*batch.schema.names, "ids"])

    return index.mapInArrow(read, schema_with(index, "ids binary"))


def sequence_positions(docs: DataFrame, vocabulary: str, folder: str, end_id: int) -> DataFrame:
    """Write all documents and, from the files, tell where each one stands and its checksum."""
    index = write_sequences(docs, vocabulary, folder, end_id)
    # One row per shard: the tokens of all shards before it.
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total")).orderBy("shard").collect()
    before = np.cumsum([0, *(r["total"] for r in totals)]).tolist()
    offsets = docs.sparkSession.createDataFrame([(r["shard"], b) for r, b in zip(totals, before)], "shard int, before long")
    return (
        read_documents(index, folder)
        .select("doc_id", "shard", "shard_start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
        .join(F.broadcast(offsets), "shard")
        .select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")
    )


def run_sequence_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids with the vocabulary in ``TOKENIZER_DIR`` and read them back."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, sf_dir, "documents")
    return sequence_positions(docs, vocabulary, new_work_path(spark, "token-sequences"), end_id=2)
