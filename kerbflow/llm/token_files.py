"""Read and write binary token files with Elias-Fano encoded document boundaries.

A dataset is a folder containing ``parts/*.ids`` and a Parquet ``manifest`` that lists the files in
order. Each file has the following little-endian layout:

* the concatenated token ids of its documents, as 16-bit integers, or 32-bit if they don't fit;
* the document offsets into that array, Elias-Fano encoded;
* the ``doc_id`` values as deltas from the first, also Elias-Fano encoded;
* a footer: the byte sizes of these three sections, the first ``doc_id``, the number of documents
  with a null ``doc_id``, the bytes per token id and the magic bytes ``KFTOKEN1``.

Each task attempt writes to unique file names and the manifest is committed last, so files left by
a lost executor are never read. Tasks access the folder through ``pyarrow.fs``.

Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by a hash of the text.
Duplicate rows are preserved. A null or empty text is encoded as just the end id, and a document is
never split across files. Empty input produces a dataset with no part files.
"""

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow import filesystem
from kerbflow.llm import elias_fano
from kerbflow.llm.corpus import doc_id, text_or_empty
from kerbflow.llm.elias_fano import EliasFano
from kerbflow.llm.execution import Batches, map_batches, checkpoint
from kerbflow.llm.tokens import Vocabulary, pack_token_ids
from kerbflow.llm.words import slice_by_size, lengths_to_offsets, split_batches

_MAGIC = b"KFTOKEN1"
_FOOTER = struct.Struct("<QQQqIB8s")
_MANIFEST_SCHEMA = "file string, documents long, tokens long, start long"
_TEXT_BYTES_PER_BATCH = 4 << 20
_IDS_PER_BATCH = 1 << 20
_DOCUMENTS_PER_BATCH = 1 << 14
_DOCUMENTS_PER_FILE = 1 << 19

_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, tokens_per_file: int = 1 << 27
) -> None:
    """Tokenize all documents into a new dataset. Raise if ``folder`` already contains one."""
    spark = docs.sparkSession
    if filesystem.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds token files already")
    filesystem.make_folder(spark, f"{folder}/parts")
    write_partition = partial(
        _write_partition,
        vocabulary=vocabulary,
        parts=filesystem.qualify_uri(spark, f"{folder}/parts"),
        id_type=np.dtype("<u2" if vocabulary.largest_id() < 1 << 16 else "<u4"),
        tokens_per_file=tokens_per_file,
    )
    texts = docs.select(doc_id(), text_or_empty())
    # Break remaining ties by input partition id so heavily duplicated rows spread across tasks.
    sort_keys = "doc_id", F.xxhash64("text"), "split"
    partitioned = texts.withColumn("split", F.spark_partition_id()).repartitionByRange(
        *sort_keys
    )
    sorted_texts = partitioned.sortWithinPartitions(*sort_keys)
    output_schema = "task long, number long, file string, documents long, tokens long"
    files = checkpoint(map_batches(sorted_texts, write_partition, output_schema))
    start = F.sum("tokens").over(Window.orderBy("task", "number")) - F.col("tokens")
    files.withColumn("start", start).drop("task", "number").write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    files = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    read_files = partial(
        _read_files, parts=filesystem.qualify_uri(spark, f"{folder}/parts")
    )
    return map_batches(
        files, read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for the documents in an open token file, indexed by position."""

    def __init__(self, source: pa.NativeFile):
        footer = source.read_at(_FOOTER.size, max(source.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("not a whole token file")
        *section_sizes, self._first_id, self._without_id, width, _ = _FOOTER.unpack(
            footer
        )
        id_bytes, boundary_bytes, doc_id_bytes = section_sizes
        self._source = source
        self._id_type = np.dtype(f"<u{width}")
        self._boundaries = EliasFano(source.read_at(boundary_bytes, id_bytes))
        self._doc_ids = EliasFano(
            source.read_at(doc_id_bytes, id_bytes + boundary_bytes)
        )

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def __getitem__(self, place: int) -> np.ndarray:
        return self.ids_between(*self.offsets(np.array([place, place + 1])))

    def offsets(self, indices: np.ndarray) -> np.ndarray:
        """Return the file-relative token offsets of the documents at ``indices``."""
        return self._boundaries.select(indices).astype(np.int64)

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        """Return the ``doc_id`` values of the documents at ``indices``."""
        has_id = indices >= self._without_id
        deltas = np.zeros(len(indices), np.uint64)
        deltas[has_id] = self._doc_ids.select(indices[has_id] - self._without_id)
        return pa.array(deltas.view(np.int64) + self._first_id, mask=~has_id)

    def ids_between(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at offsets ``[start, end)``."""
        width = self._id_type.itemsize
        buffer = self._source.read_at(int(end - start) * width, int(start) * width)
        return np.frombuffer(buffer, self._id_type)


def _write_partition(
    batches: Batches,
    vocabulary: Vocabulary,
    parts: str,
    id_type: np.dtype,
    tokens_per_file: int,
) -> Batches:
    fs, path = FileSystem.from_uri(parts)
    partition_id = TaskContext.get().partitionId()
    encoded = (
        (batch["doc_id"], *vocabulary.encode(batch["text"]))
        for batch in split_batches(batches, min(_TEXT_BYTES_PER_BATCH, tokens_per_file))
    )
    # ``_write_file`` consumes ``encoded`` until the file is full; the loop resumes from there.
    for file_index, first_batch in enumerate(encoded):
        file_name = f"{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.ids"
        with fs.open_output_stream(f"{path}/{file_name}") as sink:
            num_docs, num_tokens = _write_file(
                sink, chain([first_batch], encoded), id_type, tokens_per_file
            )
        row = dict(
            task=partition_id,
            number=file_index,
            file=file_name,
            documents=num_docs,
            tokens=num_tokens,
        )
        yield pa.RecordBatch.from_pylist([row])


def _write_file(
    sink: pa.NativeFile, encoded: Iterator[_EncodedBatch], id_type: np.dtype, limit: int
) -> tuple[int, int]:
    """Write batches until the file reaches ``limit`` tokens or ``_DOCUMENTS_PER_FILE`` documents.

    Return the document and token counts.
    """
    non_null_doc_ids = []
    lengths = []
    num_docs = 0
    num_tokens = 0
    for doc_ids, token_ids, token_counts in encoded:
        sink.write(token_ids.astype(id_type))
        non_null_doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        lengths.append(token_counts)
        num_docs = num_docs + len(token_counts)
        num_tokens = num_tokens + len(token_ids)
        if num_tokens >= limit or num_docs >= _DOCUMENTS_PER_FILE:
            break
    non_null_doc_ids = np.concatenate(non_null_doc_ids)
    first_id = int(non_null_doc_ids[0]) if len(non_null_doc_ids) else 0
    boundaries = elias_fano.encode(lengths_to_offsets(np.concatenate(lengths)))
    deltas = elias_fano.encode((non_null_doc_ids - first_id).view(np.uint64))
    section_sizes = num_tokens * id_type.itemsize, len(boundaries), len(deltas)
    footer = _FOOTER.pack(
        *section_sizes,
        first_id,
        num_docs - len(non_null_doc_ids),
        id_type.itemsize,
        _MAGIC,
    )
    sink.write(boundaries + deltas + footer)
    return num_docs, num_tokens


def _read_files(batches: Batches, parts: str) -> Batches:
    fs, path = FileSystem.from_uri(parts)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{entry['file']}") as source:
            yield from _read_file(TokenFile(source), entry["start"])


def _read_file(file: TokenFile, start: int) -> Batches:
    for batch_start in range(0, len(file), _DOCUMENTS_PER_BATCH):
        indices = np.arange(
            batch_start, min(batch_start + _DOCUMENTS_PER_BATCH, len(file)) + 1
        )
        offsets = file.offsets(indices)
        lengths = np.diff(offsets)
        for span in slice_by_size(lengths, _IDS_PER_BATCH):
            token_ids = file.ids_between(offsets[span.start], offsets[span.stop])
            yield pa.record_batch(
                {
                    "doc_id": file.doc_ids(indices[span]),
                    "start": start + offsets[span],
                    "n_tokens": lengths[span],
                    "ids": pack_token_ids(token_ids, lengths[span]),
                }
            )
