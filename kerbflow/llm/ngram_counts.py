"""Exact corpus-wide counts for each document's n-grams, without exploding to one row per token.

Documents are stored in *chunks* with a bounded token count. Each chunk pre-aggregates its n-grams
and sends the distinct keys and local counts as requests to *shards* of the hash range. Each shard
sums the counts and responds to every chunk with the totals. A frequent n-gram therefore reaches its
shard only once per chunk, and no part of the model is broadcast. Shuffled arrays are compressed.

The numbers of chunks and shards both grow with the corpus, so the message count would grow
quadratically. When the shard count exceeds the *fan-out*, requests are routed through *relays*. A
relay merges several chunks' requests for a wider hash range, forwards them as a chunk would, and
passes the totals back. Relays do not affect the resulting counts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.execution import (
    Batches,
    map_batches,
    checkpoint,
    checkpoint_with_metrics,
)
from kerbflow.llm.words import (
    BOUNDARY_TOKEN,
    GOLDEN_GAMMA,
    hash_tokens,
    mix64,
    lengths_to_offsets,
    lag_within_text,
    split_batches,
)

_CHUNK_SCHEMA = (
    "documents array<struct<doc_id long, trains boolean, length long>>,"
    " vocabulary binary, words binary, tokens long, train_tokens long"
)
_REQUEST_SCHEMA = "n long, shard long, asker long, keys binary, counts binary"
_RESPONSE_SCHEMA = "n long, shard long, asker long, counts binary, new_ngrams long"


@dataclass(frozen=True)
class Chunk:
    """A batch of documents within a task. ``lengths`` holds token counts, including the end token.

    For each order starting at 1, ``ngrams`` holds the index of the n-gram ending at each token, and
    ``counts`` holds its frequency across all training documents.
    """

    doc_ids: pa.Array
    trains: np.ndarray
    lengths: np.ndarray
    ngrams: list[np.ndarray]
    counts: list[np.ndarray]

    def __getitem__(self, documents: slice) -> "Chunk":
        offsets = lengths_to_offsets(self.lengths)
        token_slice = slice(offsets[documents.start], offsets[documents.stop])
        per_document = (
            values[documents] for values in (self.doc_ids, self.trains, self.lengths)
        )
        per_token = (
            [array[token_slice] for array in values]
            for values in (self.ngrams, self.counts)
        )
        return Chunk(*per_document, *per_token)


class CountedCorpus:
    """The ``text`` of all rows, with n-gram counts up to ``order`` from rows flagged ``trains``."""

    def __init__(self, docs: DataFrame, order: int, chunk_tokens: int, fan_out: int):
        self.order = order
        chunks = map_batches(
            docs, partial(_make_chunks, limit=chunk_tokens), _CHUNK_SCHEMA
        )
        self._chunks, metrics = checkpoint_with_metrics(
            chunks.withColumn("chunk", F.monotonically_increasing_id()),
            tokens=F.sum("tokens"),
            train_tokens=F.sum("train_tokens"),
            train_documents=F.sum(F.size(F.array_remove("documents.trains", False))),
        )
        self.train_tokens = metrics["train_tokens"] or 0
        self.train_documents = metrics["train_documents"] or 0

        shard_counts = shards_per_hop(
            math.ceil((metrics["tokens"] or 1) / chunk_tokens), fan_out
        )
        generate_requests = partial(
            _generate_requests, order=order, shards=shard_counts[0]
        )
        requests = map_batches(self._chunks, generate_requests, _REQUEST_SCHEMA)
        self._answers, self.vocabulary_size = _exchange_counts(requests, shard_counts)

    def map_chunks(self, func: Callable[[Chunk], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to every chunk and return the resulting rows."""
        order = self.order

        def process_chunk(chunk_row: pa.Table, answers: pa.Table) -> pa.Table:
            doc_ids, train_mask, lengths = _unpack_documents(chunk_row)
            ngrams, counts = [], []
            for n, _, indices in _iter_ngrams(chunk_row, lengths, order):
                ngrams.append(indices)
                counts.append(_totals(answers.filter(pc.field("n") == n))[indices])
            return func(Chunk(doc_ids, train_mask, lengths, ngrams, counts))

        by_chunk = self._chunks.groupBy("chunk").cogroup(self._answers.groupBy("asker"))
        return by_chunk.applyInArrow(process_chunk, schema)


def shards_per_hop(shards: int, fan_out: int) -> list[int]:
    """Return the shard count at each hop, using the fewest hops needed to reach ``shards``.

    Each hop splits a hash range into at most ``fan_out`` subranges.
    """
    hops = next(hops for hops in count(1) if fan_out**hops >= shards)
    branching = next(branching for branching in count(1) if branching**hops >= shards)
    return [branching**hop for hop in range(1, hops + 1)]


def _exchange_counts(
    questions: DataFrame, shard_counts: list[int]
) -> tuple[DataFrame, int]:
    """Resolve requests partitioned into ``shard_counts[0]`` shards.

    Return the responses and the training vocabulary size.
    """
    if len(shard_counts) == 1:
        responses, metrics = checkpoint_with_metrics(
            questions.groupBy("n", "shard").applyInArrow(
                _resolve_requests, _RESPONSE_SCHEMA
            ),
            words=F.sum(F.when(F.col("n") == 1, F.col("new_ngrams"))),
        )
        return responses, metrics["words"] or 0

    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, _, totals = _sum_counts_by_key(requests)
        n, relay_id = (requests[name][0].as_py() for name in ("n", "relay"))
        return pa.Table.from_batches(
            [_shard_requests(n, relay_id, keys, totals, shard_counts[1])]
        )

    relay_id = F.pmod(F.xxhash64("asker"), F.lit(shard_counts[-1] // shard_counts[0]))
    by_relay = checkpoint(questions.withColumn("relay", relay_id)).groupBy(
        "n", "shard", "relay"
    )
    responses, vocab_size = _exchange_counts(
        by_relay.applyInArrow(forward_requests, _REQUEST_SCHEMA), shard_counts[1:]
    )
    relay_responses = responses.withColumn(
        "wider_shard", F.expr(f"shard div {shard_counts[1] // shard_counts[0]}")
    )
    cogrouped = by_relay.cogroup(relay_responses.groupBy("n", "wider_shard", "asker"))
    return (
        checkpoint(cogrouped.applyInArrow(_relay_responses, _RESPONSE_SCHEMA)),
        vocab_size,
    )


def _pack(values: np.ndarray) -> bytes:
    """Downcast unsigned integers to the narrowest width, then byte-shuffle and compress them."""
    width = np.min_scalar_type(values.max()).itemsize
    byte_planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1)


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    buffer = packed.as_buffer()
    byte_planes = np.frombuffer(zstandard.decompress(buffer[1:]), np.uint8).reshape(
        buffer[0], -1
    )
    return np.ascontiguousarray(byte_planes.T).view(f"<u{buffer[0]}").ravel()


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    dictionary, indices = np.unique(values, return_inverse=True)
    return dictionary, indices.astype(np.uint32)


def _make_chunks(batches: Batches, limit: int) -> Batches:
    documents, hashes = [], []
    for batch in split_batches(batches, min(limit, 1 << 20)):
        tokens, lengths = hash_tokens(batch["text"])
        metadata = batch.select(["doc_id", "trains"]).append_column(
            "length", pa.array(lengths)
        )
        documents.append(metadata.to_struct_array())
        hashes.append(tokens)
        if sum(map(len, hashes)) >= limit:
            yield _build_chunk_row(pa.concat_arrays(documents), np.concatenate(hashes))
            documents, hashes = [], []
    if documents:
        yield _build_chunk_row(pa.concat_arrays(documents), np.concatenate(hashes))


def _build_chunk_row(documents: pa.StructArray, tokens: np.ndarray) -> pa.RecordBatch:
    vocabulary, word_indices = _dictionary_encode(tokens)
    train_lengths = documents.field("length").filter(documents.field("trains"))
    return pa.record_batch(
        {
            "documents": pa.ListArray.from_arrays([0, len(documents)], documents),
            "vocabulary": [_pack(vocabulary)],
            "words": [_pack(word_indices)],
            "tokens": [len(tokens)],
            "train_tokens": [int(train_lengths.to_numpy().sum())],
        }
    )


def _unpack_documents(
    chunk_row: pa.Table | pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    doc_ids, train_mask, lengths = chunk_row["documents"][0].values.flatten()
    return doc_ids, train_mask.to_numpy(zero_copy_only=False), lengths.to_numpy()


def _iter_ngrams(
    chunk_row: pa.Table | pa.RecordBatch, lengths: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n, the chunk's sorted distinct n-gram hashes, and each token's index into them."""
    keys = _unpack(chunk_row["vocabulary"][0])
    indices = _unpack(chunk_row["words"][0])
    yield 1, keys, indices
    hashes = word_hashes = keys[indices]
    for n in range(2, order + 1):
        hashes = mix64(
            lag_within_text(hashes, lengths, BOUNDARY_TOKEN) * GOLDEN_GAMMA
            + word_hashes
        )
        yield n, *_dictionary_encode(hashes)


def _generate_requests(batches: Batches, order: int, shards: int) -> Batches:
    for chunk_row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        _, train_mask, lengths = _unpack_documents(chunk_row)
        for n, keys, indices in _iter_ngrams(chunk_row, lengths, order):
            counts = np.bincount(
                indices[np.repeat(train_mask, lengths)], minlength=len(keys)
            )
            yield _shard_requests(
                n, chunk_row["chunk"][0].as_py(), keys, counts, shards
            )


def _shard_requests(
    n: int, requester_id: int, keys: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Range-partition sorted ``keys`` and their ``counts`` into one row per non-empty shard."""
    shard_ids = (((keys >> 32).astype(np.uint64) * shards) >> 32).view(np.int64)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    spans = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
    return pa.record_batch(
        {
            "n": [n] * len(spans),
            "shard": shard_ids[starts],
            "asker": [requester_id] * len(spans),
            "keys": [
                _pack(np.diff(keys[span], prepend=np.uint64(0))) for span in spans
            ],
            "counts": [_pack(counts[span]) for span in spans],
        }
    )


def _sum_counts_by_key(
    questions: pa.Table,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the sorted distinct keys, each request's indices into them, and the total per key."""
    request_keys = [
        np.cumsum(_unpack(part), dtype=np.uint64) for part in questions["keys"]
    ]
    keys, indices = _dictionary_encode(np.concatenate(request_keys))
    counts = np.concatenate([_unpack(part) for part in questions["counts"]])
    request_indices = np.split(
        indices, np.cumsum([len(part) for part in request_keys])[:-1]
    )
    return keys, request_indices, np.bincount(indices, counts).astype(np.uint64)


def _resolve_requests(questions: pa.Table) -> pa.Table:
    _, request_indices, totals = _sum_counts_by_key(questions)
    return _build_responses(questions, request_indices, totals)


def _relay_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    _, request_indices, _ = _sum_counts_by_key(questions)
    return _build_responses(questions, request_indices, _totals(answers))


def _build_responses(
    questions: pa.Table, request_indices: list[np.ndarray], totals: np.ndarray
) -> pa.Table:
    """Return the totals for each request. The first row also counts distinct training n-grams."""
    return pa.table(
        {
            **{name: questions[name] for name in ("n", "shard", "asker")},
            "counts": [_pack(totals[indices]) for indices in request_indices],
            "new_ngrams": [int(np.count_nonzero(totals))]
            + [0] * (len(request_indices) - 1),
        }
    )


def _totals(answers: pa.Table) -> np.ndarray:
    """Unpack the total counts for one requester and one n-gram order, sorted by key."""
    return np.concatenate(
        [_unpack(part) for part in answers.sort_by("shard")["counts"]]
    )
