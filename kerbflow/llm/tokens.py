"""Encode full texts as token ids using a Hugging Face ``tokenizers`` definition file."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from kerbflow.llm.words import slice_by_size, lengths_to_offsets, text_sizes

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MEMORY_BYTES = 64 << 20
_BYTES_PER_CALL = 1 << 12
_SEPARATOR = " \x01 "
_PROBE_TEXT = " It's  one\ttext,\nwith 12\r\nkinds\x0bof\x0cgaps. And é \u0301 more... "

# CLIP's preprocessing rules. For a ``_PLAIN_WORD`` they reduce to lower-casing and byte encoding.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_WORD_END = "</w>"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and the end token id appended to every document.

    The definition is serialized with the job, so executors don't need access to the file.
    """

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load the tokenizer file ``name`` from ``folder``, which defaults to $TOKENIZER_DIR."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        """Return the maximum token id, including the end id."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text counts, appending the end id to each text."""
        ids = _get_encoder(self.definition).encode(
            texts.cast(pa.string()).fill_null("")
        )
        counts = pc.list_value_length(ids).to_numpy().astype(np.int64)
        return (
            np.insert(ids.flatten().to_numpy(), np.cumsum(counts), self.end_id),
            counts + 1,
        )


def pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``ids`` by ``lengths`` and pack each sequence as little-endian uint32 binary."""
    offsets = pa.array(4 * lengths_to_offsets(lengths), pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


class _PlainWordEncoder:
    """Fast path that passes alphabetic words to the tokenizer model, skipping expensive regexes."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = Tokenizer(tokenizer.model)
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.tokenizer.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
        vocab = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocab.values()) + 1, bool)
        self.is_last[list(vocab.values())] = [
            token.endswith(_WORD_END) for token in vocab
        ]

    @staticmethod
    def suits(definition: str) -> bool:
        """Return whether the fast path yields identical ids and every word's end is marked."""
        config = json.loads(definition)
        return (
            config.get("normalizer")
            == {"type": "Sequence", "normalizers": _NORMALIZERS}
            and config.get("pre_tokenizer")
            == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
            and all("<" in token["content"] for token in config.get("added_tokens", []))
            and config["model"].get("end_of_word_suffix") == _WORD_END
            and all(
                byte + _WORD_END in config["model"]["vocab"]
                for byte in ByteLevel.alphabet()
            )
        )

    def tokenize(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. All words must match ``_PLAIN_WORD``."""
        parts = [np.empty(0, np.uint32)]
        for span in slice_by_size(text_sizes(words), _BYTES_PER_CALL):
            text = " ".join(words[span].to_pylist()).lower()
            parts.append(
                np.array(self.tokenizer.encode_batch_fast([text])[0].ids, np.uint32)
            )
        ids = np.concatenate(parts)
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(self.is_last[ids]) + 1), ids
        )


class _CachingEncoder:
    """Tokenizer wrapper with a size-bounded cache of token ids per word.

    A tokenizer that drops whitespace and splits off punctuation encodes a word the same way in any
    context, so only cache misses are tokenized, which is several times faster. A probe text checks
    for this property; tokenizers that fail the check fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.separator_ids = self._ids_of([_SEPARATOR])[0]
        self.plain = (
            _PlainWordEncoder(self.tokenizer)
            if _PlainWordEncoder.suits(definition)
            else None
        )
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        is_exact = self._by_words(probe) == self._whole(probe)
        self.encode = self._by_words if is_exact else self._whole

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        def split_punctuation_and_encode(words: pa.Array) -> pa.ListArray:
            spaced = pc.replace_substring_regex(words, r"([a-z])([.,]+)$", r"\1 \2")
            return _encode_distinct_parts(spaced, self._recall)

        return _encode_distinct_parts(texts, split_punctuation_and_encode)

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array([], _TOKEN_IDS_TYPE)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, tokenizing and caching any misses."""
        if self.words.nbytes + self.ids.nbytes > _MEMORY_BYTES:
            self._forget()
        input_indices = pc.index_in(self.words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        ids = pa.concat_arrays([self.ids, self._tokenize_words(misses)])
        self.words, self.ids = pa.concat_arrays([self.words, misses]), ids
        return ids.take(cache_indices)

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        if self.plain is None:
            return self._with_separators(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        non_plain_ids = self._with_separators(words.filter(~is_plain))
        ids = pa.concat_arrays(
            [non_plain_ids, self.plain.tokenize(words.filter(is_plain))]
        )
        ranks = np.where(
            is_plain, len(non_plain_ids) + np.cumsum(is_plain), np.cumsum(~is_plain)
        )
        return ids.take(ranks - 1)

    def _with_separators(self, words: pa.Array) -> pa.ListArray:
        """Tokenize batches of words as separator-joined strings for speed.

        Fall back to encoding words individually if the separator id can't delimit them.
        """
        parts = [pa.array([], _TOKEN_IDS_TYPE)]
        for span in slice_by_size(text_sizes(words), _BYTES_PER_CALL):
            text = _SEPARATOR.join([*words[span].to_pylist(), ""])
            ids = np.array(self._ids_of([text])[0], np.uint32)
            separator_indices = np.flatnonzero(
                np.isin(ids, self.separator_ids, kind="sort")
            )
            if len(self.separator_ids) == 1 and len(separator_indices) == len(
                words[span]
            ):
                offsets = np.append(
                    0, separator_indices - np.arange(len(separator_indices))
                )
                parts.append(
                    pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))
                )
            else:
                parts.append(self._whole(words[span]))
        return pa.concat_arrays(parts)

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        spans = slice_by_size(text_sizes(texts), _BYTES_PER_CALL)
        parts = [
            pa.array(self._ids_of(texts[span].to_pylist()), _TOKEN_IDS_TYPE)
            for span in spans
        ]
        return pa.chunked_array(parts, _TOKEN_IDS_TYPE).combine_chunks()

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _encode_distinct_parts(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Split texts on whitespace, encode each distinct part once, and reassemble each text's ids."""
    parts = pc.ascii_split_whitespace(texts)
    dict_encoded = parts.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return the encoder shared by all tasks in a worker process.

    Tokenizer parallelism is disabled by default because Spark already parallelizes across cores.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(definition)
