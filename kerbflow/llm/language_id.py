"""Compression-based language identification.

Each language gets a zstandard raw-content dictionary of its most common words. A text is compressed
with every dictionary and assigned the language with the smallest output. Texts are lowercased,
stripped of ASCII digits and punctuation, and compressed in segments, so that the end of a long text
has the same weight as its start.

Null texts and texts without letters are ``und``, as is every text if there are no dictionaries.
Ties resolve to the first language in code point order and are rejected. Duplicate rows get the same
result. Training examples without a language or words are ignored. Empty input gives empty output.
"""

import math
import string
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.corpus import doc_id, text_or_empty
from kerbflow.llm.execution import Batches, map_batches
from kerbflow.llm.groups import sample_per_key
from kerbflow.llm.words import split_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_COMPRESSION_LEVEL = 5
_SEGMENT_BYTES = 4096
_MAX_ENTRY_LENGTH = 64
_WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_IGNORED_CHARS = (string.digits + string.punctuation).encode()
_PREDICTION_SCHEMA = "doc_id long, closest string, score double"


def fit_dictionaries(
    examples: DataFrame,
    documents_per_language: int = 2_000,
    dictionary_bytes: int = 32_768,
) -> dict[str, bytes]:
    """Build a compression dictionary per ``lang`` from at most ``documents_per_language`` texts.

    Texts are sampled by hash. Words with the highest document frequency go last, where
    back-references are cheapest. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    valid_examples = examples.select(
        F.col("lang").cast("string"), doc_id(), text_or_empty()
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = (
        sample_per_key(valid_examples, "lang", documents_per_language)
        .drop("doc_id")
        .distinct()
    )
    entries = F.regexp_extract_all("text", F.lit(f"[^ ]{{1,{_MAX_ENTRY_LENGTH}}}"), 0)
    doc_freqs = (
        map_batches(
            sample.repartition("text"), _normalize_examples, "lang string, text string"
        )
        .select("lang", F.explode(F.array_distinct(entries)).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    freq_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.xxhash64("word")
    )
    with_offsets = doc_freqs.withColumn(
        "end", F.sum(F.octet_length("word") + 1).over(freq_window)
    )
    words = F.sort_array(F.collect_list(F.struct("end", "word")), asc=False)["word"]
    content = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    dictionaries = (
        with_offsets.filter(F.col("end") < dictionary_bytes)
        .groupBy("lang")
        .agg(content)
    )
    rows = dictionaries.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return {language: content.encode() for language, content in rows}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_score: float = 0.25
) -> DataFrame:
    """Return ``doc_id``, the ``closest`` language, its ``score`` and ``language`` for each row.

    The score is m / (m + sqrt(s)), where s is the compressed size and m is the margin over the
    runner-up, since noise grows with the square root of the size. If the score is below
    ``min_score``, the closest language is rejected and ``language`` is ``und``.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    texts = docs.select(doc_id(), text_or_empty())
    predictions = map_batches(
        texts,
        partial(_identify_batches, dictionaries=broadcast_dicts),
        _PREDICTION_SCHEMA,
    )
    language = F.when(F.col("score") >= min_score, F.col("closest")).otherwise(
        UNDETERMINED
    )
    return predictions.withColumn("language", language)


def _normalize_text(text: str) -> bytes:
    return text.lower().encode().translate(_WHITESPACE_TO_SPACES, _IGNORED_CHARS)


def _normalize_examples(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        texts = pa.array(map(_normalize_text, batch["text"].to_pylist()), pa.string())
        yield pa.record_batch({"lang": batch["lang"], "text": texts})


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_SEGMENT_BYTES,
        dict_size=len(content),
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _identify_batches(batches: Batches, dictionaries: Broadcast) -> Batches:
    compressors = {
        lang: _build_compressor(content) for lang, content in dictionaries.value.items()
    }
    # With only one language there is no runner-up, so compare against dictionary-free compression.
    baseline = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)

    def predict_language(text: str) -> tuple[str, float]:
        if not compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        content = b" %b " % _normalize_text(text)
        starts = range(0, len(content), _SEGMENT_BYTES)
        segments = [content[start : start + _SEGMENT_BYTES] for start in starts]

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(map(len, map(compressor.compress, segments)))

        (size, language), *others = sorted(
            (compressed_size(c), lang) for lang, c in compressors.items()
        )
        margin = max((others[0][0] if others else compressed_size(baseline)) - size, 0)
        return language, margin / (margin + math.sqrt(size))

    for batch in split_batches(batches):
        languages, scores = zip(*map(predict_language, batch["text"].to_pylist()))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "closest": languages, "score": scores}
        )
