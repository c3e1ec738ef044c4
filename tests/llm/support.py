"""Small test corpora and reference implementations of the text rules. All text is synthetic."""

import random
import re
import string

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
_INTERNAL_COLUMNS = """
    band best blocks component content content_key copies digest group_size hub id_key ids keep_id
    kept key label length likelihoods node odds offset parent place rank row salt score shard size
    start trains value with.dot
""".split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def generate_text(rng, num_words, syllables="ka lo mi nu re sa ti vo".split()):
    """Generate text from synthetic words, where shorter words repeat more often."""
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


LONG_TEXT = generate_text(random.Random(1), 250_000)

EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "xx", "a"),
    (3, " \t\n\v\f\r", "xx", "a"),
    (4, "One", "xx", ""),
    (5, "oNE", None, None),
    (6, "É ü no break İ 🙂 \x00 <|endoftext|> it's", "yy", "b"),
    (7, "é ü no break i̇ 🙂 \x00 <|endoftext|> it's", "yy", "b"),
    (8, "the same row twice over and over", "xx", "a"),
    (8, "the same row twice over and over", "xx", "a"),
    (9, "one id with a first text", "xx", "b"),
    (9, "and that id with a second, longer text", "xx", "b"),
    (None, "a row without an id", "xx", "a"),
    (None, "a row without an id", "xx", "a"),
    (None, None, None, None),
    (10, LONG_TEXT, "zz", "c"),
    (11, "x" * 3_000, "zz", "c"),
    (-(2**63), "123 ... 456", "xx", "c"),
    (2**63 - 1, "the same row twice over and over", "xx", "c"),
]


def create_corpus_df(spark, rows, partitions=3):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(partitions)


def add_conflicting_columns(docs):
    return docs.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in _INTERNAL_COLUMNS}
    )


def make_reference_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    def encode(text):
        return [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        ]

    return encode


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def run_corpus_sql(data_dir, statement, **tables):
    connection = duckdb.connect()
    for name in ("documents", "labels"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    for name, table in tables.items():
        connection.register(name, table)
    return connection.execute(statement).fetchall()
