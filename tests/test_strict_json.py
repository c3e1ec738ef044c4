"""Fuzz the JSON decoders against Python's parser using randomly corrupted synthetic input."""

import json
import random

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.operators.strict_json import (
    ARRAY_SETTINGS,
    decode_array,
    decode_object,
    pluck_from_array,
)
from kerbflow.session import scoped_settings

JSON_VALUES = r"""
    0 -7 1.0 2.5e-3 1E2 9223372036854775807 9223372036854775808 0.1234567890123456789 true null
    -0 0.00 0.001 100.0 1e400 123456789012345678901234567890123456789012
    "" "text" "12" "true" "[x" "}" "\"" "café" "é" [] [1,{"a":2}] {} {"count":5}
""".split()

NOISE_TOKENS = [*"{}[],:\"' \n\t\\x0-", "NaN", "Infinity", "null", "/**/", "{}"]


def generate_json_object(rng):
    keys = rng.choices(["count", "amount", "label", "other"], k=rng.randrange(5))
    return "{" + ",".join(f'"{key}":{rng.choice(JSON_VALUES)}' for key in keys) + "}"


def corrupt(text, rng):
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        index = rng.choice([0, len(text), rng.randint(0, len(text))])
        text = (
            text[:index]
            + rng.choice(["", *NOISE_TOKENS])
            + text[index + rng.randrange(2) :]
        )
    return text


def parse_strictly(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def expected_record(text):
    parsed = parse_strictly(text)
    if not isinstance(parsed, dict):
        return False, [], None, None, None
    count, amount, label = map(parsed.get, ["count", "amount", "label"])
    fields = {
        "count": count if type(count) is int and -(2**63) <= count < 2**63 else None,
        "amount": float(amount) if type(amount) in (int, float) else None,
        "label": label if type(label) is str else None,
    }
    mistyped = [
        name for name in fields if fields[name] is None and parsed.get(name) is not None
    ]
    return True, mistyped, *fields.values()


def test_object_decoding_matches_strict_parser(spark):
    rng = random.Random(1)
    texts = {corrupt(generate_json_object(rng), rng) for _ in range(8000)}
    texts |= {
        "",
        " ",
        "}",
        "null }",
        '"" }',
        "1 }",
        "[] }",
        '[{"count":1}',
        '{"count":1}]',
    }
    schema = StructType.fromDDL("count bigint, amount double, label string")
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    decoded_rows = decode_object(df, "text", schema).collect()
    assert len(decoded_rows) == len(texts)
    for text, *record in decoded_rows:
        assert tuple(record) == expected_record(text), text


def test_array_decoding_matches_strict_parser(spark):
    rng = random.Random(2)

    def generate_fuzzed_array():
        elements = [
            generate_json_object(rng) if rng.random() < 0.8 else rng.choice(JSON_VALUES)
            for _ in range(rng.randrange(4))
        ]
        return corrupt("[" + ",".join(elements) + "]", rng)

    df = spark.createDataFrame(
        [(generate_fuzzed_array(),) for _ in range(4000)], "text string"
    )
    with scoped_settings(spark, ARRAY_SETTINGS):
        sizes = dict(
            decode_array(df, "text").select("text", F.array_size("elements")).collect()
        )
        labels = dict(pluck_from_array(df, "text", "label").collect())
    for text, size in sizes.items():
        parsed = parse_strictly(text)
        if not isinstance(parsed, list):
            assert size is None and labels[text] is None, text
            continue
        assert size == len(labels[text]) == len(parsed), text
        for element, label in zip(parsed, labels[text]):
            expected = element.get("label") if isinstance(element, dict) else None
            if expected is None or isinstance(expected, str):
                assert label == expected, text
