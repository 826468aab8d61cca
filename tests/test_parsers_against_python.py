"""Differential fuzz tests of the text parsers against Python's, using mutated synthetic inputs."""

import json
import random
import re
from datetime import datetime
from decimal import Decimal, InvalidOperation
from fnmatch import fnmatchcase

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from jamflow.functions.json_text import is_object, parse_object
from jamflow.functions.names import matches_globs
from jamflow.functions.times import parse_timestamp
from jamflow.functions.values import parse_number
from jamflow.schemas import JAM_TYPES, build_jam_schema
from jamflow.sources.snapshots import UNTYPED_JAM_SCHEMA, make_typed_parser

NUM_TEXTS = 4_000
SNAPSHOT = (
    '{"tiempo ":"t","a":[true,null,{}],'
    '"jams":[{"uuid":7,"city":"\\u00e9\\"","level":-10,"line":[{"x":1.5e3,"y":0}]},null]}'
)


def mutate_texts(seed_texts, alphabet):
    rng, texts = random.Random(0), set(seed_texts)
    for _ in range(NUM_TEXTS):
        text = rng.choice(seed_texts)
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(text) + 1)
            fragment = rng.choice(
                ["", rng.choice(alphabet), rng.choice(alphabet), text[-start:]]
            )
            text = text[:start] + fragment + text[start + rng.choice([0, 1, 1, 4]) :]
        texts.add(text)
    return sorted(texts)


def find_mismatches(spark, texts, spark_fn, reference_fn):
    input_df = spark.createDataFrame(
        [("f", t) for t in texts], "file_path string, text string"
    )
    results = input_df.select("text", spark_fn(col("text"))).collect()
    return [(text, value) for text, value in results if value != reference_fn(text)]


@pytest.mark.parametrize(
    "accepts",
    [
        is_object,
        lambda text: parse_object(text).isNotNull(),
        lambda text: make_typed_parser(build_jam_schema(JAM_TYPES))(text).isNotNull(),
        lambda text: make_typed_parser(UNTYPED_JAM_SCHEMA)(text).isNotNull(),
    ],
    ids=["syntax", "variant", "typed", "any_jam"],
)
def test_json_object_validation_matches_json_loads(spark, accepts):
    def expected(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    texts = mutate_texts([SNAPSHOT, "{}"], '{}[],:"\\ \t\n0-+.e/\x00')
    assert find_mismatches(spark, texts, accepts, expected) == []


def test_timestamp_parsing_matches_fromisoformat(spark):
    def expected(text):
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d[ T](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?", text
        ):
            return None
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            return None

    texts = mutate_texts(
        ["2024-02-29 23:59:59", "2023-10-31T00:00:00.000001"], "0123456789 T-:.Z"
    )
    assert find_mismatches(spark, texts, parse_timestamp, expected) == []


def test_integer_parsing_matches_decimal(spark):
    def expected(text):
        try:
            number = Decimal(text)
        except InvalidOperation:
            return None
        return (
            int(number)
            if -(2**63) <= number < 2**63 and number == int(number)
            else None
        )

    texts = mutate_texts(
        ["3.0", "-17", "1704081595918.0", "9223372036854775807"], "0019.-+e "
    )
    assert (
        find_mismatches(
            spark, texts, lambda text: parse_number(text, LongType()), expected
        )
        == []
    )


@pytest.mark.parametrize("pattern", ["*/*/*.json", "*/0[12]/*", "2?24/[!0]*/c*+(1).*"])
def test_globs_match_fnmatch_per_path_segment(spark, pattern):
    def expected(path):
        segments = path.split("/")
        globs = pattern.split("/")
        return len(segments) == len(globs) and all(map(fnmatchcase, segments, globs))

    texts = mutate_texts(["2024/01/c.json", "2024/12/c+(1).json"], "/012.jJ\n*")
    assert (
        find_mismatches(
            spark, texts, lambda path: matches_globs(path, [pattern]), expected
        )
        == []
    )
