import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoseason.llm.bpe import DEFAULT_VOCABULARY, BytePairCodec
from tests.llm.corpora import DOCS_DDL, EDGE_CASE_ROWS, generate_prose


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


def generate_edge_case_text(seed):
    """Generate a random mix of pre-tokeniser edge cases and recent or unassigned code points."""
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        " ",
        " ",
        "\x85",
        "\x1c",
        "᠎",
        "'s",
        "'ll",
    ]
    parts += [
        "'",
        "the",
        "É",
        "ß",
        "漢",
        "7",
        "½",
        ".",
        "!?",
        "🙂",
        "́",
        "<|endoftext|>",
        "<|",
        "|>",
    ]
    parts += ["\U0001fae0", "\U00010570", "\U00016ac0", "͸"]
    return "".join(random.Random(seed).choices(parts, k=40))


def assert_round_trip(codec, reference_tokenizer, docs_df, rows):
    encoded_df = codec.encode(docs_df)
    decoded_rows = codec.decode(encoded_df.withColumn("kept", encoded_df.ids)).collect()
    expected = [
        (doc_id, reference_tokenizer.encode(text or "").ids, text)
        for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(row.kept), row.text) for row in decoded_rows
    ) == Counter((doc_id, tuple(ids), text or "") for doc_id, ids, text in expected)


def test_encode_matches_reference_tokenizer_and_round_trips(
    table, codec, library, any_size
):
    rows = [(n, generate_prose(n, 50)) for n in range(20)] + [
        (-n, generate_edge_case_text(n)) for n in range(1, 300)
    ]
    rows += EDGE_CASE_ROWS
    docs_df = table(
        [(*row, 1, 2) for row in rows], f"{DOCS_DDL}, ids int, word int"
    ).repartition(3)
    assert_round_trip(codec, library, docs_df, rows)


def test_round_trips_very_long_texts_and_words(table, codec, library):
    rows = [
        (1, generate_prose(1, 100_000)),
        (2, "ab" * 50_000),
        (3, "=" * 50_000 + " " * 50_000),
    ]
    assert_round_trip(codec, library, table(rows, DOCS_DDL), rows)


def test_round_trips_duplicate_rows_with_oversized_word(
    table, codec, library, as_if_huge
):
    rows = [(1, f"Before {'ab' * 40_000} after")] * 12 + [
        (n, generate_prose(n, 30)) for n in range(2, 20)
    ]
    assert_round_trip(codec, library, table(rows, DOCS_DDL).repartition(3), rows)


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(table, codec, library):
    rng = random.Random(0)
    id_lists = [rng.choices(range(400), k=30) for _ in range(50)] + [
        list(range(50_300)),
        [],
    ]
    schema = "row int, ids array<int>, text int"
    rows = [(n, ids, 0) for n, ids in enumerate([*id_lists, None, [None]])]
    decoded_df = codec.decode(table(rows, schema))
    expected_texts = [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert dict(decoded_df.collect()) == dict(enumerate([*expected_texts, "", ""]))


def test_round_trip_plan_has_single_python_eval_after_join(table, codec):
    encoded_df = codec.encode(table([(1, generate_prose(1, 50))], DOCS_DDL))
    decoded_df = codec.decode(encoded_df.withColumn("n_tokens", F.size("ids")))
    plan = decoded_df._jdf.queryExecution().executedPlan().toString()
    after_join = plan.partition("Join")[0]
    assert after_join.count("ArrowEvalPython") == 1 and "MapInArrow" not in after_join


def test_empty_input_returns_no_rows(table, codec):
    assert codec.decode(codec.encode(table([], DOCS_DDL))).count() == 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
