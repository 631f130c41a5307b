from collections import Counter

import pytest
from pyspark.sql import functions as F

from geoseason.llm.frequent import (
    HEAD_WORD_BYTES,
    MAX_HEAD_WORDS,
    MAX_HEAD_WORD_LENGTH,
    is_head_word,
    join_tail,
)

pytestmark = pytest.mark.usefixtures("as_if_huge")

RARE_WORDS = {f"rare{i}": 1 for i in range(100)}


@pytest.fixture
def head_of(table):
    def get_head_words(occurrences: dict[str, int]) -> set[str]:
        vocabulary_df = table(
            list(occurrences.items()), "word string, occurrences bigint"
        )
        return {
            row.word
            for row in vocabulary_df.filter(is_head_word(vocabulary_df)).collect()
        }

    return get_head_words


@pytest.fixture
def separate_partitions(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)


def test_frequent_long_word_is_broadcast(head_of):
    frequent_words = {"-" * 200: 10**9, "the": 10**6, "": 10**3}
    assert head_of(frequent_words | RARE_WORDS) == set(frequent_words)


def test_long_words_stay_within_broadcast_size_limit(spark, head_of):
    head_words = head_of({f"{i:0300}": 2**i for i in range(30)})
    assert head_words == {f"{i:0300}" for i in range(26, 30)}
    assert sum(map(len, head_words)) <= MAX_HEAD_WORDS.of(spark) * HEAD_WORD_BYTES


def test_oversized_word_is_excluded_without_displacing_head_words(head_of):
    oversized_word = "x" * (MAX_HEAD_WORD_LENGTH + 1)
    assert head_of({oversized_word: 10**9, "the": 10**6} | RARE_WORDS) == {"the"}


def test_empty_vocabulary_has_no_head_words(head_of):
    assert head_of({}) == set()


def test_join_tail_spreads_skewed_oversized_word_across_partitions(
    spark, table, separate_partitions
):
    oversized_word = "x" * (MAX_HEAD_WORD_LENGTH + 1)
    tail_df = table(
        [(oversized_word, 200), *RARE_WORDS.items()], "word string, occurrences bigint"
    )
    word = F.when(F.col("id") < 101, F.concat(F.lit("rare"), "id")).otherwise(
        oversized_word
    )
    joined_df = join_tail(spark.range(301).withColumn("word", word), tail_df)
    assert joined_df.columns == ["word", "id", "occurrences"]
    rows = joined_df.select(
        "id", "occurrences", F.spark_partition_id().alias("task")
    ).collect()
    expected = [(n, 1 if n < 100 else 200) for n in range(301) if n != 100]
    assert sorted(row[:2] for row in rows) == expected
    assert max(Counter(row.task for row in rows if row.id > 100).values()) < 60
