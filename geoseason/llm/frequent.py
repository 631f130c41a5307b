"""Split a skewed vocabulary into a head for broadcast joins and a tail for shuffle joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoseason.limits import JOIN_SHARDS, Limit
from geoseason.operators.joins import HotKeySalter

# Maximum words to broadcast. A word counts once per `HEAD_WORD_BYTES` bytes, rounded up.
MAX_HEAD_WORDS = Limit("spark.geoseason.llm.headWords", 500_000)
HEAD_WORD_BYTES = 64
# Longer words are always shuffled, so a few oversized words cannot exhaust the broadcast budget.
MAX_HEAD_WORD_LENGTH = 1 << 16
# Maximum byte n-grams whose code lengths are broadcast, at 16 bytes each.
MAX_HEAD_GRAMS = Limit("spark.geoseason.llm.headGrams", 1_000_000)


def is_frequent(
    vocabulary: DataFrame, limit: Limit, weight: Column | int = 1
) -> Column:
    """Return a predicate on `occurrences` that selects at most `limit` most frequent entries.

    An excluded entry cannot be a hot key, because more than `limit` entries are about as frequent.
    Each entry counts `weight` times towards the limit. The cutoff comes from a histogram of a few
    hundred rows, which avoids a sort.
    """
    bucket = F.floor(F.log2("occurrences") * 4)
    remaining = limit.of(vocabulary.sparkSession)
    histogram = vocabulary.groupBy(bucket).agg(F.sum(F.lit(weight)))
    for bucket_id, bucket_weight in sorted(histogram.collect(), reverse=True):
        remaining -= bucket_weight
        if remaining < 0:
            return bucket > bucket_id
    return F.lit(True)


def is_head_word(vocabulary: DataFrame) -> Column:
    """Apply `is_frequent` to a table of `word`s, also bounding the head's size in bytes.

    This keeps a long but common word, such as a line of dashes or a URL, from becoming a hot key.
    """
    size = F.octet_length("word")
    is_eligible = size <= MAX_HEAD_WORD_LENGTH
    weight = F.greatest(F.ceil(size / HEAD_WORD_BYTES), F.lit(1))
    return is_eligible & is_frequent(
        vocabulary.filter(is_eligible), MAX_HEAD_WORDS, weight
    )


def join_tail(words: DataFrame, tail: DataFrame) -> DataFrame:
    """Shuffle-join rows with the vocabulary tail on `word`.

    Tail words are rare, except for those too long for the head. These can still be hot keys, so
    their rows are salted across shards in proportion to their total bytes.
    """
    size = F.octet_length("word")
    is_oversized = size > MAX_HEAD_WORD_LENGTH
    if tail.filter(is_oversized & (F.col("occurrences") > 1)).isEmpty():
        return words.join(tail, "word")
    # Key the shards by hash to avoid broadcasting oversized words.
    words, tail = (
        df.withColumn("word_hash", F.xxhash64("word")) for df in (words, tail)
    )
    weight = F.col("occurrences") * (size / HEAD_WORD_BYTES)
    salter = HotKeySalter(tail.filter(is_oversized), ["word_hash"], JOIN_SHARDS, weight)
    joined = salter.deal(words).join(salter.copy(tail), ["word", "shard"])
    return joined.drop("word_hash", "shard")
