"""Byte-level BPE encoding and decoding using a lookup table of the corpus's distinct words.

Spark splits the texts into words and counts them, so each distinct word is tokenized only once.
A second scan dictionary-encodes each text's frequent (head) words and stores its rare (tail) words
alongside. Token ids are then looked up with a broadcast join for head words and a shuffle join for
tail words. Full texts are never shuffled, only their varint-encoded word indices.
Decoding joins the ids with a broadcast table of token bytes.

Both broadcast joins are hash joins on Arrow lists inside the tasks. This preserves word and id
order, and is much cheaper than exploding the lists and aggregating them again.
The final encoding step and all of decoding are scalar UDFs, which Spark runs in a single Python
worker per core when they are chained.
"""

import itertools
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoseason.llm.frequent import is_head_word, join_tail
from geoseason.llm.kernels.batches import releasing_memory, iter_bounded_slices
from geoseason.llm.kernels.list_join import (
    NO_MATCH,
    gather_values,
    list_offsets,
    lookup_row_indices,
    encode_varints,
    decode_varints,
)
from geoseason.llm.text import text_or_empty
from geoseason.sources.scratch import (
    IterationCheckpoint,
    materialise,
    shuffles_released,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Delimits the words of a text sent to a Python worker. This byte never occurs in valid UTF-8.
SEPARATOR = b"\xff"
# Approximate batch sizes for the in-task joins, in bytes of words and in token ids.
JOIN_BATCH_BYTES = 1 << 21
JOIN_BATCH_IDS = 1 << 18


class BytePairCodec:
    """Encoder and decoder matching the `tokenizers` library for a byte-level BPE `tokenizer.json`.

    The path defaults to `DEFAULT_VOCABULARY` in the `TOKENIZER_DIR` directory. No special tokens
    are added, and truncation and padding are disabled.
    """

    def __init__(self, path: str | None = None):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._definition = json.loads(file.read_bytes()) | {
            "truncation": None,
            "padding": None,
        }
        self._word_pattern = _word_pattern(self._definition)
        added_ids = {
            token["content"]: token["id"] for token in self._definition["added_tokens"]
        }
        self._ids = self._definition["model"]["vocab"] | added_ids
        self._packed_as = np.min_scalar_type(max(self._ids.values()))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id` and token `ids` of every row, including duplicate rows.

        Texts are not truncated. A null or empty text has no ids, and a special token's literal
        text is encoded as that token. Other columns are ignored; empty input returns no rows.
        """
        words_col = F.regexp_extract_all(text_or_empty(), F.lit(self._word_pattern), 0)
        doc_words = docs.select(F.col("doc_id").cast("long"), words_col.alias("words"))
        # The tail ids replace the word table in the checkpoint; the last step needs only those.
        checkpoint = IterationCheckpoint(docs.sparkSession)
        with shuffles_released(docs.sparkSession):
            words = doc_words.select(F.explode_outer("words").alias("word"))
            vocabulary, _ = checkpoint.advance(lambda: self._word_table(words))
            in_head = is_head_word(vocabulary)
            # Sort by frequency so that the most common words get the shortest varints.
            head = (
                vocabulary.where(in_head)
                .toArrow()
                .sort_by([("occurrences", "descending")])
            )
            indexed_docs = materialise(
                _split_head_and_tail_words(doc_words, head["word"])
            )
            rare = indexed_docs.select(
                "row", F.posexplode("rare").alias("position", "word")
            )
            tail = vocabulary.where(~in_head)
            tail_ids, _ = checkpoint.advance(
                lambda: _collect_ids_by_position(join_tail(rare, tail))
            )
        return self._filled(indexed_docs.join(tail_ids, "row", "left"), head["ids"])

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Replace each row's `ids` with the decoded `text`, including special tokens.

        Null or empty ids decode to an empty string. Unknown and null ids are skipped, and invalid
        UTF-8 becomes U+FFFD. Other columns are preserved; an existing `text` column is overwritten.
        """
        table = self._piece_table()
        index = pd.Index(table["id"].to_numpy())
        token_bytes = table["piece"].combine_chunks()

        def iter_texts(ids: pa.ListArray) -> Iterator[str]:
            for chunk in iter_bounded_slices(
                np.diff(list_offsets(ids)), JOIN_BATCH_IDS
            ):
                indices = lookup_row_indices(index, ids[chunk].flatten())
                data, offsets = gather_values(
                    token_bytes, indices, list_offsets(ids[chunk])
                )
                for start, end in itertools.pairwise(offsets.tolist()):
                    yield str(data[start:end], errors="replace")

        @F.arrow_udf("string")
        def decode_ids(ids: pa.Array) -> pa.Array:
            return pa.array(iter_texts(ids), pa.string())

        return encoded.withColumn("text", decode_ids("ids")).drop("ids")

    def _piece_table(self) -> pa.Table:
        """Build a lookup table from each token `id` to its bytes (`piece`)."""
        alphabet = _byte_alphabet()
        token_bytes = [_token_bytes(token, alphabet) for token in self._ids]
        return pa.table(
            {"id": pa.array(self._ids.values(), pa.int32()), "piece": token_bytes}
        )

    def _word_table(self, words: DataFrame) -> DataFrame:
        """Return each distinct `word` with its `occurrences` and packed token `ids`."""
        config_bc = words.sparkSession.sparkContext.broadcast(
            json.dumps(self._definition)
        )
        id_dtype = self._packed_as

        @releasing_memory
        def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_str(config_bc.value)
            for batch in batches:
                batch_words = batch["word"].to_pylist()
                encodings = tokenizer.encode_batch_fast(
                    batch_words, add_special_tokens=False
                )
                ids = [
                    np.array(encoding.ids, id_dtype).tobytes() for encoding in encodings
                ]
                yield batch.append_column("ids", pa.array(ids, pa.binary()))

        counts = words.groupBy("word").agg(F.count("*").alias("occurrences"))
        return counts.mapInArrow(
            encode_words, "word string, occurrences bigint, ids binary"
        )

    def _filled(self, indexed_docs: DataFrame, head_ids: pa.ChunkedArray) -> DataFrame:
        """Merge the token ids of head words and tail words (`fillers`) in document order."""
        head_bc = indexed_docs.sparkSession.sparkContext.broadcast(
            head_ids.combine_chunks()
        )
        id_dtype = self._packed_as

        @F.arrow_udf("array<int>")
        def merge_ids(
            varints: pa.Array, tail_ids: pa.Array, padding: pa.Array
        ) -> pa.Array:
            indices, doc_offsets = decode_varints(varints)
            values = pa.concat_arrays([head_bc.value, tail_ids.flatten()])
            indices[indices == NO_MATCH] = np.arange(len(head_bc.value), len(values))
            data, offsets = gather_values(values, indices, doc_offsets)
            ids = np.frombuffer(data, id_dtype).astype(np.int32)
            return pa.ListArray.from_arrays(offsets // id_dtype.itemsize, ids)

        # Spark sizes Arrow batches by input bytes, but a few word indices can expand to many ids.
        # Padding the input in proportion to the text size also bounds the output batch size.
        padding = F.repeat(F.lit(" "), F.shiftright("size", 1))
        return indexed_docs.select(
            "doc_id", merge_ids("numbers", "fillers", padding).alias("ids")
        )


def _word_pattern(config: dict) -> str:
    """Build a regex that splits text only where the pre-tokenizer is guaranteed to split it.

    Words end after their letters or before whitespace. The regex never splits special tokens or
    characters unassigned in the JVM's Unicode version. Every text ends with an empty match.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    special_tokens = config["added_tokens"]
    specials_supported = all(
        not (token["lstrip"] or token["rstrip"] or token["single_word"])
        and not (token["content"][0].isalpha() or token["content"][0].isspace())
        for token in special_tokens
    )
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    preserves_text = not (pre_tokenizer.get("add_prefix_space") or config["normalizer"])
    if not (is_standard and preserves_text and specials_supported):
        raise ValueError(
            "Expected byte-level BPE with the standard splitting and no normaliser."
        )
    non_letter = "|".join(
        [*(rf"\Q{token['content']}\E" for token in special_tokens), r"[^\p{L}\s]"]
    )
    return rf"(?U)\s*+(?:{non_letter})*+\p{{L}}*+(?:\p{{Cn}}\S*+)?"


def _collect_ids_by_position(words: DataFrame) -> DataFrame:
    """Collect the token ids of each `row`'s words into `fillers`, ordered by position."""
    partitioned = words.select("row", "position", "ids").repartition("row")
    ordered = F.sort_array(F.collect_list(F.struct("position", "ids")))
    return partitioned.groupBy("row").agg(ordered["ids"].alias("fillers"))


def _split_head_and_tail_words(
    doc_words: DataFrame, head_words: pa.ChunkedArray
) -> DataFrame:
    """Split each row into varint head indices (`numbers`) and `rare` words, with its byte `size`.

    `row` is a surrogate key, so duplicate rows do not cause skew. It is only stable once the
    result is materialised.
    """
    head_bc = doc_words.sparkSession.sparkContext.broadcast(
        head_words.cast(pa.binary())
    )

    @releasing_memory
    def index_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(head_bc.value.to_numpy())
        for batch in batches:
            sizes = pc.binary_length(batch["words"]).to_numpy()
            for chunk in iter_bounded_slices(sizes, JOIN_BATCH_BYTES):
                words = pc.split_pattern(batch["words"][chunk], SEPARATOR)
                indices = lookup_row_indices(index, words.flatten())
                offsets = list_offsets(words)
                missing = np.flatnonzero(indices == NO_MATCH)
                rare = words.flatten().take(missing).cast(pa.string())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "size": sizes[chunk],
                        "numbers": encode_varints(indices, offsets),
                        "rare": pa.ListArray.from_arrays(
                            np.searchsorted(missing, offsets), rare
                        ),
                    }
                )

    delimited = F.call_function(
        "concat_ws", F.lit(SEPARATOR).cast("string"), F.col("words")
    )
    texts = doc_words.select("doc_id", delimited.cast("binary").alias("words"))
    schema = "doc_id bigint, size int, numbers binary, rare array<string>"
    return texts.mapInArrow(index_words, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _byte_alphabet() -> dict[str, int]:
    """Map token characters to bytes. Printable bytes map to themselves; others start at U+0100."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    other = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): b for i, b in enumerate(other)
    }


def _token_bytes(token: str, alphabet: dict[str, int]) -> bytes:
    return (
        bytes(map(alphabet.get, token))
        if alphabet.keys() >= set(token)
        else token.encode()
    )
