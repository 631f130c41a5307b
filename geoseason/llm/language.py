"""Identify a text's language by cosine similarity between its hypervector and each prototype."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoseason.llm.kernels.batches import pieces
from geoseason.llm.kernels.hypervectors import Encoder, normalise_rows
from geoseason.llm.text import sanitise_utf8
from geoseason.sources.tables import collect_at_most

UNDETERMINED = "und"
# Prototypes are collected to the driver, and more labels than this indicates bad input.
MAX_LANGUAGES = 10_000
# Number of texts encoded at once. Their n-gram counts are held in a dense matrix.
TEXTS_PER_CHUNK = 96


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: the sorted `languages`, each with a unit-length row in `prototypes`."""

    encoder: Encoder
    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, encoder: Encoder = Encoder()) -> "LanguageIdentifier":
        """Build one prototype per `lang` by bundling the n-grams of each full `text`.

        Rows with a null language or no letters are ignored. Duplicate rows are all counted.
        """

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for language, rows in _split_by_language(batch):
                    for chunk in pieces(rows["text"], TEXTS_PER_CHUNK):
                        ngrams, counts = encoder.ngrams(rows["text"][chunk])
                        columns = [
                            pa.repeat(language, len(ngrams)),
                            ngrams,
                            counts.sum(axis=0),
                        ]
                        yield pa.record_batch(columns, ["lang", "ngram", "n"])

        def bundle_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for language, rows in _split_by_language(batch):
                    (vector,) = encoder.bundle(
                        rows["ngram"].to_numpy(), rows["n"].to_numpy()[None]
                    )
                    columns = [
                        pa.repeat(language, len(vector)),
                        np.arange(len(vector)),
                        vector,
                    ]
                    yield pa.record_batch(columns, ["lang", "dimension", "value"])

        prototypes = (
            docs.filter("lang IS NOT NULL")
            .select("lang", sanitise_utf8().alias("text"))
            .mapInArrow(count_ngrams, "lang string, ngram bigint, n bigint")
            .groupBy("lang", "ngram")
            .agg(F.sum("n").alias("n"))
            .sortWithinPartitions("lang")
            .mapInArrow(bundle_ngrams, "lang string, dimension bigint, value double")
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
            .groupBy("lang")
            .agg(F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"])
        )
        by_language = dict(
            sorted(collect_at_most(prototypes, MAX_LANGUAGES, "languages"))
        )
        vectors = np.reshape(
            list(by_language.values()), (len(by_language), encoder.dimensions)
        )
        return cls(encoder, list(by_language), normalise_rows(vectors))

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the nearest `lang` and its cosine similarity `score`, from 0 to 1.

        Needs no shuffle. Texts are never truncated, and ties go to the language that sorts first.
        The result is `und` with score 0 if the text is null or has no letters, or if the model
        has no languages.
        """
        encoder = self.encoder
        languages = self.languages
        prototypes = self.prototypes

        @F.arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            best = np.full(len(texts), len(languages))
            scores = np.zeros(len(texts))
            for chunk in pieces(texts, TEXTS_PER_CHUNK) if languages else []:
                ngrams, counts = encoder.ngrams(texts[chunk])
                cosines = normalise_rows(encoder.bundle(ngrams, counts)) @ prototypes.T
                cosines = cosines.round(12)
                best[chunk] = np.where(
                    counts.any(axis=1), cosines.argmax(axis=1), best[chunk]
                )
                scores[chunk] = cosines.max(axis=1).clip(0, 1)
            labels = pa.array([*languages, UNDETERMINED]).take(best)
            return pa.StructArray.from_arrays(
                [labels, pa.array(scores)], ["lang", "score"]
            )

        return predict_language(sanitise_utf8(text))


def _split_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    encoded = batch["lang"].dictionary_encode()
    for index, language in enumerate(encoded.dictionary):
        yield language, batch.filter(encoded.indices.to_numpy() == index)
