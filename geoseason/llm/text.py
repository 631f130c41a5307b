"""Shared column expressions for text normalisation, word tokenisation and document keys."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitise_utf8(text: Column | str = "text") -> Column:
    """Apply `text_or_empty` and replace invalid UTF-8 with U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so that results do not depend on the Unicode version."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Return a non-null join key that identifies a document by its `doc_id` and `text` hash."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))
