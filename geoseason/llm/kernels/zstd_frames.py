"""Read and write `.warc.zst` files: a dictionary in a skippable frame, then a frame per record."""

import itertools
import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import zstandard

# The magic numbers of skippable frames (RFC 8878), and the one that WARC uses for its dictionary.
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_HEADER = "<II"
DICTIONARY_BYTES = 1 << 15
# Approximate size of the dictionary training sample, taken from the start of the archive.
TRAINING_BYTES = 1 << 19
# Read input in small chunks so that a decompression bomb is stopped before it exhausts memory.
READ_CHUNK_BYTES = 1 << 11


class Frame(NamedTuple):
    """A frame's byte offset, with either its decompressed content or a decoding error."""

    offset: int
    content: bytes | None
    error: str | None


def write_frames(stream: BinaryIO, records: Iterable[bytes]) -> int:
    """Write a dictionary trained on the first records, then all records. Return their count."""
    records = iter(records)
    sample = []
    sample_bytes = 0
    while sample_bytes < TRAINING_BYTES and (record := next(records, None)):
        sample.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, sample, k=256, d=8, steps=1
        )
    except zstandard.ZstdError:
        # Training fails with too few records, and the dictionary is optional in this format.
        dictionary = None
    else:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        stream.write(
            struct.pack(SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )

    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    record_count = 0
    for record in itertools.chain(sample, records):
        stream.write(compressor.compress(record))
        record_count += 1
    return record_count


def read_frames(stream: BinaryIO, max_bytes: int) -> Iterator[Frame]:
    """Decode a seekable stream frame by frame, resuming at the next frame after a corrupt one."""
    stream_size = stream.seek(0, 2)
    stream.seek(0)
    decompressor = zstandard.ZstdDecompressor()
    while (offset := stream.tell()) < stream_size:
        magic, length = struct.unpack(
            SKIPPABLE_HEADER, stream.read(8).ljust(8, b"\xff")
        )
        try:
            if magic not in SKIPPABLE_MAGICS:
                stream.seek(offset)
                yield Frame(
                    offset, _decompress_frame(stream, decompressor, max_bytes), None
                )
                continue
            if (end := offset + 8 + length) > stream_size:
                raise zstandard.ZstdError("the skippable frame is cut off")
            if magic == DICTIONARY_MAGIC and offset == 0:
                decompressor = _load_dictionary_decompressor(stream, length, max_bytes)
            stream.seek(end)
        except zstandard.ZstdError as error:
            yield Frame(offset, None, str(error))
            _seek_frame(stream, offset + 1)


def _load_dictionary_decompressor(
    stream: BinaryIO, length: int, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the optionally compressed dictionary at the current position."""
    if length > max_bytes:
        raise zstandard.ZstdError(f"the dictionary is larger than {max_bytes} bytes")
    start = stream.tell()
    content = stream.read(length)
    if content.startswith(zstandard.FRAME_HEADER):
        stream.seek(start)
        content = _decompress_frame(stream, zstandard.ZstdDecompressor(), max_bytes)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _decompress_frame(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        if not (chunk := stream.read(READ_CHUNK_BYTES)):
            raise zstandard.ZstdError("the frame is cut off")
        content += decoder.decompress(chunk)
        if len(content) > max_bytes:
            raise zstandard.ZstdError(f"the frame holds more than {max_bytes} bytes")
    stream.seek(-len(decoder.unused_data), 1)
    return bytes(content)


def _seek_frame(stream: BinaryIO, offset: int) -> None:
    """Seek to the first frame at or after `offset`, or to the end of the stream if none exists."""
    overlap = len(zstandard.FRAME_HEADER) - 1
    stream.seek(offset)
    while len(chunk := stream.read(READ_CHUNK_BYTES)) > overlap:
        if (header_index := chunk.find(zstandard.FRAME_HEADER)) >= 0:
            stream.seek(header_index - len(chunk), 1)
            return
        stream.seek(-overlap, 1)
