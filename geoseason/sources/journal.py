"""A log of numbered JSON records that lets a job resume after an interruption."""

import json

from py4j.protocol import Py4JJavaError

from geoseason.sources.files import SharedPath

# Raised on read when the writer crashed between writing the data and writing the checksum.
PARTIAL_WRITE_ERRORS = (
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
)


class Journal:
    """A log stored as a directory with one JSON file per record.

    A truncated record is invalid JSON and is skipped on read, so the journal needs no atomic
    rename and is as safe on an object store as on a file system.
    """

    def __init__(self, folder: SharedPath):
        self.folder = folder

    def write(self, record: dict, number: int | None = None) -> None:
        """Write a record at the next sequence number, or at `number`, overwriting any earlier try."""
        self._file(self.next_number() if number is None else number).write_text(
            json.dumps(record)
        )

    def next_number(self) -> int:
        """Return the next unused sequence number, counting incomplete records as used."""
        return max(self._numbers(), default=-1) + 1

    def latest(self, before: int | None = None) -> dict | None:
        """Return the latest complete record, optionally limited to those numbered below `before`."""
        numbers = (
            number for number in self._numbers() if before is None or number < before
        )
        records = map(self._read, sorted(numbers, reverse=True))
        return next((record for record in records if record is not None), None)

    def _numbers(self) -> list[int]:
        stems = (name.removesuffix(".json") for name in self.folder.names())
        return [int(stem) for stem in stems if stem.isdigit()]

    def _file(self, number: int) -> SharedPath:
        return self.folder / f"{number:012d}.json"

    def _read(self, number: int) -> dict | None:
        try:
            return json.loads(self._file(number).read_text())
        except ValueError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getName() in PARTIAL_WRITE_ERRORS:
                return None
            raise
