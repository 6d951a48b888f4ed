"""Decompress zip members on executors, the only archive ingestion step with no built-in Spark function.

This module has no other imports from the package and is pickled by value, so the package does not
need to be installed on executors.
"""

import io
import lzma
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOADED = "loaded"
REFUSED = "refused"
UNREADABLE = "unreadable"

# Exceptions raised by zipfile and its codecs on truncated, corrupt, encrypted or unsupported data.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_MAX_DISPLAY_CHARS = 200


@dataclass(frozen=True)
class ZipExtractor:
    """Maps batches of ``(archive_id, content)`` to a status row and text blocks for each member.

    Members are streamed twice, first to validate and then to emit them. Only a few blocks are held in
    memory regardless of member size, and a rejected member emits no text.
    """

    member_name: re.Pattern
    bad_line: re.Pattern
    schema: pa.Schema
    block_bytes: int

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, buffered_chars = [], 0
            for archive_id, content in zip(
                batch["archive_id"].to_pylist(), batch["content"], strict=True
            ):
                for record in self._archive_records(content.as_py()):
                    records.append({"archive_id": archive_id, **record})
                    buffered_chars += len(record.get("text", ""))
                    if buffered_chars >= self.block_bytes:
                        yield pa.RecordBatch.from_pylist(records, self.schema)
                        records, buffered_chars = [], 0
            yield pa.RecordBatch.from_pylist(records, self.schema)

    def _archive_records(self, content: bytes) -> Iterator[dict]:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            if any(info.header_offset < 0 for info in archive.infolist()):
                raise zipfile.BadZipFile("The beginning of the file is missing")
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield {"status": UNREADABLE, "reason": str(error)}
            return
        for member_no, info in enumerate(archive.infolist()):
            if not self.member_name.fullmatch(info.orig_filename):
                continue
            member_fields = {"member_no": member_no, "member": info.orig_filename}
            validation_error = self._first_fault(archive, info)
            yield {
                **member_fields,
                "status": REFUSED if validation_error else LOADED,
                "reason": validation_error,
            }
            if not validation_error:
                for block_no, text in enumerate(self._blocks(archive, info)):
                    yield {**member_fields, "block_no": block_no, "text": text}

    def _first_fault(
        self, archive: zipfile.ZipFile, info: zipfile.ZipInfo
    ) -> str | None:
        line_offset = 0
        try:
            for text in self._blocks(archive, info):
                if match := self.bad_line.search(text):
                    line_no = line_offset + text.count("\n", 0, match.start()) + 1
                    return f"bad line {line_no}: {match.group()[:_MAX_DISPLAY_CHARS]!r}"
                line_offset += text.count("\n")
        except UnicodeDecodeError:
            return "not UTF-8"
        except _CORRUPT_ARCHIVE_ERRORS as error:
            return f"does not unpack: {error}"
        return None

    def _blocks(self, archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[str]:
        """Yield the member's text in blocks split on line boundaries."""
        with archive.open(info) as member:
            while block := member.read(self.block_bytes):
                yield (block + member.readline()).decode("utf-8")
