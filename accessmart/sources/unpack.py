"""ZIP extraction and CSV record boundary detection, for which Spark has no built-in functions.

Both need a sequential scan of the file, so field splitting is left to a later, parallel step.
They run in Python workers and stream the content, so memory use is independent of uncompressed size.

An input file is described by three columns: either its bytes in `conteudo` or its URI in `caminho`,
plus the member index in `zip_entry` if those refer to a ZIP archive.
"""

import copy
import csv
import io
import lzma
import re
import struct
import sys
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache
from itertools import chain, compress, islice, pairwise
from typing import IO
from urllib.parse import quote
from zipfile import BadZipFile, ZipFile, ZipInfo

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_COLUMNS = {"conteudo": "binary", "caminho": "string", "zip_entry": "int"}

# A quote opens a quoted section only at the start of a field; elsewhere it is a literal character.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED_CELL = re.compile(rf'(?<![^;\r\n])"{QUOTED_TEXT}"')
_QUOTED_PART = re.compile(rf'"(?<![^;\r\n]"){QUOTED_TEXT}("?)')
_BLANK_LINES = r"(?:[ \t]*+[\r\n])*+"
_WHOLE_RECORD = rf'(?:[^"\r\n]++|{_QUOTED_CELL.pattern}|(?<=[^;\r\n])")++(?=[\r\n])'
_RECORD_OR_REST = re.compile(f"{_BLANK_LINES}({_WHOLE_RECORD}|.+)", re.DOTALL)

# Validate the whole file once a buffered record exceeds this length. Otherwise, an unclosed quote
# would pull the rest of the file into memory.
_UNJUDGED_CHARACTERS = 2**22
_BLOCK_CHARACTERS = 2**18
_ROWS_PER_BATCH = 64
_READ_BYTES = 2**22
_ZIP_ERRORS = (
    BadZipFile,
    EOFError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)


def list_members(archives: DataFrame) -> DataFrame:
    """Return one row per member, or one with null `member_position` for an unreadable archive."""
    return _flat_map(
        archives,
        _iter_member_metadata,
        "member_position int, membro string, size_bytes bigint",
    )


def split_members(archives: DataFrame) -> DataFrame:
    """Like `list_members`, but return each member as a compressed file that any task can open."""
    file_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in FILE_COLUMNS.items()
    )
    return _flat_map(
        archives,
        _iter_packed_members,
        f"member_position int, membro string, {file_ddl}",
    )


def inspect_csv(files: DataFrame) -> DataFrame:
    """Return one row per file with its `status`, `header` text and number of data `records`.

    The status is `ok`, `empty`, `bad_structure`, `bad_encoding` or `unreadable`.
    """
    return _flat_map(
        files, _inspect_file, "status string, header string, records bigint"
    )


def read_blocks(files: DataFrame) -> DataFrame:
    """Read raw data records in a single pass, in bounded blocks that each start at `first_record`.

    Each file's blocks are followed by a status row as in `inspect_csv`. The blocks are valid only
    if that status is `ok`.
    """
    output_ddl = "status string, header string, records bigint, first_record bigint, block array<string>"
    return _flat_map(files, _iter_blocks, output_ddl)


def read_whole(files: DataFrame) -> DataFrame:
    """Read each file's bytes into the `content` column."""
    return _flat_map(files, _read_content, "content binary")


def _flat_map(
    files: DataFrame, map_func: Callable[..., Iterator[tuple]], output_ddl: str
) -> DataFrame:
    """Emit a row per tuple from `map_func`, replacing the file columns with those in `output_ddl`."""
    missing_columns = {
        n: F.lit(None).cast(t)
        for n, t in FILE_COLUMNS.items()
        if n not in files.columns
    }
    passthrough_fields = [
        field for field in files.schema if field.name not in FILE_COLUMNS
    ]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_ddl)])
    output_types = to_arrow_schema(schema).types[len(passthrough_fields) :]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = (
                (index, *result)
                for index in range(batch.num_rows)
                for result in map_func(
                    *(batch[name][index].as_py() for name in FILE_COLUMNS)
                )
            )
            while rows := list(islice(results, _ROWS_PER_BATCH)):
                indices, *values = zip(*rows)
                arrays = [
                    batch[field.name].take(pa.array(indices))
                    for field in passthrough_fields
                ]
                arrays += map(pa.array, values, output_types)
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return files.withColumns(missing_columns).mapInArrow(map_batches, schema)


@contextmanager
def _open(
    content: bytes | None, uri: str | None, entry: int | None = None
) -> Iterator[IO[bytes]]:
    with ExitStack() as stack:
        if content is None and uri is not None:
            stream = stack.enter_context(_open_uri(uri))
        else:
            stream = io.BytesIO(content or b"")
        if entry is not None:
            archive = stack.enter_context(ZipFile(stream))
            stream = stack.enter_context(archive.open(archive.infolist()[entry]))
        yield stream


def _open_uri(uri: str) -> IO[bytes]:
    try:
        filesystem, path = fs.FileSystem.from_uri(
            quote(uri.replace("s3a://", "s3://"), "/:@")
        )
    except pa.ArrowException as error:
        raise OSError(f"cannot reach {uri}") from error
    file = filesystem.open_input_file(path)
    if file.size() > _READ_BYTES:
        return io.BufferedReader(file, _READ_BYTES)
    # The ZIP reader seeks before the start of tiny archives, which only an in-memory buffer allows.
    with file:
        return io.BytesIO(file.read())


def _corruption_errors(uri: str | None) -> tuple[type[Exception], ...]:
    """Return exception types for corrupt content. Storage errors must propagate for a task retry."""
    return _ZIP_ERRORS if uri else (*_ZIP_ERRORS, OSError)


def _read_content(
    content: bytes | None, uri: str | None, entry: int | None
) -> Iterator[tuple]:
    with _open(content, uri, entry) as stream:
        yield (stream.read(),)


def _read_zip_directory(content: bytes | None, uri: str | None) -> list[ZipInfo] | None:
    try:
        with _open(content, uri) as stream, ZipFile(stream) as archive:
            return archive.infolist()
    except _corruption_errors(uri):
        return None


def _iter_member_metadata(
    content: bytes | None, uri: str | None, _: int | None
) -> Iterator[tuple]:
    members = _read_zip_directory(content, uri)
    if members is None:
        yield None, None, None
    for position, member in enumerate(members or [], 1):
        yield position, member.filename, member.file_size


def _iter_packed_members(
    content: bytes | None, uri: str | None, _: int | None
) -> Iterator[tuple]:
    members = _read_zip_directory(content, uri)
    if members is None:
        # Emit entry 0 with no archive so that downstream readers report it as unreadable.
        yield None, None, None, None, 0
    elif content is None:
        for entry, member in enumerate(members):
            yield entry + 1, member.filename, None, uri, entry
    else:
        end_offsets = dict(
            pairwise(sorted({len(content), *(m.header_offset for m in members)}))
        )
        for position, member in enumerate(members, 1):
            member_bytes = content[
                member.header_offset : end_offsets.get(member.header_offset)
            ]
            yield position, member.filename, _single_member_zip(
                member_bytes, member
            ), None, 0


def _single_member_zip(member_bytes: bytes, member: ZipInfo) -> bytes:
    """Append a ZIP central directory to a member's bytes without decompressing them."""
    entry = copy.copy(member)
    entry.header_offset = 0
    buffer = io.BytesIO()
    buffer.write(member_bytes)
    with ZipFile(buffer, "w") as archive:
        archive.filelist.append(entry)
    return buffer.getvalue()


def _iter_text_chunks(stream: IO[bytes]) -> Iterator[str]:
    """Yield a file's text in bounded chunks, stripping the BOM and appending a final newline."""
    reader = io.TextIOWrapper(stream, encoding="utf-8", newline="")
    yield reader.read(1).removeprefix("\N{BYTE ORDER MARK}")
    yield from iter(lambda: reader.read(_BLOCK_CHARACTERS), "")
    yield "\n"


class _CsvStructureValidator:
    """Counts a file's records and fields, buffering only a few characters between chunks."""

    def __init__(self) -> None:
        self._lines = self._header_separators = self._most_separators = (
            self._separators
        ) = 0
        self._blank = True
        # The shortest prefix that restores the parser state from the end of the previous chunk.
        self._resume = ""

    def follow(self, chunks: Iterable[str]) -> Iterator[str]:
        """Yield each chunk unchanged after updating the validation state."""
        for chunk in chunks:
            self._take(chunk)
            yield chunk

    def verdict(self) -> tuple[str, int]:
        """Return `ok` or `empty` and the data record count, or raise `csv.Error` if malformed."""
        if self._resume or self._most_separators > self._header_separators:
            raise csv.Error(
                "a quote is never closed, or a record is longer than the header"
            )
        return ("ok", self._lines - 1) if self._lines > 1 else ("empty", 0)

    def _take(self, chunk: str) -> None:
        # Parts alternate between unquoted text and a quoted section's closing quote, if any.
        parts = _QUOTED_PART.split(self._resume + chunk)
        lines = "q".join(parts[::2]).replace("\r", "\n").split("\n")
        if len(parts) > 1 and not parts[-1]:
            self._resume = '"' + parts[-2]
        else:
            self._resume = " " if lines[-1][-1:] not in ";" else ""
        separator_counts = [line.count(";") for line in lines]
        non_blank = [bool(line.strip(" \t")) for line in lines]
        separator_counts[0] += self._separators
        non_blank[0] |= not self._blank
        self._separators, self._blank = separator_counts.pop(), not non_blank.pop()
        if completed_counts := list(compress(separator_counts, non_blank)):
            if not self._lines:
                self._header_separators = completed_counts[0]
            self._lines += len(completed_counts)
            self._most_separators = max(self._most_separators, max(completed_counts))


def _iter_record_batches(
    chunks: Iterable[str], on_long_record: Callable[[], object] = lambda: None
) -> Iterator[list[str]]:
    """Yield non-empty batches of complete raw records, starting with the header."""
    remainder, chunks = "", iter(chunks)
    # Rescan a long record only after it has doubled in size.
    while new_chunks := list(islice(chunks, len(remainder) // _BLOCK_CHARACTERS + 1)):
        # The sentinel character ensures that the last match is always the unterminated remainder.
        *records, tail = _RECORD_OR_REST.findall("".join([remainder, *new_chunks, "."]))
        remainder = tail[:-1]
        if len(remainder) > _UNJUDGED_CHARACTERS:
            on_long_record()
        if records:
            yield records


def _validate_csv(
    content: bytes | None, uri: str | None, entry: int | None
) -> tuple[str, int]:
    validator = _CsvStructureValidator()
    with _open(content, uri, entry) as stream:
        deque(validator.follow(_iter_text_chunks(stream)), maxlen=0)
    return validator.verdict()


def _with_error_status(
    rows: Iterator[tuple], uri: str | None, *padding: None
) -> Iterator[tuple]:
    """Yield `rows`; on invalid content, end with an error status row with no header or records."""
    try:
        yield from rows
    except UnicodeDecodeError:
        yield "bad_encoding", None, 0, *padding
    except csv.Error:
        yield "bad_structure", None, 0, *padding
    except _corruption_errors(uri):
        yield "unreadable", None, 0, *padding


def _inspect_file(
    content: bytes | None, uri: str | None, entry: int | None
) -> Iterator[tuple]:
    def iter_rows() -> Iterator[tuple]:
        status, record_count = _validate_csv(content, uri, entry)
        with _open(content, uri, entry) as stream:
            yield status, next(_iter_record_batches(_iter_text_chunks(stream)), [""])[
                0
            ], record_count

    return _with_error_status(iter_rows(), uri)


def _iter_blocks(
    content: bytes | None, uri: str | None, entry: int | None
) -> Iterator[tuple]:
    def iter_rows() -> Iterator[tuple]:
        validator = _CsvStructureValidator()
        first_record = 1
        validate_once = cache(lambda: _validate_csv(content, uri, entry))
        with _open(content, uri, entry) as stream:
            batches = _iter_record_batches(
                validator.follow(_iter_text_chunks(stream)), validate_once
            )
            header, *first_batch = next(batches, [""])
            for batch in filter(None, chain([first_batch], batches)):
                yield None, header, None, first_record, batch
                first_record += len(batch)
        status, record_count = validator.verdict()
        yield status, header, record_count, None, None

    return _with_error_status(iter_rows(), uri, None, None)
