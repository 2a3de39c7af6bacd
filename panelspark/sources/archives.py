"""Read CSV files from zip archives.

Spark has no zip reader, so a thin `mapInArrow` step expands each archive into rows; everything downstream
uses the DataFrame API. The data member is the first one whose name ends in ".csv". Large members are streamed
in bounded batches and never fully decompressed in memory. All columns except `zip_bytes` are passed through.
"""

import csv
import io
import lzma
import sys
import zipfile
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice, zip_longest
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Required bulk file columns, mapped to their warehouse names.
REQUIRED_COLUMNS = {
    "Area": "area",
    "Item": "item",
    "Year": "year_label",
    "Value": "value_text",
}
# Maximum number of archive IDs to broadcast. Larger selections use a fixed-size hash filter.
MAX_BROADCAST_IDS = 200_000

_FILTER_CELLS = 1 << 23
_BATCH_ROWS = 10_000
# Members up to this size are decompressed once, into memory.
_SMALL_MEMBER_BYTES = 64 << 20
# Errors raised by zipfile for truncated, corrupt or encrypted input, or unsupported compression methods.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

_METADATA_SCHEMA = pa.schema(
    {
        "status": pa.string(),
        "member_count": pa.int32(),
        "member_name": pa.string(),
        "header": pa.list_(pa.string()),
        "data_lines": pa.int64(),
    }
)
_VALUE_COUNTS_SCHEMA = pa.schema(
    {
        "column_position": pa.int32(),
        "column_name": pa.string(),
        "text": pa.string(),
        "lines": pa.int64(),
    }
)
_FIELDS_SCHEMA = pa.schema(dict.fromkeys(REQUIRED_COLUMNS.values(), pa.string()))
_LINE_SCHEMA = pa.schema(
    [("line_index", pa.int64()), *_FIELDS_SCHEMA, ("status", pa.string())]
)


class _Archive(NamedTuple):
    """Archive metadata and a factory that opens a new stream over the data member."""

    status: str
    member_count: int | None = None
    member_name: str | None = None
    header: list[str] | None = None
    stream: Callable[[], BinaryIO] = io.BytesIO


def read_archive_headers(archives: DataFrame, count_lines: bool = False) -> DataFrame:
    """Return one row per archive with its `status`, `member_count`, `member_name` and `header`.

    `data_lines` requires a full scan, so it is null unless `count_lines` is set.
    """
    return _flat_map_archives(
        archives, partial(_describe_archive, count_lines=count_lines), _METADATA_SCHEMA
    )


def count_archive_values(archives: DataFrame) -> DataFrame:
    """Return the distinct values (`text`) and their counts (`lines`) for every column, regardless of the header.

    Large members are counted in chunks, so a value may appear more than once. Every column gets at least one
    row, even if there are no data lines.
    """
    return _flat_map_archives(archives, _count_values, _VALUE_COUNTS_SCHEMA)


def archive_lines(archives: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return the lines of the archives whose `archive_id` is in `chosen`, joined with the columns of `chosen`.

    Every archive emits a line 0 containing only its `status`. Valid archives also emit the required fields of
    their data lines, with empty fields as null. Archives are filtered in the scan stage and never shuffled.
    """
    contents = archives.select("archive_id", "zip_bytes")
    chosen_head = chosen.limit(MAX_BROADCAST_IDS + 1).toArrow()
    if len(chosen_head) <= MAX_BROADCAST_IDS:
        broadcast_df = F.broadcast(
            chosen.sparkSession.createDataFrame(chosen_head, chosen.schema)
        )
        return _flat_map_archives(
            contents.join(broadcast_df, "archive_id"), _read_lines, _LINE_SCHEMA
        )
    bucket = F.pmod(F.xxhash64("archive_id"), F.lit(_FILTER_CELLS)).alias("cell")
    candidates = contents.select("*", bucket).join(
        F.broadcast(chosen.select(bucket).distinct()), "cell", "left_semi"
    )
    return _flat_map_archives(candidates.drop("cell"), _read_lines, _LINE_SCHEMA).join(
        chosen, "archive_id"
    )


def _flat_map_archives(
    archives: DataFrame,
    read_fn: Callable[[_Archive], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Expand each archive into the rows produced by `read_fn`, combining small outputs into larger batches."""

    def build_output_batch(
        batch: pa.RecordBatch, chunks: list[tuple[int, pa.RecordBatch]]
    ) -> pa.RecordBatch:
        row_indices, outputs = zip(*chunks, strict=True)
        passthrough = batch.drop_columns("zip_bytes").take(
            np.repeat(row_indices, list(map(len, outputs)))
        )
        return pa.record_batch(
            passthrough.columns + pa.concat_batches(outputs).columns,
            passthrough.column_names + schema.names,
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            chunks, row_count = [], 0
            for row_index, content in enumerate(batch["zip_bytes"]):
                for chunk in read_fn(_open_archive(content.as_py() or b"")):
                    chunks.append((row_index, chunk))
                    if (row_count := row_count + len(chunk)) >= _BATCH_ROWS:
                        yield build_output_batch(batch, chunks)
                        chunks, row_count = [], 0
            if chunks:
                yield build_output_batch(batch, chunks)

    return archives.mapInArrow(
        process_partition,
        StructType([*archives.drop("zip_bytes").schema, *from_arrow_schema(schema)]),
    )


def _describe_archive(archive: _Archive, count_lines: bool) -> Iterator[pa.RecordBatch]:
    data_lines = (
        sum(1 for _ in _read_csv_records(archive.stream, 1))
        if count_lines and archive.member_name
        else None
    )
    return _to_record_batches([(*archive[:-1], data_lines)], _METADATA_SCHEMA)


def _count_values(archive: _Archive) -> Iterator[pa.RecordBatch]:
    columns = list(enumerate(archive.header or [], start=1))
    records = _read_csv_records(archive.stream, 1)
    yield from _to_record_batches(
        [(*column, "", 0) for column in columns], _VALUE_COUNTS_SCHEMA
    )
    while chunk := list(islice(records, _BATCH_ROWS)):
        column_counts = zip(
            columns, map(Counter, zip_longest(*chunk, fillvalue="")), strict=False
        )
        yield from _to_record_batches(
            [
                (*column, *entry)
                for column, counts in column_counts
                for entry in counts.items()
            ],
            _VALUE_COUNTS_SCHEMA,
        )


def _read_lines(archive: _Archive) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_pylist(
        [{"line_index": 0, "status": archive.status}], _LINE_SCHEMA
    )
    rows_read = 0
    for batch in _read_required_fields(archive) if archive.status == "ok" else ():
        line_indices = rows_read + 1 + np.arange(len(batch))
        rows_read = rows_read + len(batch)
        yield pa.record_batch(
            [line_indices, *batch.columns, pa.nulls(len(batch), pa.string())],
            schema=_LINE_SCHEMA,
        )


def _read_required_fields(archive: _Archive) -> Iterator[pa.RecordBatch]:
    """Read the required columns with Arrow, resuming with a lenient parser if a row has too few or too many fields."""
    convert_options = arrow_csv.ConvertOptions(
        include_columns=list(REQUIRED_COLUMNS),
        column_types=dict.fromkeys(REQUIRED_COLUMNS, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
    )
    read_options = arrow_csv.ReadOptions(encoding="latin-1", use_threads=False)
    parse_options, rows_read = arrow_csv.ParseOptions(newlines_in_values=True), 0
    try:
        with arrow_csv.open_csv(
            archive.stream(), read_options, parse_options, convert_options
        ) as reader:
            for batch in reader:
                rows_read += len(batch)
                yield batch
    except (pa.ArrowInvalid, pa.ArrowKeyError):
        column_indices = list(map(archive.header.index, REQUIRED_COLUMNS))
        padding = [""] * len(archive.header)
        padded = (
            record + padding
            for record in _read_csv_records(archive.stream, 1 + rows_read)
        )
        yield from _to_record_batches(
            ([record[index] or None for index in column_indices] for record in padded),
            _FIELDS_SCHEMA,
        )


def _to_record_batches(
    rows: Iterable[Iterable], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    row_iter = iter(rows)
    while chunk := list(islice(row_iter, _BATCH_ROWS)):
        yield pa.record_batch(list(map(list, zip(*chunk, strict=True))), schema=schema)


def _read_csv_records(
    open_stream: Callable[[], BinaryIO], skip_rows: int = 0
) -> Iterator[list[str]]:
    """Iterate over a member's CSV records, ignoring empty lines. The header counts as the first record."""
    text = io.TextIOWrapper(open_stream(), encoding="latin-1", newline="")
    return islice(filter(None, csv.reader(text)), skip_rows, None)


def _open_archive(content: bytes) -> _Archive:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = archive.infolist()
        member = next(
            (info for info in members if info.filename.endswith(".csv")), None
        )
        if member is None:
            return _Archive("no_csv", len(members))
        open_stream = _verify_member(archive, member)
    except _CORRUPT_ARCHIVE_ERRORS:
        return _Archive("unreadable")
    header = next(_read_csv_records(open_stream), [])
    status = "ok" if REQUIRED_COLUMNS.keys() <= set(header) else "missing_columns"
    return _Archive(status, len(members), member.filename, header, open_stream)


def _verify_member(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Callable[[], BinaryIO]:
    """Return a stream factory, verifying the checksum first so a corrupt archive never yields partial output."""
    if member.file_size <= _SMALL_MEMBER_BYTES:
        return partial(io.BytesIO, archive.read(member))
    with archive.open(member) as stream:
        while stream.read(1 << 20):
            pass
    return partial(archive.open, member)
