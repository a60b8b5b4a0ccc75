"""Per-file CSV parsing run inside Spark tasks.

This module depends only on the standard library and pandas and is shipped to
executors by value, so tasks can parse files without the package installed there.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

STATUS_OK, STATUS_EMPTY, STATUS_FAILED = "ok", "empty", "failed"

# Read after a file's own lines, to see that its last record has ended.
LAST_LINE = "\x00end of file"

# Rows emitted per Arrow batch.
BATCH_ROWS = 10_000

COLUMNS = ["path", "record_no", "status", "rows", "names", "fields"]


def _clean(value: str) -> str | None:
    v = value.strip()
    return None if v in ("", "NA") else v


def parse_csv_text(text: str | None) -> tuple[str, list[str] | None, list[list[str | None]]]:
    """Parse one export file: (status, header names, records).

    The first line is the header; double-quoted fields may hold commas, line breaks
    and doubled quotes; fields are trimmed and empty or ``NA`` become null. A quote
    that never closes, or a record whose field count differs from the header's,
    fails the whole file.
    """
    if not text:
        return STATUS_EMPTY, None, []
    csv.field_size_limit(sys.maxsize)  # a remark may be of any length
    lines = itertools.chain(io.StringIO(text, newline=""), ["\n", LAST_LINE])
    rows = [r for r in csv.reader(lines) if r]
    if rows.pop() != [LAST_LINE]:  # swallowed by a quote that never closes
        return STATUS_FAILED, None, []
    if not rows:
        return STATUS_EMPTY, None, []
    header = [h.strip() for h in rows[0]]
    records = rows[1:]
    if any(len(r) != len(header) for r in records):
        return STATUS_FAILED, header, []
    if not records:
        return STATUS_EMPTY, header, []
    return STATUS_OK, header, [[_clean(v) for v in r] for r in records]


def unique_lower(names: list[str]) -> list[str]:
    seen, out = set(), []
    for n in names:
        key = n.lower()
        out.append(key if key not in seen else f"{key}__dup{len(out)}")
        seen.add(key)
    return out


def parse_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: one header row per file (record_no 0), then its records."""
    buf: list[tuple] = []

    def flush():
        frame = pd.DataFrame(buf, columns=COLUMNS)
        buf.clear()
        return frame

    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            status, header, records = parse_csv_text(content)
            names = unique_lower(header) if header else None
            buf.append((path, 0, status, len(records), names, None))
            for i, rec in enumerate(records, start=1):
                buf.append((path, i, None, None, None, rec))
                if len(buf) >= BATCH_ROWS:
                    yield flush()
        if len(buf) >= BATCH_ROWS:
            yield flush()
    if buf:
        yield flush()


cloudpickle.register_pickle_by_value(sys.modules[__name__])
