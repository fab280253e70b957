"""Shared pieces: table access, document keys, and word hashes over Arrow text buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.session import run_folder

#: Bytes that separate words: blank, tab, line feed, vertical tab, form feed, return.
SEPARATORS = b" \t\n\x0b\x0c\r"

#: Texts are hashed in runs of about this many bytes, which bounds the memory of a task.
RUN_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}


#: Most texts that Spark hands to a Python task at once.
BATCH_ROWS = 1000

_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def hold_few_texts(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to `BATCH_ROWS` rows, if they are larger.

    Spark's default of 10,000 rows is meant for numbers. With whole documents it costs each
    Python worker, and the executor beside it, some hundred megabytes.
    """
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, BATCH_ROWS)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, for tasks that `hold_few_texts` at once."""
    hold_few_texts(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table in the shared checkpoint folder and read back.

    For loops: a checkpoint keeps the size estimates of its plan, which joins multiply from
    round to round until planning takes longer than the work. A table has its true size.
    """
    path = run_folder(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def free_names(df: DataFrame, count: int) -> list[str]:
    """Column names that ``df`` does not use, for columns that are only needed on the way."""
    taken = {c.lower() for c in df.columns}
    return [n for n in (f"_{i}" for i in range(len(taken) + count)) if n not in taken][:count]


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """16 bytes that stand for a row's id and text together.

    Rows that repeat both share a key, so they always get the same result. Unlike an id
    alone it tells apart different texts filed under one id, and unlike a row number it is
    the same each time a table is read.
    """
    parts = F.concat(F.coalesce(F.col(doc_id).cast("string"), F.lit("null")), F.lit("|"),
                     F.when(F.col(text).isNull(), "-").otherwise("+"),
                     F.coalesce(F.col(text), F.lit("")))
    return F.unhex(F.md5(parts))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    if fold:
        values[65:91] = values[97:123]
    return values


_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False
_VALUES = {False: _byte_values(False), True: _byte_values(True)}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < size:
        size = max(size, RUN_BYTES + 1)
        for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def _hash_run(data: np.ndarray, cuts: np.ndarray, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of ``data``; no word crosses a cut."""
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    word = _IS_WORD[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = word[:-1], word[1:]
    inner = cuts[(cuts > 0) & (cuts < len(data))]
    before[inner], after[inner - 1] = False, False
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[fold][data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, starts


def hash_words(data: np.ndarray, fold: bool = False) -> np.ndarray:
    """64-bit hashes of the words of one text given as UTF-8 bytes, in order.

    A word is a run of bytes other than `SEPARATORS`; ``fold`` ignores the case of A-Z.
    Long texts are worked off in runs that end between words.
    """
    if len(data) <= RUN_BYTES:
        return _hash_run(data, np.empty(0, np.int64), fold)[0]
    parts, at = [], 0
    while at < len(data):
        end = min(at + RUN_BYTES, len(data))
        while end < len(data) and _IS_WORD[data[end]]:
            gap = np.flatnonzero(~_IS_WORD[data[end:end + RUN_BYTES]])
            end = end + int(gap[0]) if len(gap) else min(end + RUN_BYTES, len(data))
        parts.append(_hash_run(data[at:end], np.empty(0, np.int64), fold)[0])
        at = end
    return np.concatenate(parts)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's bounds in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), bounds


def words_of_rows(column: pa.Array, fold: bool = False
                  ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of a text column in runs of rows: first row, hashes, and row bounds in them."""
    data, bounds = text_buffer(column)
    row, n = 0, len(column)
    while row < n:
        end = int(np.searchsorted(bounds, bounds[row] + RUN_BYTES, side="right")) - 1
        end = min(max(end, row + 1), n)
        if end == row + 1:
            hashes = hash_words(data[bounds[row]:bounds[end]], fold)
            yield row, hashes, np.array([0, len(hashes)])
        else:
            cuts = bounds[row:end + 1] - bounds[row]
            hashes, starts = _hash_run(data[bounds[row]:bounds[end]], cuts, fold)
            yield row, hashes, np.searchsorted(starts, cuts)
        row = end
