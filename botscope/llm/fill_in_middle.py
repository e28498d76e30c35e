"""Fill-in-the-middle training texts: a document's middle moves to its end, behind sentinels.

The segments are never copied into a new order.  Sentinels are put in front of the
three segments of a buffer, and neighbouring blocks then change places by a rotation:
both blocks are reversed, then the two together.  A rotation back and the removal of
the sentinels give the document again, to the byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from botscope.llm.texts import as_bytes, bound_batches, id_and_text

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True

COLUMNS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class Split(NamedTuple):
    """A document after the transformation; sizes of segments are in characters, None where the text is plain."""

    units: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: bytes


def rotate(block: np.ndarray, by: int) -> None:
    """Exchange the first ``by`` bytes of a block with the rest, in place, by three reversals."""
    for part in (block[:by], block[by:], block):
        part[:] = part[::-1]


def _unit_starts(text: np.ndarray) -> np.ndarray:
    """Where the units of a UTF-8 text start: a run of the letters A-Z and a-z, or any other single character."""
    letter = IS_LETTER[text]
    starts = (text & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def _characters(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def split_text(doc_id: int | None, text: bytes, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> Split:
    """Transform one text; the hash of ``seed`` and ``doc_id`` sets the cuts and the form.

    ``psm`` puts the suffix before the middle, ``spm`` puts it before the prefix as well.
    ``plain`` leaves a text as it is: an empty one, one that holds a sentinel, and the given share of the others.
    """
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, is_plain, is_suffix_first = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    data = np.frombuffer(text, np.uint8)
    starts = _unit_starts(data)
    n = len(starts)
    if not text or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)) or is_plain % 100 >= 100 - plain_percent:
        return Split(n, "plain", None, None, text)
    low, high = (int(starts[u]) if u < n else len(text) for u in sorted((one % (n + 1), two % (n + 1))))
    sizes = _characters(data[:low]), _characters(data[low:high])

    buffer = bytearray(text)
    for at, sentinel in ((high, SUFFIX), (low, MIDDLE), (0, PREFIX)):  # from the back, so that no cut moves
        buffer[at:at] = sentinel
    middle_at, suffix_at = low + len(PREFIX), high + len(PREFIX) + len(MIDDLE)
    form = "spm" if is_suffix_first % 100 < suffix_first_percent else "psm"
    first = 0 if form == "spm" else middle_at
    rotate(np.frombuffer(buffer, np.uint8)[first:], suffix_at - first)
    return Split(n, form, *sizes, bytes(buffer))


def restore_text(output: bytes, form: str) -> bytes:
    """The text that :func:`split_text` turned into ``output``."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    # The suffix, wherever it stands, goes back to the end.
    first, end = (0, output.index(PREFIX)) if form == "spm" else (output.index(SUFFIX), output.index(MIDDLE))
    rotate(np.frombuffer(buffer, np.uint8)[first:], end - first)
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(sentinel)
        del buffer[at : at + len(sentinel)]
    return bytes(buffer)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every document.

    ``n`` counts the units between which a text can be cut.  A null text is empty, a null
    id is hashed as an empty one, rows that share an id are cut by the same hash, an empty
    table gives no rows, and further columns are ignored.
    """
    bound_batches(docs.sparkSession)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column("doc_id")
            rows = [
                split_text(i, t, seed, plain_percent, suffix_first_percent)
                for i, t in zip(ids.to_pylist(), as_bytes(b.column("text")), strict=True)
            ]
            units, forms, prefixes, middles, outputs = zip(*rows, strict=True) if rows else ([],) * 5
            sizes = [pa.array(x, pa.int64()) for x in (prefixes, middles)]
            columns = [ids, pa.array(units, pa.int64()), pa.array(forms, pa.string()), *sizes, pa.array(outputs, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return id_and_text(docs).mapInArrow(split, COLUMNS)


def restore(transformed: DataFrame) -> DataFrame:
    """``transformed`` with a column ``restored``: the exact text, rebuilt from ``output`` and ``form`` alone."""

    def rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            pairs = zip(as_bytes(b.column("output")), b.column("form").to_pylist(), strict=True)
            yield b.append_column("restored", pa.array([restore_text(o, f) for o, f in pairs], pa.string()))

    bound_batches(transformed.sparkSession)
    return transformed.mapInArrow(rebuilt, StructType([*transformed.schema, StructField("restored", StringType())]))
