"""Token ids of a corpus in compact binary files of compressed planes.

A file holds the ids of consecutive documents.  Ids are cut into blocks of a fixed
size; each block is transposed into planes, one per bit or byte of the id, and
every plane is compressed with zstandard on its own, so that the high, nearly
constant planes take almost no room.  Layout, all numbers little-endian:

    magic 8 bytes | planes of all blocks | footer (zstandard) | footer length, 8 bytes

    footer: plane bits (1 or 8), block size, blocks, documents: 4 x uint64
            chunk index: for every block its first byte and ids, then its plane sizes: uint64 each
            doc_id int64 and number of ids uint64 of every document
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botscope.llm import share
from botscope.llm.storage import new_file, open_storage
from botscope.llm.texts import as_bytes, bound_batches, id_and_text, row_key
from botscope.session import fresh_path, written

MAGIC = b"idplane1"
BLOCK_IDS = 1 << 18
MAX_CACHED_WORDS = 1_200_000
MAX_CACHED_LENGTH = 64


def to_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Transpose ids (uint32) into rows of bytes, one row per bit (1) or byte (8) of the id."""
    if plane_bits == 8:
        return np.ascontiguousarray(ids.view(np.uint8).reshape(-1, 4).T)
    bits = np.unpackbits(ids.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits.T, axis=1, bitorder="little")


def from_planes(planes: list[bytes], n: int, plane_bits: int) -> np.ndarray:
    """The ids whose planes :func:`to_planes` made."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if plane_bits == 1:
        bits = np.unpackbits(rows, axis=1, count=n, bitorder="little")
        return np.packbits(bits.T, axis=1, bitorder="little").reshape(-1).view(np.uint32)
    return np.ascontiguousarray(rows.T).reshape(-1).view(np.uint32)


class PlaneWriter:
    """Appends the ids of documents to one open file."""

    def __init__(self, out, plane_bits: int = 8, block_ids: int = BLOCK_IDS):
        if plane_bits not in (1, 8):
            raise ValueError("planes hold one bit or one byte of each id")
        self.out, self.plane_bits, self.block_ids = out, plane_bits, block_ids
        self.pack = zstandard.ZstdCompressor(level=3).compress
        self.at, self.held, self.buffer = len(MAGIC), 0, []
        self.index, self.documents = [], []
        out.write(MAGIC)

    def add(self, doc_id: int, ids: bytes) -> None:
        self.documents.append((doc_id, len(ids) // 4))
        self.buffer.append(ids)
        self.held += len(ids)
        if self.held >= 4 * self.block_ids:
            self._flush(False)

    def _flush(self, rest: bool) -> None:
        ids = np.frombuffer(b"".join(self.buffer), np.uint32)
        whole = len(ids) if rest else len(ids) - len(ids) % self.block_ids
        for i in range(0, whole, self.block_ids):
            block = ids[i : min(i + self.block_ids, whole)]
            packed = [self.pack(p.tobytes()) for p in to_planes(block, self.plane_bits)]
            self.index += [self.at, len(block), *map(len, packed)]
            for p in packed:
                self.out.write(p)
            self.at += sum(map(len, packed))
        self.buffer = [ids[whole:].tobytes()]
        self.held = len(self.buffer[0])

    def close(self) -> None:
        self._flush(True)
        planes = 32 // self.plane_bits
        blocks = len(self.index) // (planes + 2)
        head = np.array([self.plane_bits, self.block_ids, blocks, len(self.documents), *self.index], np.uint64)
        footer = self.pack(head.tobytes() + np.array(self.documents, np.int64).tobytes())
        self.out.write(footer)
        self.out.write(len(footer).to_bytes(8, "little"))


def read_planes(file) -> tuple[list[tuple[int, int]], Iterator[np.ndarray]]:
    """The (doc_id, number of ids) of a file's documents, and its blocks of ids in order, read one by one."""
    unpack = zstandard.ZstdDecompressor().decompress
    size = file.size()
    length = int.from_bytes(file.read_at(8, size - 8), "little")
    footer = unpack(file.read_at(length, size - 8 - length))
    bits, _, blocks, documents = (int(x) for x in np.frombuffer(footer, np.uint64, 4))
    width = 32 // bits + 2
    index = np.frombuffer(footer, np.uint64, blocks * width, 32).reshape(blocks, width).astype(np.int64)
    table = np.frombuffer(footer, np.int64, documents * 2, 32 + 8 * blocks * width).reshape(documents, 2)

    def decoded() -> Iterator[np.ndarray]:
        for at, n, *sizes in index.tolist():
            data, planes = file.read_at(sum(sizes), at), []
            for s in sizes:
                planes.append(unpack(data[:s]))
                data = data[s:]
            yield from_planes(planes, n, bits)

    return [tuple(x) for x in table.tolist()], decoded()


class WordIds:
    """Ids of texts from a tokenizer that drops white space and case, looking each distinct word up once.

    A broadcast object is unpickled once in a worker process, so the tasks of a worker share its words.
    """

    def __init__(self, definition: str):
        self.definition = definition
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # special strings in a text are ordinary text
        self.known: dict[bytes, bytes] = {}
        self.mark = self._ids("\0")  # stands between words that are looked up together
        if len(self.mark) != 1:
            raise ValueError("the tokenizer has no single token for a null character")

    def __reduce__(self):
        return type(self), (self.definition,)

    def _ids(self, text: str) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, np.uint32)

    def _look_up(self, words: list[bytes]) -> None:
        """Add words without a null character to ``known``."""
        ids = self._ids(" \0 ".join([w.decode() for w in words]))
        ends = np.flatnonzero(ids == self.mark[0]).tolist()
        self.known.update(
            (w, ids[i:j].tobytes()) for w, i, j in zip(words, [0, *(e + 1 for e in ends)], [*ends, len(ids)], strict=True)
        )

    def encode(self, text: bytes) -> bytes:
        """Little-endian unsigned 32-bit ids of a whole text."""
        if b"\0" in text:
            return self._ids(text.decode()).tobytes()
        words, known = text.split(), self.known
        if len(known) > MAX_CACHED_WORDS:
            known.clear()
        new = {}
        for w in set(words).difference(known):
            # Case is dropped, and a comma or full stop after a letter is a token of its own.
            core, tail = w.lower(), b""
            if core[-1] in b",." and core[:-1].decode()[-1:].isalpha():
                core, tail = core[:-1], core[-1:]
            new[w] = core, tail
        if missing := {x for pair in new.values() for x in pair}.difference(known):
            self._look_up([*missing])
        for w, (core, tail) in new.items():
            known[w] = known[core] + known[tail] if tail else known[core]
        ids = b"".join(map(known.__getitem__, words))
        for w in missing.union(new):
            if len(w) > MAX_CACHED_LENGTH:
                del known[w]
        return ids


def write_token_ids(
    docs: DataFrame, tokenizer_path: str, folder: str | None = None, end_id: int = 2, plane_bits: int = 8
) -> DataFrame:
    """Tokenize every whole text and write the ids in ascending doc_id order as files of planes.

    The tokenizer must drop white space and case, and keep letters apart from punctuation.  Each document's ids are
    followed by ``end_id``; a null text is empty.  Documents are range-partitioned by
    id, each task writes one file, and rows that share an id are ordered by a hash of
    their text.  Returns the manifest (file, first_id, n_ids) of the files that count.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    folder = folder or fresh_path(spark, "token-ids")
    fs, at = open_storage(tokenizer_path)
    with fs.open_input_stream(at) as f:
        shared = share(spark, WordIds(f.read().decode()))  # a vocabulary: fixed size
    end = np.array([end_id], np.uint32).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = shared.value, TaskContext.get().partitionId()
        with new_file(folder, f"part-{part:05d}.ids") as (out, name):
            writer = PlaneWriter(out, plane_bits)
            for b in batches:
                ids = [i if i is not None else np.iinfo(np.int64).min for i in b.column("doc_id").to_pylist()]
                for doc_id, text in zip(ids, as_bytes(b.column("text")), strict=True):
                    writer.add(doc_id, words.encode(text) + end)
            writer.close()
        n = sum(k for _, k in writer.documents)
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([name]), pa.array([n])], ["part", "file", "n_ids"])

    ordered = id_and_text(docs).withColumn("key", row_key())
    ordered = ordered.repartitionByRange("doc_id", "key").sortWithinPartitions("doc_id", "key").drop("key")
    files = written(ordered.mapInArrow(write, "part long, file string, n_ids long"), "token-id-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id"), "n_ids")


def read_token_ids(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files of a manifest.

    ``start`` counts the ids of all documents before it.  Blocks are read one at a
    time, so a long document never has to fit in memory at once.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, start in zip(b.column("file").to_pylist(), b.column("first_id").to_pylist(), strict=True):
                fs, at = open_storage(name)
                with fs.open_input_file(at) as file:
                    documents, blocks = read_planes(file)
                    block, sums = np.empty(0, np.uint32), []
                    for _, left in documents:
                        crc = 0
                        while left:
                            if not len(block):
                                block = next(blocks)
                            crc = zlib.crc32(block[:left], crc)
                            taken = min(left, len(block))
                            block, left = block[taken:], left - taken
                        sums.append(crc)
                ids, lengths = np.array(documents, np.int64).reshape(-1, 2).T
                starts = start + np.cumsum(lengths) - lengths
                doc_ids = pa.array(ids, mask=ids == np.iinfo(np.int64).min)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(starts), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = manifest.select("file", "first_id").repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
