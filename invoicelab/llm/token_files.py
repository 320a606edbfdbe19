"""Token files in which every token can be read on its own.

A token id is cut into chunks of eight bits. The lowest chunks of all tokens
stand in one level; tokens with more have their next chunk in the level above,
and so on. A bit per chunk says whether it goes on, and the number of such
bits before each word of 64 tells where. So token i is found with one lookup a
level, frequent tokens with small ids take little more than a byte, and
nothing has to be unpacked first.

A file holds whole documents, all numbers little-endian and each section
padded to eight bytes: the mark, 8 numbers (documents, tokens, the file's
place in the order of files as two numbers, and the size of each of four
levels), the documents' ids, which of them are known, where each document
starts, and the levels: chunks, bits, and counts of bits.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from invoicelab.llm.bpe import CONTROL_SEPARATORS, WHITE_SPACE, byte_letters
from invoicelab.llm.tables import checkpointed, read_corpus_table, small_batches
from invoicelab.session import shared_dir

MARK = b"TOKENS 1"
LEVELS = 4


#: Letters up to U+00FF as byte-level vocabularies spell them. They are single characters in every normal form.
_SPELLED = {code: "".join(byte_letters()[b] for b in chr(code).encode("utf-8")) for code in range(256)}


def _is_western(text: str) -> bool:
    return text.isascii() or max(text) <= "\xff"


class ChunkEncoder(dict):
    """Stretches of text without white space, mapped to the ids the tokenizers library gives them.

    For byte-level vocabularies that drop white space, lower-case and never
    merge words. At most ``keep`` stretches of up to 64 characters stay
    between calls.
    """

    def __init__(self, vocabulary: str, keep: int = 1_000_000) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keep = keep

    def _learn(self, stretches: set[str]) -> None:
        new = stretches - self.keys()
        # Plain words need no splitting and go straight to the model.
        words = {s for s in new if s.isalpha() and _is_western(s)}
        merge = self.tokenizer.model.tokenize
        self.update({w: array("I", [t.id for t in merge(w.lower().translate(_SPELLED))]).tobytes() for w in words})
        others = list(new - words)
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.update({s: array("I", e.ids).tobytes() for s, e in zip(others, found, strict=True)})

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [WHITE_SPACE.split(t) if any(c in t for c in CONTROL_SEPARATORS) else t.split() for t in (t or "" for t in texts)]
        new = set().union(*split) - self.keys() - {""}
        # A word and the mark behind it are always tokens of their own, so that each is learned once.
        marked = {s for s in new if s[-1] in ".,;:!?" and s[:-1].isalnum() and _is_western(s)}
        self._learn((new - marked) | {s[:-1] for s in marked} | {s[-1] for s in marked})
        self.update({s: self[s[:-1]] + self[s[-1]] for s in marked})
        self[""] = b""
        ids = [b"".join(map(self.__getitem__, s)) for s in split]
        if len(self) > self.keep:
            self.clear()
        for stretch in [s for s in new if len(s) > 64]:
            self.pop(stretch, None)
        return ids


_LOADED: dict[str, ChunkEncoder] = {}


def loaded_encoder(name: str) -> ChunkEncoder:
    """The encoder of a vocabulary file that Spark has sent to this executor; one per Python worker, with what it has learned."""
    if name not in _LOADED:
        _LOADED[name] = ChunkEncoder(SparkFiles.get(name))
    return _LOADED[name]


def _padded(data: np.ndarray) -> bytes:
    raw = data.tobytes()
    return raw + bytes(-len(raw) % 8)


def token_file(doc_ids: list[int | None], documents: list[bytes], place: tuple[int, int]) -> bytes:
    """The bytes of a file with these documents' ids (unsigned 32-bit integers)."""
    rest = np.frombuffer(b"".join(documents), "<u4")
    starts = np.cumsum([0, *(len(d) // 4 for d in documents)], dtype="<i8")
    sizes, sections = [], []
    while len(sizes) < LEVELS:
        sizes.append(len(rest))
        more = rest >= 256
        bits = np.packbits(more, bitorder="little")
        words = np.pad(bits, (0, -len(bits) % 8)).view("<u8")
        counts = np.cumsum(np.bitwise_count(words), dtype="<u4") - np.bitwise_count(words)
        sections += [rest.astype(np.uint8), words, counts.astype("<u4")]
        rest = rest[more] >> 8
    known = np.packbits([i is not None for i in doc_ids], bitorder="little")
    head = np.array([len(documents), starts[-1], *place, *sizes], "<i8")
    return MARK + b"".join(map(_padded, [head, np.array([i or 0 for i in doc_ids], "<i8"), known, starts, *sections]))


class TokenFile:
    """The documents and tokens of one file, read in place."""

    def __init__(self, data: bytes) -> None:
        if data[: len(MARK)] != MARK:
            raise ValueError("not a token file")
        self.data, self.at = data, len(MARK)
        n_docs, self.n_tokens, task, part, *sizes = self._next("<i8", 4 + LEVELS).tolist()
        self.place = task, part
        ids = self._next("<i8", n_docs).tolist()
        known = np.unpackbits(self._next("u1", -(-n_docs // 8)), count=n_docs, bitorder="little")
        self.doc_ids = [i if k else None for i, k in zip(ids, known, strict=True)]
        self.starts = self._next("<i8", n_docs + 1)
        self.levels = [(self._next("u1", n), self._next("<u8", -(-n // 64)), self._next("<u4", -(-n // 64))) for n in sizes]

    def _next(self, kind: str, count: int) -> np.ndarray:
        found = np.frombuffer(self.data, kind, count, self.at)
        self.at += found.nbytes + -found.nbytes % 8
        return found

    def tokens(self, places: np.ndarray) -> np.ndarray:
        """The ids at any places of the file, in the order asked for."""
        places, rows = np.asarray(places, np.int64), np.arange(len(places))
        ids = np.zeros(len(places), "<u4")
        for level, (chunks, words, counts) in enumerate(self.levels):
            ids[rows] |= chunks[places].astype("<u4") << np.uint32(8 * level)
            word, bit = words[places >> 6], (places & 63).astype(np.uint64)
            more = (word >> bit & np.uint64(1)).astype(bool)
            if not more.any():
                break
            before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            places, rows = (counts[places >> 6] + before.astype(np.int64))[more], rows[more]
        return ids

    def document(self, number: int) -> np.ndarray:
        """The ids of one document."""
        return self.tokens(np.arange(self.starts[number], self.starts[number + 1]))


def write_token_files(
    docs: DataFrame,
    vocabulary: str,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 1,
    file_tokens: int = 1 << 24,
) -> None:
    """Encode every text and write the ids to token files in the new folder ``path``, by ascending document id.

    Each document ends with ``end_id``; null and empty texts are that one id.
    Ids of documents are whole numbers; null ones come first, and rows equal in
    their id are documents of their own, in any order. Files are closed at
    ``file_tokens`` tokens; a longer document has a file of its own. Other
    columns are not read.

    Files are written by Spark's text writer, a file a row, to any storage that
    Spark can reach; it adds a line end, which readers leave aside. A task that
    is run again replaces what its first attempt wrote.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name, end = os.path.basename(vocabulary), end_id.to_bytes(4, "little")

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded_encoder(name)
        task, part, ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in small_batches(batches):
            for doc_id, found in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True):
                if held and size + len(found) // 4 >= file_tokens:
                    yield pa.RecordBatch.from_arrays([pa.array([token_file(ids, held, (task, part))], pa.binary())], names=["file"])
                    part, ids, held, size = part + 1, [], [], 0
                ids.append(doc_id), held.append(found + end)
                size += len(found) // 4 + 1
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([token_file(ids, held, (task, part))], pa.binary())], names=["file"])

    # Texts are put in order before they are encoded: finding the ranges reads the rows once more.
    # The last key splits any number of rows that are equal in all else.
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("id", "row").sortWithinPartitions("id", "row").select("id", "text")
    made = ordered.mapInArrow(files, "file binary").select(F.col("file").cast("string"))
    made.write.option("maxRecordsPerFile", 1).option("compression", "none").text(path)


def read_token_files(spark: SparkSession, path: str, **columns: Column) -> DataFrame:
    """Every document of the token files in a folder.

    Returns ``doc_id``, ``start`` (the tokens of all documents before it) and
    ``columns``, which are worked out from ``ids`` (unsigned 32-bit integers,
    little-endian); by default the ids themselves.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer())
                for first in range(0, len(file.doc_ids), 500):
                    last = min(first + 500, len(file.doc_ids))
                    edges = file.starts[first : last + 1]
                    ids = file.tokens(np.arange(edges[0], edges[-1])).tobytes()
                    parts = [ids[4 * (a - edges[0]) : 4 * (b - edges[0])] for a, b in zip(edges, edges[1:], strict=False)]
                    arrays = [pa.array(file.doc_ids[first:last], pa.int64()), pa.array(edges[:-1]), pa.array(parts, pa.binary())]
                    places = [pa.repeat(pa.scalar(p, pa.int64()), last - first) for p in file.place]
                    yield pa.RecordBatch.from_arrays([*places, *arrays], names=["task", "part", "doc_id", "start", "ids"])

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [TokenFile(content.as_buffer()) for content in batch.column(0)]
            columns = [[h.place[0] for h in heads], [h.place[1] for h in heads], [h.n_tokens for h in heads]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["task", "part", "tokens"])

    found = spark.read.format("binaryFile").load(path).select("content")
    # One small row per file.
    in_order = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    files = checkpointed(found.mapInArrow(sizes, "task long, part long, tokens long"))
    before = files.select("task", "part", F.coalesce(F.sum("tokens").over(in_order), F.lit(0)).alias("before"))
    documents = found.mapInArrow(read, "task long, part long, doc_id long, start long, ids binary")
    columns = columns or {"ids": F.col("ids")}
    measured = documents.select("task", "part", "doc_id", "start", *(c.alias(name) for name, c in columns.items()))
    return measured.join(before, ["task", "part"]).select("doc_id", (F.col("start") + F.col("before")).alias("start"), *columns)


def stored_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files; return where each one's tokens lie in them, with a checksum."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(read_corpus_table(spark, tables_dir, "documents"), vocabulary, path)
    return read_token_files(spark, path, n_tokens=(F.octet_length("ids") / 4).cast("long"), ids_crc32=F.crc32("ids"))
