"""Byte-pair encoding with a segment tree, and decoding.

The merges of a word are found with a segment tree over the ranks of its
adjacent pairs: the root names the leftmost pair of the lowest rank, and each
merge updates a few leaves, so a word of n symbols takes O(n log n) however
long it is. Distinct words are encoded once and kept in a bounded cache.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelab.llm.tables import read_corpus_table, small_batches

#: The split of a chunk without white space into words, as the vocabulary file states it.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Separators that str.split takes for white space and Unicode does not.
CONTROL_SEPARATORS = "\x1c\x1d\x1e\x1f"
WHITE_SPACE = regex.compile(r"\p{White_Space}+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class PairTree:
    """Segment tree over the ranks of the adjacent pairs of one word.

    Each node holds the least of the numbers rank * 2**32 + place below it, so
    the root names the leftmost pair of the lowest rank.
    """

    NONE = 1 << 62

    def __init__(self, leaves: list[int]) -> None:
        half = self.half = 1 << (len(leaves) - 1).bit_length()
        nodes = self.nodes = [self.NONE] * half + leaves + [self.NONE] * (half - len(leaves))
        for node in range(half - 1, 0, -1):
            left, right = nodes[2 * node], nodes[2 * node + 1]
            nodes[node] = left if left < right else right

    def set(self, place: int, leaf: int) -> None:
        """Change one leaf and the nodes above it."""
        nodes, node = self.nodes, place + self.half
        nodes[node] = leaf
        while node > 1:
            other = nodes[node ^ 1]
            node >>= 1
            leaf = other if other < leaf else leaf
            if nodes[node] == leaf:
                return
            nodes[node] = leaf


class WordEncoder(dict):
    """Chunks without white space, mapped to their token ids (as bytes).

    A dictionary that encodes a missing chunk when it is first asked for. At
    most ``keep`` chunks of up to 64 characters stay.
    """

    def __init__(self, vocabulary: dict, keep: int = 300_000) -> None:
        super().__init__()
        model = vocabulary["model"]
        ids, end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.tokens = {i: token for token, i in ids.items()}
        self.plain = [ids.get(letter, -1) for letter in byte_letters()]
        self.final = [ids.get(letter + end, -1) for letter in byte_letters()]
        #: By pair of ids: the rank of the merge, and by rank: the id it makes.
        self.ranks: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[ids[a], ids[b]] = rank << 32
            self.made.append(ids[a + b])
        self.special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        self.tokens |= {i: token for token, i in self.special.items()}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.keep = keep

    def merge(self, word: str) -> list[int]:
        """The token ids of one word."""
        data = word.encode("utf-8")
        symbols = [self.plain[b] for b in data]
        symbols[-1] = self.final[data[-1]]
        n = len(symbols)
        if n == 1:
            return symbols
        rank, none = self.ranks.get, PairTree.NONE
        tree = PairTree([rank((symbols[i], symbols[i + 1]), none) + i for i in range(n - 1)])
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        while tree.nodes[1] < none:
            lowest = tree.nodes[1]
            place = lowest & 0xFFFFFFFF
            gone = after[place]
            symbols[place], symbols[gone] = self.made[lowest >> 32], -1
            follower = after[place] = after[gone]
            if follower < 0:
                tree.set(place, none)
            else:
                tree.set(gone, none)
                before[follower] = place
                tree.set(place, rank((symbols[place], symbols[follower]), none) + place)
            leader = before[place]
            if leader >= 0:
                tree.set(leader, rank((symbols[leader], symbols[place]), none) + leader)
        return [s for s in symbols if s >= 0]

    def __missing__(self, chunk: str) -> bytes:
        words = [chunk] if chunk.isalpha() else WORDS.findall(chunk)
        found = array("I", self.merge(chunk)).tobytes() if len(words) == 1 else b"".join([self[w] for w in words])
        if len(chunk) <= 64:
            if len(self) >= self.keep:
                self.clear()
            self[chunk] = found
        return found

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as little-endian unsigned 32-bit integers."""
        parts: list[bytes] = []
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                parts.append(self.special[part].to_bytes(4, "little"))
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            plain = not any(c in part for c in CONTROL_SEPARATORS)
            parts.extend(map(self.__getitem__, part.split() if plain else filter(None, WHITE_SPACE.split(part))))
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids`` with single spaces between them."""
        return " ".join(map(self.tokens.__getitem__, array("I", ids)))


_LOADED: dict[str, WordEncoder] = {}


def loaded_encoder(name: str) -> WordEncoder:
    """The encoder of a vocabulary file that Spark has sent to this executor, read once per Python worker."""
    if name not in _LOADED:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            _LOADED[name] = WordEncoder(json.load(file))
    return _LOADED[name]


def encode_texts(texts: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with a word-level byte-pair vocabulary and decode it again.

    Returns the id, ``ids`` (the token ids as little-endian unsigned 32-bit
    integers) and ``decoded``, one row per input row. Null and empty texts
    have no tokens and decode to an empty text. Strings of special tokens in a
    text become those tokens. Decoding joins the tokens with single spaces, as
    a vocabulary without a decoder does. Other columns are not read.
    """
    spark = texts.sparkSession
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded_encoder(name)
        for batch in small_batches(batches):
            ids = [encoder.encode(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())], names=["id", "ids", "decoded"]
            )

    kind = texts.schema[id_col].dataType.simpleString()
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(read_corpus_table(spark, tables_dir, "documents"), vocabulary)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
