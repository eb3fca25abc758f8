"""Pack tokenised documents into training sequences of bounded length by vector best fit.

Texts become ids of a byte-level byte-pair vocabulary, ended by a separator id.  A document longer than a sequence is
cut into full pieces behind one shorter first piece; only the pieces' lengths are packed.  Every sequence has three
residual capacities: tokens, documents and attention cost (the sum of squared piece lengths).  Pieces go, longest
first, to the open sequence that keeps the smallest weighted residual norm under every constraint.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.llm.batches import keyed_texts, result_schema, rows_of_text, schema_with
from funnelcake.llm.merging import MergeTable, WordMemory, cut_words, merge_words
from funnelcake.session import ensure_checkpoint_dir

# The split of byte-level vocabularies: English endings, words, numbers, other signs, white space.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE_IN_SPACES = regex.compile(r"\s (?:\s|$)")
PIECES_PER_GROUP = 40_000


class ByteCodec:
    """Ids of a byte-level vocabulary file, equal to those of the library the file is made for."""

    def __init__(self, vocabulary_path: str):
        with open(vocabulary_path, encoding="utf-8") as file:
            model = json.load(file)
        ids = model["model"]["vocab"]
        pairs = [tuple(pair) if isinstance(pair, list) else tuple(pair.split(" ")) for pair in model["model"]["merges"]]
        self.special = {token["content"]: token["id"] for token in model["added_tokens"]}
        self.any_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # The vocabulary writes printable bytes as their own character and the others as characters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self.by_byte = np.array([ids[chr(b if b in printable else next(others))] for b in range(256)], np.int32)
        self.merges = MergeTable(np.array([ids[a] for a, _ in pairs]), np.array([ids[b] for _, b in pairs]),
                                 np.arange(len(pairs)), np.array([ids[a + b] for a, b in pairs]))
        self.memory = WordMemory(self.encode_words)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word; a word may hold several parts, which are merged apart from each other."""
        parts, owner = [], []
        for at, word in enumerate(words):
            found = [word] if word[1:].isalpha() and word[0] == " " else PARTS.findall(word)
            parts += found
            owner.append(len(found))
        encoded = [part.encode("utf-8", "replace") for part in parts]
        ids, counts = merge_words(self.by_byte[np.frombuffer(b"".join(encoded), np.uint8)],
                                  list(map(len, encoded)), self.merges)
        ends = np.concatenate(([0], np.cumsum(counts)))[np.concatenate(([0], np.cumsum(owner)))]
        cut = cut_words(ids, np.diff(ends))
        for word in self.special.keys() & set(words):
            cut[words.index(word)] = np.array([self.special[word]], "<u4").tobytes()
        return cut

    def words(self, text: str) -> list[str]:
        """Cut a text where no part reaches over: before single spaces, else at every part."""
        if self.any_special and self.any_special.search(text):
            return [word for piece in self.any_special.split(text) if piece
                    for word in ([piece] if piece in self.special else self.words(piece))]
        if SPACE_IN_SPACES.search(text):
            return PARTS.findall(text)
        first, *others = text.split(" ")
        return [first, *(" " + word for word in others)] if first else [" " + word for word in others]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        return self.memory.encode([self.words(text) for text in texts])


@lru_cache(maxsize=2)
def byte_codec(vocabulary_path: str) -> ByteCodec:
    """The codec of a vocabulary file, built once in each worker process."""
    return ByteCodec(vocabulary_path)


def token_pieces(documents: DataFrame, vocabulary_path: str, max_tokens: int = 2048, separator: int = 0,
                 keep_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts and cut them into pieces of at most ``max_tokens``, one row per piece.

    NULL is tokenised as the empty text, which leaves one piece with the separator alone.  ``ids_crc32`` is the
    checksum of the piece's ids as little-endian unsigned 32-bit numbers; ``ids`` holds the ids if ``keep_ids``.
    """
    keyed = keyed_texts(documents, id_col, text_col)
    schema = result_schema(keyed, "piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids)
    end = np.array([separator], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_codec(vocabulary_path)
        for batch in batches:
            for first, texts in rows_of_text(batch):
                rows, owner = [], []
                for at, ids in enumerate(codec.encode(texts)):
                    ids += end
                    size = len(ids) // 4
                    short = size % max_tokens
                    starts = [0] * (short > 0) + list(range(short, size, max_tokens))
                    for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], size])):
                        rows.append((piece, start, stop - start, ids[4 * start:4 * stop]))
                        owner.append(first + at)
                piece, start, length, data = zip(*rows)
                columns = [batch.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()),
                           pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                           pa.array(map(zlib.crc32, data), pa.int64())]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *length]), pa.int32()),
                                                            pa.array(np.frombuffer(b"".join(data), "<i4"))))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32",
                                                                 "ids"][:len(columns)])

    return keyed.mapInArrow(cut, schema)


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds; ``weights`` set how much each residual counts when a sequence is chosen."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 ** 2
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` descend."""
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    scale = np.array(capacity.weights)[:, None] / full[:, None] ** 2
    smallest = lengths[-1] if len(lengths) else 0
    residual = np.empty((3, 1024))
    number = np.empty(1024, np.int64)
    open_sequences = opened = 0
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for at, length in enumerate(lengths.tolist()):
        need = np.array([[length], [1], [length ** 2]], float)
        after = residual[:, :open_sequences] - need
        norm = np.where((after >= 0).all(axis=0), (after ** 2 * scale).sum(axis=0), np.inf)
        best = int(norm.argmin()) if open_sequences else 0
        if not open_sequences or norm[best] == np.inf:
            if open_sequences == residual.shape[1]:
                residual, number = np.tile(residual, 2), np.tile(number, 2)
            best = open_sequences
            residual[:, best], number[best] = full, opened
            open_sequences += 1
            opened += 1
        sequence[at], offset[at] = number[best], capacity.tokens - residual[0, best]
        residual[:, best] -= need[:, 0]
        if residual[0, best] < smallest or residual[1, best] < 1:
            open_sequences -= 1
            residual[:, best], number[best] = residual[:, open_sequences], number[open_sequences]
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there; other columns stay.

    Pieces are dealt by a hash of their key to groups of about ``PIECES_PER_GROUP``, and each group is packed on its
    own: at most a few sequences per group stay partly empty.  A piece that no sequence can hold is an error.
    """
    groups = max(1, round(pieces.count() / PIECES_PER_GROUP))
    key = F.xxhash64("doc_id", "piece")
    schema = schema_with(pieces, "sequence_id long, offset long")

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        if len(rows) and (rows["length"].iloc[0] > capacity.tokens
                          or rows["length"].iloc[0] ** 2 > capacity.attention or capacity.documents < 1):
            raise ValueError(f"a piece of {rows['length'].iloc[0]} tokens exceeds the capacity of a sequence")
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        group = rows.pop("pack_group").iloc[0]
        return rows.assign(sequence_id=sequence * groups + group, offset=offset)

    return pieces.withColumn("pack_group", F.pmod(key, F.lit(groups))).groupBy("pack_group").applyInPandas(pack, schema)


def pack_documents(documents: DataFrame, vocabulary_path: str, capacity: Capacity = Capacity(), separator: int = 0,
                   keep_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise, cut and pack whole texts; one row per piece with its sequence and offset.

    With ``keep_ids`` the rows carry the ids, so a sequence is its rows' ids in the order of their offsets.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    pieces = token_pieces(documents, vocabulary_path, capacity.tokens, separator, keep_ids, id_col, text_col)
    if not keep_ids:
        return pack_pieces(pieces.checkpoint(), capacity)
    pieces = pieces.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    placed = pack_pieces(pieces.drop("ids"), capacity).select("row", "sequence_id", "offset")
    return pieces.join(placed, "row").drop("row")


def vocabulary_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place every document's pieces in sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), vocabulary_file(), keep_ids=False).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
