"""Encode texts to the ids of a SentencePiece byte-pair model, and decode ids to text.

Pieces never reach over a space into the next word, so a text's ids are the joined ids of its words.  Each task encodes
the distinct words it meets, all at once by merge rounds, and remembers the most recent ones.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.llm.batches import keyed_texts, result_schema, rows_of_text, schema_with
from funnelcake.llm.merging import MergeTable, WordMemory, cut_words, merge_words

SPACE = "▁"
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*")


class PieceCodec:
    """The tables of one model file: pieces, merges between them, and bytes for characters that have no piece.

    Supports models that keep texts as they are (identity normalisation, a space put before the text) and split at
    spaces, with byte fallback.
    """

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.first_byte = next(i for i in range(size) if model.is_byte(i))
        plain = {piece: i for i, piece in enumerate(self.pieces)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if any(SPACE in piece.lstrip(SPACE) for piece in plain):
            raise ValueError(f"{model_path} has pieces that reach over a space")
        self.size = size
        self.by_character = np.arange(0x110000, dtype=np.int32) + size      # no piece: told apart by the character
        for piece, i in plain.items():
            if len(piece) == 1:
                self.by_character[ord(piece)] = i
        scores = np.array([-model.get_score(i) for i in range(size)])
        ranks = np.unique(scores, return_inverse=True)[1]
        splits = [(plain[piece[:cut]], plain[piece[cut:]], ranks[i], i) for piece, i in plain.items()
                  for cut in range(1, len(piece)) if piece[:cut] in plain and piece[cut:] in plain]
        self.merges = MergeTable(*np.array(splits).T)
        self.memory = WordMemory(self.encode_words)
        self.as_bytes = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        self.as_bytes[self.first_byte:self.first_byte + 256] = [bytes([b]) for b in range(256)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word; a word is given without the space before it."""
        words = [SPACE + word for word in words]
        characters = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32)
        ids, counts = merge_words(self.by_character[characters], [len(word) for word in words], self.merges)
        if (ids >= self.size).any():
            ids, counts = self._with_bytes(ids, counts)
        return cut_words(ids, counts)

    def _with_bytes(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the ids of their UTF-8 bytes."""
        odd = np.flatnonzero(ids >= self.size)
        spelled = [chr(i - self.size).encode() for i in ids[odd]]
        repeats = np.ones(len(ids), np.int64)
        repeats[odd] = [len(data) for data in spelled]
        ends = np.cumsum(np.concatenate(([0], repeats)))
        out = np.repeat(ids, repeats)
        out[np.repeat(ids >= self.size, repeats)] = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int32) \
            + self.first_byte
        words = np.cumsum(np.concatenate(([0], counts)))
        return out, np.diff(ends[words])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as int32 arrays."""
        units = []
        for text in texts:
            if not text:
                units.append([])
            elif SPACE in text or "  " in text or text[0] == " " or text[-1] == " ":
                units.append([unit[1:] for unit in UNIT.findall(SPACE + text.replace(" ", SPACE))])
            else:
                units.append(text.split(" "))
        return [np.frombuffer(ids, "<i4") for ids in self.memory.encode(units)]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids: pieces joined, bytes read as UTF-8, without the space put before the text."""
        text = b"".join(map(self.as_bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if ids and self.pieces[ids[0]].startswith(SPACE) else text


@lru_cache(maxsize=2)
def piece_codec(model_path: str) -> PieceCodec:
    """The codec of a model file, built once in each worker process."""
    return PieceCodec(model_path)


def encode_texts(documents: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text; NULL and empty texts have no ids.

    ``model_path`` is read by each worker and must exist on every machine.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_path)
        for batch in batches:
            for first, texts in rows_of_text(batch):
                ids = codec.encode(texts)
                ends = np.cumsum([0, *map(len, ids)])
                values = pa.array(np.concatenate(ids).astype(np.int32, copy=False))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], names=["doc_id", "ids"])

    keyed = keyed_texts(documents, id_col, text_col)
    return keyed.mapInArrow(encode, result_schema(keyed, "ids array<int>"))


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add the ``decoded`` text of the column ``ids`` (NULL: no ids)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_path)
        for batch in batches:
            texts = [codec.decode(ids.as_py() or []) for ids in batch.column("ids")]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(decode, schema_with(encoded, "decoded string"))


def encoding_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of every document's ids and of the text decoded from them, to compare encoders by."""
    model_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(spark.read.parquet(f"{root}/documents.parquet"), model_path)
    return decode_ids(encoded, model_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
