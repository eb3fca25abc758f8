"""Which tokens of two tokenizers cover the same bytes of a text.

Tokenizer A is a byte-level vocabulary, B a SentencePiece model.  Both spell a space and the text, so their tokens are
laid side by side: two tokens are linked if their bytes overlap, and a place where both end a token cuts the text into
groups.  Tasks walk through all texts of a batch in lockstep.  Each step links the current A and B token of every text,
then moves on the one that ends first, or both.  A second pass tells how usual every link is in the whole corpus.
"""

from __future__ import annotations

import hashlib
import os
import shutil
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.llm.batches import keyed_texts, result_schema, rows_of_text, shared_folder, write_whole
from funnelcake.llm.packing import ByteCodec, vocabulary_file
from funnelcake.llm.piece_encoding import PieceCodec

STRIDE = 64
SHARDS = 64
FOUND = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
COUNTED = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class TokenizerPair:
    """Both tokenizers with the bytes of each token; strings of special tokens within texts are plain text."""

    def __init__(self, vocabulary_path: str, model_path: str):
        self.a, self.b = ByteCodec(vocabulary_path), PieceCodec(model_path)
        self.a.special, self.a.any_special = {}, None
        self.a_bytes, self.b_bytes = self.a_tokens(vocabulary_path), self.b.as_bytes
        self.a_sizes, self.b_sizes = (np.array(list(map(len, tokens))) for tokens in (self.a_bytes, self.b_bytes))
        most = max(len(self.a_bytes), len(self.b_bytes))
        width = len(str(most))
        self.digits = np.array([str(i).encode() for i in range(most)], f"S{width}").view(np.uint8).reshape(-1, width)

    @staticmethod
    def a_tokens(vocabulary_path: str) -> list[bytes]:
        import tokenizers
        vocabulary = tokenizers.Tokenizer.from_file(vocabulary_path).get_vocab()
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        by_character = {chr(b): b for b in printable}
        by_character.update(zip(map(chr, range(256, 512)), (b for b in range(256) if b not in printable)))
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for entry, i in vocabulary.items():
            tokens[i] = bytes(map(by_character.__getitem__, entry))
        return tokens

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """A's and B's ids of each text; none for empty texts and where the tokens don't spell a space and the text."""
        none = np.empty(0, np.int32)
        spaced = [" " + text for text in texts]
        for text, a, b in zip(spaced, self.a.encode(spaced), self.b.encode(texts)):
            a = np.frombuffer(a, "<i4")
            same = len(text) > 1 and text.encode() == b"".join(map(self.a_bytes.__getitem__, a.tolist())) == b"".join(
                map(self.b_bytes.__getitem__, b.tolist()))
            yield (a, b) if same else (none, none)


@lru_cache(maxsize=1)
def tokenizer_pair(vocabulary_path: str, model_path: str) -> TokenizerPair:
    """Built once in each worker process."""
    return TokenizerPair(vocabulary_path, model_path)


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links as A and B places, and the places of A and B tokens that end together.

    The ends are byte offsets in all texts of the batch, one text after the other; the last ones are equal.  About every
    ``STRIDE`` tokens, where both tokenizers end a token, another pair of pointers starts, so that a long text doesn't
    go on alone when the others are finished.
    """
    last = np.unique(np.append(np.arange(STRIDE - 1, len(a_ends), STRIDE), len(a_ends) - 1))
    b_last = np.searchsorted(b_ends, a_ends[last])
    shared = b_ends[b_last] == a_ends[last]
    last, b_last = last[shared], b_last[shared]
    a, b = np.append(0, last[:-1] + 1), np.append(0, b_last[:-1] + 1)
    steps, cuts = [], []
    while len(a):
        steps.append((a, b))
        a_end, b_end = a_ends[a], b_ends[b]
        together = a_end == b_end
        cuts.append((a[together], b[together]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        goes_on = a <= last
        if not goes_on.all():
            a, b, last = a[goes_on], b[goes_on], last[goes_on]
    return *map(np.concatenate, zip(*steps)), *map(np.concatenate, zip(*cuts))


def spell_groups(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray,
                 digits: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as text (``a1,a2|b1;``), and how many bytes each group takes; the cuts ascend."""
    a_sizes, b_sizes = np.diff(a_cuts, prepend=-1), np.diff(b_cuts, prepend=-1)
    out = np.empty((len(a) + len(b), digits.shape[1] + 1), np.uint8)
    a_places = np.arange(len(a)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)
    b_places = np.arange(len(b)) + np.repeat(np.cumsum(a_sizes), b_sizes)
    out[:, -1] = ord(",")
    for ids, places, cuts, mark in ((a, a_places, a_cuts, "|"), (b, b_places, b_cuts, ";")):
        out[places, :-1] = digits[ids]
        out[places[cuts], -1] = ord(mark)
    used = out != 0
    widths = np.add.reduceat(used.sum(axis=1), np.append(0, b_places[b_cuts][:-1] + 1))
    return out[used].tobytes(), widths


def align(texts: list[str], pair: TokenizerPair) -> list[tuple]:
    """The values of ``FOUND`` for each text; a pair of ids is one number, A's id times B's vocabulary plus B's id."""
    encoded = list(pair.encode(texts))
    rows = [(0, 0, 0, 0, "", [], [])] * len(texts)
    filled = [at for at, (ids, _) in enumerate(encoded) if len(ids)]
    if not filled:
        return rows
    a, b = (np.concatenate([encoded[at][side] for at in filled]) for side in (0, 1))
    a_stops, b_stops = (np.cumsum([len(encoded[at][side]) for at in filled]) for side in (0, 1))
    a_links, b_links, a_cuts, b_cuts = lockstep(np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b]))
    a_cuts, b_cuts = np.sort(a_cuts), np.sort(b_cuts)
    groups, widths = spell_groups(a, b, a_cuts, b_cuts, pair.digits)
    group_stops = np.searchsorted(a_cuts, a_stops)
    byte_stops = np.append(0, np.cumsum(widths))[group_stops]
    kinds = len(pair.a_bytes) * len(pair.b_bytes)
    text = np.searchsorted(a_stops, a_links, "right")
    links = text * kinds + a[a_links].astype(np.int64) * len(pair.b_bytes) + b[b_links]
    links, times = np.unique(links, return_counts=True)
    link_stops = np.searchsorted(links, np.arange(1, len(filled) + 1) * kinds)
    start = (0, 0, 0, 0, 0)
    for number, stop in enumerate(zip(a_stops.tolist(), b_stops.tolist(), group_stops.tolist(), byte_stops.tolist(),
                                      link_stops.tolist())):
        n_a, n_b, n_groups = (y - x for x, y in zip(start[:3], stop[:3]))
        own = slice(start[4], stop[4])
        rows[filled[number]] = (n_a, n_b, n_groups, int(times[own].sum()),
                                hashlib.sha256(groups[start[3]:stop[3] - 1]).hexdigest(),
                                links[own] - number * kinds, times[own])
        start = stop
    return rows


def link_tokens(documents: DataFrame, vocabulary_path: str, model_path: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``FOUND`` of every whole text: its tokens, groups and links, and each linked id pair once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(vocabulary_path, model_path)
        for batch in batches:
            for first, texts in rows_of_text(batch):
                *counts, digests, pairs, times = zip(*align(texts, pair))
                stops = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), *(pa.array(c, pa.int64()) for c in counts),
                     pa.array(digests, pa.string()),
                     pa.ListArray.from_arrays(stops, pa.array(np.concatenate(pairs).astype(np.int64))),
                     pa.ListArray.from_arrays(stops, pa.array(np.concatenate(times).astype(np.int32)))],
                    names=["doc_id", *(field.split(" ")[0] for field in FOUND.split(", "))])

    keyed = keyed_texts(documents, id_col, text_col)
    return keyed.mapInArrow(find, result_schema(keyed, FOUND))


class PairCounts:
    """Memory-mapped counts of all linked id pairs, in one file for each range of pairs."""

    def __init__(self, folder: str, shard_size: int):
        self.edges, self.shards = np.arange(1, SHARDS) * shard_size, []
        for shard in range(SHARDS):
            path = os.path.join(folder, f"{shard}")
            size = os.path.getsize(path) // 16 if os.path.exists(path) else 0
            self.shards.append(np.memmap(path, np.int64, "r", 0, (2, size)) if size else np.empty((2, 0), np.int64))

    @staticmethod
    def write(folder: str, rows: pd.DataFrame) -> None:
        """Write the file of one range; the count of a pair that is its A id's most usual is stored below zero."""
        rows = rows.sort_values("pair")
        counts = np.where(rows["is_best"], -rows["n"], rows["n"])
        write_whole(os.path.join(folder, str(rows["shard"].iloc[0])),
                    np.stack([rows["pair"], counts]).astype(np.int64).tobytes())

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """The stored counts of pairs that all occur in the corpus."""
        shards = np.searchsorted(self.edges, pairs, "right")
        counts = np.empty(len(pairs), np.int64)
        for shard in np.unique(shards):
            own = shards == shard
            keys, values = self.shards[shard]
            counts[own] = values[np.searchsorted(keys, pairs[own])]
        return counts


def align_tokenizers(documents: DataFrame, vocabulary_path: str, model_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``COUNTED`` of every whole text.

    ``n_best`` counts the links whose id pair is linked in more documents than any other pair of the same A id (or in
    as many), and ``count_sum`` sums over all links in how many documents their pair is linked.  NULL and empty texts,
    and those whose tokens don't spell the text, have no tokens.  Repeated rows count as documents of their own.

    The links of each text and the counts of pairs are kept in the shared checkpoint folder, which every machine must
    mount, until the result is stored there too.  There are at most as many pairs as the two vocabularies allow.
    """
    spark = documents.sparkSession
    folder = shared_folder(spark, "token-links")
    found_at, counts_at = f"file://{folder}/found", os.path.join(folder, "counts")
    os.makedirs(counts_at)
    link_tokens(documents, vocabulary_path, model_path, id_col, text_col).write.option("compression", "zstd").parquet(
        found_at)
    found = spark.read.parquet(found_at)

    pair = tokenizer_pair(vocabulary_path, model_path)
    b_size = len(pair.b_bytes)
    shard_size = -(-len(pair.a_bytes) // SHARDS) * b_size
    counts = (found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
              .withColumn("shard", F.floor(F.col("pair") / shard_size).cast("int")))

    def store(rows: pd.DataFrame) -> pd.DataFrame:
        rows["is_best"] = rows["n"] == rows["n"].groupby(rows["pair"] // b_size).transform("max")
        PairCounts.write(counts_at, rows)
        return pd.DataFrame({"pairs": [len(rows)]})

    counts.groupBy("shard").applyInPandas(store, "pairs long").agg(F.sum("pairs")).collect()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = PairCounts(counts_at, shard_size)
        for batch in batches:
            pairs, times = (batch.column(name).flatten().to_numpy() for name in ("pairs", "times"))
            counts = stored.look_up(pairs)
            stops = np.append(0, np.cumsum([len(x) for x in batch.column("pairs")]))
            sums = [np.diff(np.append(0, np.cumsum(values))[stops]) for values in (times * (counts < 0),
                                                                                   times * np.abs(counts))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")),
                 *(pa.array(s.astype(np.int64)) for s in sums), batch.column("groups_sha256")],
                names=["doc_id", *(field.split(" ")[0] for field in COUNTED.split(", "))])

    result = found.mapInArrow(count, result_schema(found, COUNTED)).checkpoint()
    shutil.rmtree(folder)
    return result


def corpus_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Align the two tokenizers on all documents."""
    vocabulary = vocabulary_file()
    return align_tokenizers(spark.read.parquet(f"{root}/documents.parquet"), vocabulary,
                            os.path.join(os.path.dirname(vocabulary), "piece_bpe_32k.model"))
