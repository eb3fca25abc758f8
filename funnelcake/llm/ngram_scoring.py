"""Log-probability of texts under an interpolated modified Kneser-Ney word model.

The model looks two words back.  Spark counts words and word triples; every reduce task writes its share of the counts
as sorted array files in the shared checkpoint folder, and the scoring tasks memory-map those files, so no process ever
loads the model and its size may exceed any worker's memory.  Counts are exact at any size: most take one byte, and larger
ones stand in a list of their own.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.  One end mark follows each text and
counts as a token; it also stands twice before the first word as that word's context.
"""

from __future__ import annotations

import io
import os
import shutil
from collections.abc import Callable, Iterator
from functools import cached_property
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.llm.batches import fold, keyed_texts, rows_of_text, shared_folder, write_whole

BASE = np.uint64(0x9E3779B97F4A7C15)
TOKENS_PER_SHARD = 4_000_000
CHARACTERS_AT_ONCE = 3_000_000
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
END_OF_TEXT = np.uint64(0x5851F42D4C957F2D)
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
FLUSH_TOKENS = 4_000_000


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    values[SPACES] = 0
    return values


BYTE_VALUES = _byte_values()


def token_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all tokens of the texts in order, and the number of tokens of each text.

    A word's hash is a polynomial in its lower-cased bytes, cut out of one running sum over all texts.
    """
    encoded = [text.encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
    space = SPACES[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    powers = np.multiply.accumulate(np.full(len(data), BASE))
    sums = np.cumsum(BYTE_VALUES[data] * powers)
    shift = np.multiply.accumulate(np.full(len(data), BASE_INVERSE))
    words = (sums[ends - 1] - sums[starts - 1]) * shift[starts]
    words ^= words >> np.uint64(29)
    words *= BASE
    last = np.cumsum([len(text) + 1 for text in encoded])
    until = np.searchsorted(starts, last)
    tokens = np.empty(len(words) + len(texts), np.uint64)
    is_end = np.zeros(len(tokens), bool)
    is_end[until + np.arange(len(texts))] = True
    tokens[is_end] = END_OF_TEXT
    tokens[~is_end] = words
    return tokens, np.diff(until, prepend=0) + 1


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Number of the file that holds a key; evenly spread keys are cut into ascending ranges."""
    return (((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.min_scalar_type(shards))


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: the lowest byte of all, then the next one, as far as any is used."""
    values = np.ascontiguousarray(values, np.uint64)
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()
    return bytes([width]) + zstandard.compress(planes, 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :data[0]] = planes.T
    return values.view(np.uint64).ravel()


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct ascending keys with the sums of their values."""
    if not len(keys):
        return keys, *values
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], *(np.add.reduceat(value[order], first) for value in values)


def sum_by_pair(high: np.ndarray, low: np.ndarray, below: int, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct ascending ``high``; then, sorted by both, the place of high, ``low`` (under ``below``) and summed values."""
    high, place = np.unique(high, return_inverse=True)
    keys, values = sum_by_key(place.astype(np.uint64) * np.uint64(below) + low, values)
    return high, (keys // np.uint64(below)).astype(np.int64), keys % np.uint64(below), values


PACKED = "shard int, columns array<binary>"


def packed_rows(shard: np.ndarray, keys: np.ndarray, *values: np.ndarray) -> pd.DataFrame:
    """One row per shard with its keys, which ascend, and their values."""
    order = np.argsort(shard, kind="stable")
    numbers, starts = np.unique(shard[order], return_index=True)
    parts = [order[start:stop] for start, stop in zip(starts, [*starts[1:], len(order)])]
    return pd.DataFrame({"shard": numbers.astype(np.int32), "columns": [
        [pack(np.diff(keys[part], prepend=np.uint64(0))), *(pack(value[part]) for value in values)] for part in parts]})


def unpacked(rows: pd.DataFrame) -> list[np.ndarray]:
    """Keys and values of all packed rows, one after the other."""
    keys, *values = zip(*rows["columns"])
    return [np.concatenate([np.cumsum(unpack(data), dtype=np.uint64) for data in keys]),
            *(np.concatenate([unpack(data) for data in column]).astype(np.int64) for column in values)]


def write_array(folder: str, name: str, array: np.ndarray) -> None:
    data = io.BytesIO()
    np.save(data, array)
    write_whole(os.path.join(folder, f"{name}.npy"), data.getvalue())


def smallest(values: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest unsigned type that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


class ArrayFiles:
    """Arrays of a folder, memory-mapped on first use."""

    def __init__(self, folder: str):
        self.folder, self.opened = folder, {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self.opened:
            # A plain array over the mapped file, as indexing the mapping's own class is slow.
            self.opened[name] = np.asarray(np.load(os.path.join(self.folder, f"{name}.npy"), mmap_mode="r"))
        return self.opened[name]

    def __contains__(self, name: str) -> bool:
        return name in self.opened or os.path.exists(os.path.join(self.folder, f"{name}.npy"))

    def __reduce__(self):
        return ArrayFiles, (self.folder,)


@dataclass
class HashTable:
    """Values of 64-bit hashes, in one pair of files for each range of hashes."""

    files: ArrayFiles
    name: str
    sizes: list[int]
    columns: int

    @cached_property
    def starts(self) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(self.sizes)))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key its place in the whole table (-1 if absent) and its values (0 if absent)."""
        wanted, back = np.unique(keys, return_inverse=True)
        places = np.full(len(wanted), -1, np.int64)
        values = np.zeros((self.columns, len(wanted)), np.int64)
        cuts = np.searchsorted(shard_of(wanted, len(self.sizes)), np.arange(len(self.sizes) + 1))
        for number, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if b > a and self.sizes[number]:
                held, columns = self.files[f"hashes-{number}"], self.files[f"{self.name}-{number}"]
                at = np.minimum(np.searchsorted(held, wanted[a:b]), len(held) - 1)
                hit = np.flatnonzero(held[at] == wanted[a:b])
                places[a + hit] = self.starts[number] + at[hit]
                values[:, a + hit] = columns[:, at[hit]]
        return places[back], values[:, back]


@dataclass
class CountTable:
    """Counts of numbered things, in a set of files for each shard.

    Numbers ascend.  Their lowest 32 bits are stored, and where each value of the bits above begins.
    """

    files: ArrayFiles
    name: str
    columns: int

    @staticmethod
    def write(folder: str, name: str, numbers: np.ndarray, *counts: np.ndarray) -> None:
        most = int(numbers[-1]) if len(numbers) else 0
        shift = min(32, max(0, most.bit_length() - len(numbers).bit_length() + 4))
        high = (numbers >> np.uint64(shift)).astype(np.int64)
        counts = np.stack(counts)
        large = np.flatnonzero(counts.ravel() >= 255)
        write_array(folder, f"{name}-begins", smallest(np.searchsorted(high, np.arange((most >> shift) + 2))))
        write_array(folder, f"{name}-shift", np.array(shift))
        write_array(folder, f"{name}-low", (numbers & np.uint64(2**32 - 1)).astype(np.uint32))
        write_array(folder, f"{name}-counts", np.minimum(counts, 255).astype(np.uint8))
        write_array(folder, f"{name}-large", np.stack([large, counts.ravel()[large]]))
        write_array(folder, f"{name}-kinds", np.array([(counts[0] == n).sum() for n in (1, 2, 3, 4)]))

    def find(self, shard: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each number its row in its shard (-1 if absent) and its counts (0 if absent)."""
        rows, counts = np.full(len(numbers), -1, np.int64), np.zeros((self.columns, len(numbers)), np.int64)
        order = np.argsort(numbers)             # neighbours in the files are read one after the other
        order = order[np.argsort(shard[order], kind="stable")]
        found, starts = np.unique(shard[order], return_index=True)
        for number, start, stop in zip(found.tolist(), starts, [*starts[1:], len(order)]):
            if f"{self.name}-{number}-low" in self.files:
                own = order[start:stop]
                rows[own], counts[:, own] = self._find_in(f"{self.name}-{number}", numbers[own])
        return rows, counts

    def _find_in(self, name: str, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, begins, small, large = (self.files[f"{name}-{part}"] for part in ("low", "begins", "counts", "large"))
        high = np.minimum(numbers >> np.uint64(self.files[f"{name}-shift"]), np.uint64(len(begins) - 1)).astype(np.int64)
        begin, end = (begins[np.minimum(high + more, len(begins) - 1)].astype(np.int64) for more in (0, 1))
        wanted, last = (numbers & np.uint64(2**32 - 1)).astype(np.uint32), len(low) - 1
        # The last place below the wanted number, by steps of falling powers of two for all numbers at once.
        below, step = begin - 1, 1 << int((end - begin).max(initial=0)).bit_length()
        while step := step // 2:
            tried = below + step
            below += step * ((tried < end) & (low[np.minimum(tried, last)] < wanted))
        place = below + 1
        hit = np.flatnonzero(place < end)
        hit = hit[low[place[hit]] == wanted[hit]]
        rows, counts = np.full(len(numbers), -1, np.int64), np.zeros((len(small), len(numbers)), np.int64)
        rows[hit] = place[hit]
        for column, values in enumerate(small):
            held = values[rows[hit]].astype(np.int64)
            more = np.flatnonzero(held == 255)
            held[more] = large[1][np.searchsorted(large[0], column * len(low) + rows[hit[more]])]
            counts[column, hit] = held
        return rows, counts

    def kinds(self, shards: int) -> np.ndarray:
        """How many things were counted once, twice, three and four times, by their first count."""
        names = [f"{self.name}-{number}-kinds" for number in range(shards)]
        return sum((self.files[name] for name in names if name in self.files), np.zeros(4, np.int64))


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """The three modified Kneser-Ney discounts, for counts of 1, 2 and 3 or more.

    ``counts_of_counts`` holds how many entries have the count 1, 2, 3 and 4.  Where one of them is missing, as in tiny
    corpora, the discounts are half of the count at most, which keeps every probability positive.
    """
    n1, n2, n3, n4 = (float(n) for n in counts_of_counts)
    if min(n1, n2, n3) == 0:
        return np.array([0.5, 0.75, 1.0])
    y = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.95, 1.9, 2.9])


def seen_kinds(counts: np.ndarray) -> list[np.ndarray]:
    """1 where a count is one, two, or more."""
    return [(counts == 1).astype(np.int64), (counts == 2).astype(np.int64), (counts > 2).astype(np.int64)]


def words_before(tokens: np.ndarray, end: np.integer) -> tuple[np.ndarray, np.ndarray]:
    """The second and the first token before each token; the end mark where a text begins."""
    previous = np.concatenate(([end], tokens[:-1])).astype(tokens.dtype)
    second = np.concatenate(([end], previous[:-1])).astype(tokens.dtype)
    return np.where(previous == end, end, second).astype(tokens.dtype), previous


@dataclass
class WordModel:
    """A fitted model: where its array files lie, and the few numbers that hold for all of them.

    Only triples are counted as often as they occur.  A pair counts how many words precede it, as a word does.
    """

    folder: str
    words: HashTable        # per word: count, words that precede it, followers: sum of pair counts, counted 1, 2, more
    contexts: CountTable    # per pair that something follows: how often; followers seen once, twice, more often
    triples: CountTable     # per triple, by its context's row and its last word: count
    pairs: CountTable       # per pair: words that precede it
    shards: int
    tokens: int
    vocabulary: int
    discounts: list[np.ndarray]     # of words, pairs and triples
    preceding: np.ndarray   # words preceded by 1, 2, 3 or more words; all distinct pairs

    def token_scores(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each token in training, and its log10 probability after the two tokens before it."""
        of_words, of_pairs, of_triples = self.discounts
        size = np.uint64(max(self.vocabulary, 1))
        places, columns = self.words.find(np.concatenate(([END_OF_TEXT], tokens)))
        end, places, first = places[0], places[1:], columns[:, :1]
        second, previous = words_before(places, end)
        before = np.concatenate((first, columns[:, 1:-1]), axis=1)
        count, preceded = columns[:2, 1:]

        spread = of_words @ self.preceding[:3] / self.preceding[3] if self.preceding[3] else 1.0
        chance = (preceded - taken(preceded, of_words)) / max(self.preceding[3], 1) + spread / (self.vocabulary + 1)

        known = np.flatnonzero((previous >= 0) & (places >= 0))
        pair = previous[known].astype(np.uint64) * size + places[known].astype(np.uint64)
        seen = np.zeros(len(tokens), np.int64)
        seen[known] = self.pairs.find(shard_of(pair * BASE, self.shards), pair)[1][0]
        chance = interpolated(seen, before[2], before[3:], of_pairs, chance)

        known = np.flatnonzero((second >= 0) & (previous >= 0))
        context = second[known].astype(np.uint64) * size + previous[known].astype(np.uint64)
        shard = shard_of(context * BASE, self.shards)
        row, follows = self.contexts.find(shard, context)
        seen = np.zeros(len(tokens), np.int64)
        both = np.flatnonzero((row >= 0) & (places[known] >= 0))
        triple = row[both].astype(np.uint64) * size + places[known[both]].astype(np.uint64)
        seen[known[both]] = self.triples.find(shard[both], triple)[1][0]
        chance[known] = interpolated(seen[known], follows[0], follows[1:], of_triples, chance[known])
        return count, np.log10(chance)


def taken(counts: np.ndarray, discount: np.ndarray) -> np.ndarray:
    return np.where(counts > 0, discount[np.clip(counts, 1, 3) - 1], 0)


def interpolated(counts: np.ndarray, total: np.ndarray, kinds: np.ndarray, discount: np.ndarray,
                 lower: np.ndarray) -> np.ndarray:
    """Discounted share of a context's counts, and what was taken off spread by the ``lower`` order's chance."""
    left = np.where(total > 0, discount @ kinds / np.maximum(total, 1), 1.0)
    return (counts - taken(counts, discount)) / np.maximum(total, 1) + left * lower


def counted(arrays_of: Callable[[list[str]], tuple[np.ndarray, ...]], packed: Callable[..., pd.DataFrame]):
    """A map task that gathers arrays over its whole partition and packs them together, some million tokens at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        schema = pa.schema([("shard", pa.int32()), ("columns", pa.list_(pa.binary()))])
        packed_batch = lambda: pa.RecordBatch.from_pandas(packed(*map(np.concatenate, zip(*held))), schema, False)
        for batch in batches:
            for _, texts in rows_of_text(batch, CHARACTERS_AT_ONCE):
                held.append(arrays_of(texts))
                size += len(held[-1][0])
                if size > FLUSH_TOKENS:
                    yield packed_batch()
                    held, size = [], 0
        if size:
            yield packed_batch()

    return count


def fit_word_model(documents: DataFrame, text_col: str = "text") -> WordModel:
    """Count words and word triples of all texts and write the model files.

    NULL counts as the empty text, which holds the end mark only.  An empty table gives a model in which every word
    is unknown.  The folder named in the result belongs to the caller.
    """
    spark = documents.sparkSession
    folder = shared_folder(spark, "word-model")
    files = ArrayFiles(folder)
    word_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(text_col).alias("text"))

    def pack_words(words: np.ndarray) -> pd.DataFrame:
        words, count = sum_by_key(words, np.ones(len(words), np.int64))
        return packed_rows(shard_of(words, word_shards), words, count)

    def write_words(rows: pd.DataFrame) -> pd.DataFrame:
        words, count = sum_by_key(*unpacked(rows))
        number = int(rows["shard"].iloc[0])
        write_array(folder, f"hashes-{number}", words)
        write_array(folder, f"counts-{number}", smallest(count)[None])
        return pd.DataFrame({"shard": [number], "size": [len(words)], "total": [int(count.sum())]})

    found = (texts.mapInArrow(counted(lambda t: token_hashes(t)[:1], pack_words), PACKED)
             .groupBy("shard").applyInPandas(write_words, "shard int, size long, total long").collect())
    sizes = [0] * word_shards
    for row in found:
        sizes[row["shard"]] = row["size"]
    vocabulary, tokens = sum(sizes), sum(row["total"] for row in found)
    if vocabulary >= 2**32:
        raise ValueError(f"word pairs need fewer than 2^32 distinct words, got {vocabulary}")
    words = HashTable(files, "counts", sizes, 1)
    first_place = words.starts
    shards = max(word_shards, tokens // TOKENS_PER_SHARD)
    size = np.uint64(max(vocabulary, 1))

    def triples_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        places = words.find(np.concatenate(([END_OF_TEXT], token_hashes(texts)[0])))[0].astype(np.uint64)
        second, previous = words_before(places[1:], places[0])
        return second * size + previous, places[1:]

    def pack_triples(context: np.ndarray, word: np.ndarray) -> pd.DataFrame:
        context, at, word, count = sum_by_pair(context, word, vocabulary, np.ones(len(word), np.int64))
        return packed_rows(shard_of(context * BASE, shards)[at], context[at], word, count)

    def write_triples(rows: pd.DataFrame) -> pd.DataFrame:
        context, word, count = unpacked(rows)
        context, at, word, count = sum_by_pair(context, word.astype(np.uint64), vocabulary, count)
        number = int(rows["shard"].iloc[0])
        CountTable.write(folder, f"triples-{number}", at.astype(np.uint64) * size + word, count)
        starts = np.searchsorted(at, np.arange(len(context)))
        CountTable.write(folder, f"contexts-{number}", context,
                         *(np.add.reduceat(values, starts) for values in (count, *seen_kinds(count))))
        pair, preceded = sum_by_key(context[at] % size * size + word, np.ones(len(word), np.int64))
        return packed_rows(shard_of(pair * BASE, shards), pair, preceded)

    def write_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        pair, preceded = sum_by_key(*unpacked(rows))
        CountTable.write(folder, f"pairs-{int(rows['shard'].iloc[0])}", pair, preceded)
        none = np.zeros(len(pair), np.int64)
        place, *values = sum_by_key(np.concatenate((pair // size, pair % size)), np.concatenate((none, none + 1)),
                                    *(np.concatenate((column, none)) for column in (preceded, *seen_kinds(preceded))))
        return packed_rows(np.searchsorted(first_place, place.astype(np.int64), "right") - 1, place, *values)

    def write_neighbours(rows: pd.DataFrame) -> pd.DataFrame:
        place, *values = sum_by_key(*unpacked(rows))
        number = int(rows["shard"].iloc[0])
        columns = np.zeros((6, sizes[number]), np.int64)
        columns[0] = files[f"counts-{number}"][0]
        columns[1:, place.astype(np.int64) - first_place[number]] = values
        write_array(folder, f"words-{number}", smallest(columns))
        kinds = [int((columns[1] == n).sum()) for n in (1, 2, 3, 4)]
        return pd.DataFrame([[*kinds, int((columns[1] > 2).sum()), int(columns[1].sum())]], columns=names)

    names = ["once", "twice", "thrice", "four", "more", "pairs"]
    by_word = (texts.mapInArrow(counted(triples_of, pack_triples), PACKED)
               .groupBy("shard").applyInPandas(write_triples, PACKED)
               .groupBy("shard").applyInPandas(write_pairs, PACKED)
               .groupBy("shard").applyInPandas(write_neighbours, ", ".join(f"{name} long" for name in names))
               .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]).first())
    contexts, triples, pairs = (CountTable(files, name, columns) for name, columns in (
        ("contexts", 4), ("triples", 1), ("pairs", 1)))
    return WordModel(
        folder=folder, words=HashTable(files, "words", sizes, 6), contexts=contexts, triples=triples, pairs=pairs,
        shards=shards, tokens=tokens, vocabulary=vocabulary,
        discounts=[discounts(np.array(by_word[:4])), discounts(pairs.kinds(shards)), discounts(triples.kinds(shards))],
        preceding=np.array([by_word[name] for name in ("once", "twice", "more", "pairs")]))


def score_texts(documents: DataFrame, model: WordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text, one row per document.

    ``n_tokens`` counts the words and the end mark, ``n_known`` those seen in training, ``base_score`` is the log10
    probability under add-one-half word frequencies and ``score`` that of the model; ``perplexity`` is the model's,
    per token.  NULL is scored as the empty text.
    """
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in rows_of_text(batch, CHARACTERS_AT_ONCE):
                tokens, lengths = token_hashes(texts)
                count, logs = model.token_scores(tokens)
                starts = np.cumsum(lengths) - lengths
                base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
                scores = np.add.reduceat(logs, starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(lengths),
                     pa.array(np.add.reduceat((count > 0).astype(np.int64), starts)),
                     pa.array(np.add.reduceat(base, starts)), pa.array(scores), pa.array(10 ** (-scores / lengths))],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    keyed = keyed_texts(documents, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    return keyed.mapInArrow(score, schema)


def held_out_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a model of four fifths of them; the last fifth shows how well it carries over."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_word_model(documents.where(fold(F.col("doc_id")) != 1))
    try:
        scores = score_texts(documents, model).checkpoint()
    finally:
        shutil.rmtree(model.folder)
    return scores.select("doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")
