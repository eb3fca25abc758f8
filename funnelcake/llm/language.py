"""Language labels from a bidirectional gated recurrent network that reads bytes.

The network is trained here, in numpy, by backpropagation through time on a bounded sample of labelled text spans.  It
gives every byte position a probability for each language; a document's probability is the mean over its positions.
Texts are read whole, as windows of ``WINDOW`` bytes that each start from an empty state, all windows side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcake.llm.batches import fold, keyed_texts, result_schema, rows_of_text

WINDOW = 128
UNITS = 6
SIDE_BY_SIDE = 4096
TRAINED_STEPS = 64
LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")         # also finds signs like ½
UNDETERMINED = "und"


def _bend(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), the cheap S-shaped curve that all gates use."""
    return x / (1 + np.abs(x))


@dataclass
class Direction:
    """One recurrent layer: input values per byte, recurrent weights and biases for the reset, update and new parts."""

    by_byte: np.ndarray     # 3 * UNITS x 256
    recurrent: np.ndarray   # 3 * UNITS x UNITS

    def states(self, windows: np.ndarray) -> np.ndarray:
        """States after each step, steps x UNITS x windows; ``windows`` holds one row of bytes per step.

        The same steps as in ``traced_states``, worked out in place.
        """
        by_byte = np.ascontiguousarray(self.by_byte.T)
        state = np.zeros((UNITS, windows.shape[1]), np.float32)
        back, size = np.empty((2, 3 * UNITS, windows.shape[1]), np.float32)
        out = np.empty((len(windows), *state.shape), np.float32)
        for step, seen in enumerate(windows):
            given = np.ascontiguousarray(np.take(by_byte, seen, axis=0).T)
            np.matmul(self.recurrent, state, out=back)
            gates, new = given[:2 * UNITS], given[2 * UNITS:]
            gates += back[:2 * UNITS]
            np.abs(gates, out=size[:2 * UNITS])
            size[:2 * UNITS] += 1
            gates /= size[:2 * UNITS]
            gates *= 0.5
            gates += 0.5
            back[2 * UNITS:] *= gates[:UNITS]
            new += back[2 * UNITS:]
            np.abs(new, out=size[2 * UNITS:])
            size[2 * UNITS:] += 1
            new /= size[2 * UNITS:]
            state -= new
            state *= gates[UNITS:]
            state += new
            out[step] = state
        return out

    def traced_states(self, windows: np.ndarray, trace: list) -> np.ndarray:
        """The states, with what backpropagation needs of each step added to ``trace``."""
        state = np.zeros((UNITS, windows.shape[1]), np.float32)
        out = np.empty((len(windows), *state.shape), np.float32)
        for step, seen in enumerate(windows):
            given = np.take(self.by_byte, seen, axis=1)
            back = self.recurrent @ state
            gates = _bend(given[:2 * UNITS] + back[:2 * UNITS]) * 0.5 + 0.5
            reset, update = gates[:UNITS], gates[UNITS:]
            new = _bend(given[2 * UNITS:] + reset * back[2 * UNITS:])
            trace.append((state, back[2 * UNITS:], reset, update, new))
            state = new + update * (state - new)
            out[step] = state
        return out

    def gradients(self, windows: np.ndarray, trace: list, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time; ``outer`` is the loss gradient at each step's state."""
        by_byte, recurrent = np.zeros_like(self.by_byte), np.zeros_like(self.recurrent)
        carried = np.zeros_like(outer[0])
        for step in range(len(windows) - 1, -1, -1):
            state, back, reset, update, new = trace[step]
            carried = carried + outer[step]
            on_new = carried * (1 - update) * (1 - np.abs(new)) ** 2
            on_update = carried * (state - new) * 0.5 * (1 - np.abs(2 * update - 1)) ** 2
            on_reset = on_new * back * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
            on_back = np.concatenate((on_reset, on_update, on_new * reset))
            on_given = np.concatenate((on_reset, on_update, on_new))
            for row, values in zip(by_byte, on_given):
                row += np.bincount(windows[step], values, 256)
            recurrent += on_back @ state.T
            carried = carried * update + self.recurrent.T @ on_back
        return by_byte, recurrent


@dataclass
class LanguageTagger:
    """A trained network and the languages it knows."""

    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray      # languages x (2 * UNITS + 1), the last column is the bias

    def position_probabilities(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Probability of each language at each byte: languages x windows for one step after the other."""
        from_ahead, from_behind = np.ascontiguousarray(self.output[:, :-1].reshape(-1, 2, UNITS).transpose(1, 0, 2))
        for ahead, behind in zip(self.forward.states(windows), self.backward.states(windows[::-1])[::-1]):
            odds = from_ahead @ ahead
            odds += from_behind @ behind
            odds += self.output[:, -1:]
            np.exp(odds, out=odds)
            odds /= odds.sum(axis=0)
            yield odds

    def label(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Most probable language of each text and its pooled probability.

        A text without a letter is ``und`` with score 0.
        """
        windows, owner = windows_of(texts)
        pooled = np.zeros((len(self.languages), len(texts)))
        for first in range(0, windows.shape[1], SIDE_BY_SIDE):
            part = np.ascontiguousarray(windows[:, first:first + SIDE_BY_SIDE])
            summed = np.zeros((len(self.languages), part.shape[1]), np.float32)
            for seen, odds in zip(part, self.position_probabilities(part)):
                odds *= seen > 0
                summed += odds
            for row, values in zip(pooled, summed):
                row += np.bincount(owner[first:first + SIDE_BY_SIDE], values, len(texts))
        best = pooled.argmax(axis=0)
        scores = pooled.max(axis=0) / np.maximum(pooled.sum(axis=0), 1e-9)
        lettered = np.array([has_letter(text) for text in texts], bool)
        return [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)], \
            np.where(lettered, np.clip(scores, 0, 1), 0.0)


def has_letter(text: str) -> bool:
    return any(found.group().isalpha() for found in LETTER_OR_NUMBER.finditer(text))


def windows_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts as columns of ``WINDOW`` steps, zero-filled at each text's end, and each column's text."""
    encoded = [text.encode("utf-8", "replace") for text in texts]
    counts = [-(-len(data) // WINDOW) for data in encoded]
    data = b"".join(data.ljust(count * WINDOW, b"\0") for data, count in zip(encoded, counts))
    return (np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(-1, WINDOW).T),
            np.repeat(np.arange(len(texts)), counts))


def train_tagger(texts: list[str], labels: list[str], steps: int = 150, batch: int = 256,
                 seed: int = 11) -> LanguageTagger:
    """Train on labelled spans; languages are drawn equally often, whatever their share of the sample."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows, owner = windows_of(texts)
    target = np.array([languages.index(label) for label in labels])[owner]
    members = [np.flatnonzero(target == k) for k in range(len(languages))]
    members = [m for m in members if len(m)]
    uniform = lambda *shape: rng.uniform(-0.4, 0.4, shape).astype(np.float32)
    tagger = LanguageTagger(languages, *(Direction(uniform(3 * UNITS, 256), uniform(3 * UNITS, UNITS))
                                         for _ in range(2)), uniform(len(languages), 2 * UNITS + 1))
    weights = [tagger.forward.by_byte, tagger.forward.recurrent, tagger.backward.by_byte, tagger.backward.recurrent,
               tagger.output]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if members else 1):
        chosen = np.array([rng.choice(members[k]) for k in rng.integers(0, len(members), batch)])
        seen, truth = windows[:TRAINED_STEPS, chosen], target[chosen]
        turned = seen[::-1]
        traces = [], []
        ahead = tagger.forward.traced_states(seen, traces[0])
        behind = tagger.backward.traced_states(turned, traces[1])[::-1]
        both = np.concatenate((ahead, behind, np.ones_like(ahead[:, :1])), axis=1)
        logits = np.matmul(tagger.output, both)
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[:, truth, np.arange(batch)] -= 1
        error *= (seen > 0)[:, None] / max((seen > 0).sum(), 1)
        error = error.astype(np.float32)
        outer = np.matmul(tagger.output[:, :-1].T, error)
        gradients = [*tagger.forward.gradients(seen, traces[0], outer[:, :UNITS]),
                     *tagger.backward.gradients(turned, traces[1], outer[::-1, UNITS:]),
                     np.einsum("slw,suw->lu", error, both)]
        rate = 0.03 * min(1, 2 * (1 - step / (steps + 1)))
        for weight, gradient, mean, square in zip(weights, gradients, means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return tagger


def fit_language_tagger(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                        per_language: int = 1500, span: int = 200) -> LanguageTagger:
    """Train on one span of ``span`` characters from at most ``per_language`` documents of each language.

    The documents are drawn by a hash of their id and the span's place by another, so the sample is bounded and the
    same in every run.  Rows without text or label are left out.  An id with several rows counts once, with the smallest
    label and span.  The hash leaves little more than the sample of each language before its documents are ranked.
    """
    rows = labelled.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang")).where(
        "doc_id IS NOT NULL AND lang IS NOT NULL")
    share = (per_language + 6 * per_language ** 0.5) / F.col("rows")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2**40
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    drawn = (rows.join(rows.groupBy("lang").agg(F.count("*").alias("rows")), "lang").withColumn("place", place)
             .where(F.col("place") < share).groupBy("doc_id", "place").agg(F.min("lang").alias("lang"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language).select("doc_id", "lang"))
    texts = keyed_texts(labelled, id_col, text_col)
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - span, F.lit(0)) + 1)
    spans = (texts.join(F.broadcast(drawn), "doc_id").where("length(text) > 0")
             .groupBy("doc_id", "lang")
             .agg(F.min(F.substring("text", (start + 1).cast("int"), F.lit(span))).alias("text"))
             .orderBy("doc_id").collect())
    return train_tagger([row["text"] for row in spans], [row["lang"] for row in spans])


def label_languages(documents: DataFrame, tagger: LanguageTagger, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Language and score of every whole text, one row per document.

    NULL, empty and letterless texts are ``und`` with score 0; with a tagger trained on no rows, all texts are.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in rows_of_text(batch):
                if tagger.languages:
                    languages, scores = tagger.label(texts)
                else:
                    languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(languages, pa.string()),
                     pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    keyed = keyed_texts(documents, id_col, text_col)
    return keyed.mapInArrow(label, result_schema(keyed, "lang_pred string, score double"))


def held_out_languages(spark: SparkSession, root: str) -> DataFrame:
    """Label all documents by a network trained on four fifths of them."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    tagger = fit_language_tagger(documents.where(fold(F.col("doc_id")) != 0))
    return label_languages(documents, tagger).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score")
