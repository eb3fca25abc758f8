"""Document fingerprints from prefix polynomial hashes.

One pass over a text gives the hashes of all its prefixes, and from two of them follows the hash of any span in
constant time.  So spans of two texts compare at once, binary search finds how far two texts agree from given places,
and the hashes of all short spans give a sketch: the smallest of them, which similar texts mostly share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIME = np.uint64(2**31 - 1)
BASES = (1_023_456_789, 1_987_654_321)
SCATTER = np.uint64(1_664_525_013)
SPAN = 10
SKETCH = 32


def _reduced(x: np.ndarray) -> np.ndarray:
    """Modulo 2^31 - 1 for numbers below 2^63, by folding the high bits onto the low ones."""
    x = (x & PRIME) + (x >> np.uint64(31))
    x = (x & PRIME) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - PRIME, x)


class Powers:
    """Powers of both bases and of their inverses, extended when a longer text comes."""

    def __init__(self):
        self.bases = np.array([*BASES, *(pow(base, -1, int(PRIME)) for base in BASES)], np.uint64)[:, None]
        self.table = np.ones((4, 1), np.uint64)

    def up_to(self, size: int) -> np.ndarray:
        while self.table.shape[1] < size:
            step = _reduced(self.table[:, -1:] * self.bases)
            self.table = np.concatenate((self.table, _reduced(self.table * step)), axis=1)
        return self.table


POWERS = Powers()


class PrefixHashes:
    """Hashes of all prefixes of a text, under two bases, as arrays modulo a prime."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self.powers = POWERS.up_to(self.size + 1)
        self.sums = np.zeros((2, self.size + 1), np.uint64)
        np.cumsum(_reduced(codes * self.powers[:2, :self.size]), axis=1, out=self.sums[:, 1:])
        self.sums = _reduced(self.sums)

    def spans(self, starts: np.ndarray, ends: np.ndarray, bases: int = 2) -> np.ndarray:
        """Hash of each span, equal for equal spans wherever they stand; one row per base."""
        sums = self.sums[:bases]
        return _reduced(_reduced(sums[:, ends] + PRIME - sums[:, starts]) * self.powers[2:2 + bases, starts])

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Both hashes of one span; two spans are equal if these are, up to collisions of about 1 in 2^62."""
        return tuple((int(self.sums[b, end]) - int(self.sums[b, start])) * int(self.powers[2 + b, start]) % int(PRIME)
                     for b in (0, 1))

    def fingerprint(self) -> str:
        """Length, whole-text hash and sketch, in hexadecimal; equal for equal texts."""
        starts = np.arange(max(self.size - SPAN, 0) + 1)
        hashes = self.spans(starts, np.minimum(starts + SPAN, self.size), bases=1)[0]
        hashes = _reduced(hashes * SCATTER)
        taken = 4 * SKETCH
        while taken < len(hashes):
            # Repeated spans can fill the smallest places, so more are taken until enough distinct ones are there.
            sketch = np.unique(np.partition(hashes, taken)[:taken])
            if len(sketch) >= SKETCH:
                break
            taken *= 4
        else:
            sketch = np.unique(hashes)
        one, two = self.span(0, self.size)
        return f"{self.size:x}.{one:08x}{two:08x}." + "".join(f"{value:08x}" for value in sketch[:SKETCH].tolist())


def common_extension(a: PrefixHashes, b: PrefixHashes, a_start: int = 0, b_start: int = 0) -> int:
    """How many characters two texts have in common from the given places on, by binary search over span hashes."""
    low, high = 0, min(a.size - a_start, b.size - b_start)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(a_start + low, a_start + middle) == b.span(b_start + low, b_start + middle):
            low = middle
        else:
            high = middle - 1
    return low


def likeness(one: str, other: str) -> float:
    """Estimated share of text that two fingerprinted texts have in common, 0 to 1; 1 for equal fingerprints.

    The sketches estimate the overlap of all short spans relative to their union, which becomes a share of both texts.
    """
    if one == other:
        return 1.0
    a, b = (fingerprint.rsplit(".", 1)[1] for fingerprint in (one, other))
    a, b = ({sketch[i:i + 8] for i in range(0, len(sketch), 8)} for sketch in (a, b))
    smallest = sorted(a | b)[:SKETCH]
    overlap = sum(value in a and value in b for value in smallest) / len(smallest)
    return 2 * overlap / (1 + overlap)


def compare_texts(rows: DataFrame, text_col: str, other_cols: list[str], id_col: str = "doc_id") -> DataFrame:
    """Fingerprint the texts of several columns and compare those of ``text_col`` with each other column's.

    Returns ``doc_id``, ``n_chars``, ``fingerprint`` and, for each other column ``x``, ``x_fingerprint``, ``near_x``
    (likeness of the fingerprints) and ``common_x`` (length of the common beginning).  NULL counts as empty.
    """
    columns = rows.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                          *(F.col(other).alias(f"other_{i}") for i, other in enumerate(other_cols)))
    schema = (f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, n_chars long, fingerprint string"
              + "".join(f", `{other}_fingerprint` string, `near_{other}` double, `common_{other}` long"
                        for other in other_cols))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for texts in zip(*batch.columns[1:]):
                own, *others = (PrefixHashes(text.as_py() or "") for text in texts)
                fingerprint = own.fingerprint()
                row = [own.size, fingerprint]
                for other in others:
                    of_other = other.fingerprint()
                    row += of_other, likeness(fingerprint, of_other), common_extension(own, other)
                found.append(row)
            kinds = [pa.int64(), pa.string(), *[pa.string(), pa.float64(), pa.int64()] * len(other_cols)]
            values = zip(*found) if found else [[] for _ in kinds]
            names = [field.split(" ")[0].strip("`") for field in schema.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(v, kind) for v, kind in zip(values, kinds))], names=names)

    return columns.mapInArrow(compare, schema)
