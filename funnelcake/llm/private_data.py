"""Find personal data in texts, also where it is disguised, and blank it out.

Plain e-mail addresses, IP addresses, card and phone numbers are found in the text as it is.  Disguised ones are found
in a normalised copy: look-alike letters and digits become ASCII, spelled-out digits become digits, and "(at)", "[dot]"
or " at ... dot ..." become signs.  Every character of the copy knows its place in the source, so what is found there
is reported as a span of the original text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.llm.batches import keyed_texts, result_schema, rows_of_text

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# All numbers lie in runs of these characters, which are short and rare; the patterns below search only there.
NUMBER_RUN = re.compile(r"[0-9+][0-9 ().+-]{6,}")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
               "eight": "8", "nine": "9"}
# Letters of other scripts that look like Latin ones, each followed by the letter it passes for.
LOOK_ALIKES = ("аa еe оo рp сc хx уy іi јj ѕs һh ԁd ԛq ԝw АA ВB ЕE КK МM НH ОO РP СC ТT ХX УY ІI ЈJ ЅS ıi ſs "
               "αa οo ρp νv ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX ․. 。. ﹒. ﹫@ ‐- ‑- –-")
OPENING, CLOSING = r"[\[({<]\s{0,3}", r"\s{0,3}[\])}>]"
BRACKETED = re.compile(rf"{OPENING}(?:at|@|dot|\.){CLOSING}", re.IGNORECASE)
SOURCE_DISGUISE = rf"(?P<at>\s{{0,3}}{OPENING}(?:at|@){CLOSING}\s{{0,3}})" \
                  rf"|(?P<dot>\s{{0,3}}{OPENING}(?:dot|\.){CLOSING}\s{{0,3}})" r"""
  | (?P<plain_at>(?<=[a-z0-9])\s+at\s+(?=[a-z0-9-]+(?:\s+dot\s+|\s{0,3}[\[({<]\s{0,3}dot)))
  | (?P<plain_dot>(?<=[a-z0-9])\s+dot\s+(?=[a-z0-9]))
  | (?P<digits>\b(?:plus[\s,-]{1,3})?(?:DIGIT[\s,.-]{1,3}){6,}DIGIT\b)
"""
DISGUISE = re.compile(SOURCE_DISGUISE.replace("DIGIT", f"(?:{'|'.join(DIGIT_WORDS)})"), re.VERBOSE | re.IGNORECASE)
DIGIT_WORD = re.compile("plus|" + "|".join(DIGIT_WORDS), re.IGNORECASE)


@lru_cache(maxsize=1)
def look_alikes() -> dict[int, str]:
    """ASCII character for each look-alike: listed letters, full-width forms and the digits of other scripts."""
    table = {ord(pair[0]): pair[1] for pair in LOOK_ALIKES.split()}
    table |= {code: chr(code - 0xFEE0) for code in range(0xFF01, 0xFF5F)}
    table |= {code: str(unicodedata.digit(chr(code))) for code in range(0x660, 0x1FBFA)
              if unicodedata.category(chr(code)) == "Nd"}
    return table


@lru_cache(maxsize=1)
def look_alike_pattern() -> re.Pattern:
    return re.compile("[" + re.escape("".join(map(chr, look_alikes()))) + "]")


def _emails(text: str) -> Iterator[Span]:
    """Matches of ``[A-Za-z0-9._%+-]+@`` and a dotted domain; work is linear however long the words are."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and not LOCAL_END.match(text, start - 1):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def is_card(number: str) -> bool:
    """13 to 19 digits with a valid Luhn check digit."""
    digits = [int(c) for c in number if c.isdigit()]
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return 13 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Undisguised personal data as (kind, start, end) in code points, by kind, then start."""
    spans = list(_emails(text))
    found = {"ip": [], "card": [], "phone": []}
    for run in NUMBER_RUN.finditer(text):
        for match in IP.finditer(text, *run.span()):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
                   for part in match.group().split(".")):
                found["ip"].append(("ip", *match.span()))
        found["card"] += [("card", *m.span()) for m in CARD.finditer(text, *run.span()) if is_card(m.group())]
        found["phone"] += [("phone", *m.span()) for m in PHONE.finditer(text, *run.span())
                           if 9 <= sum(c.isdigit() for c in m.group()) <= 15]
    return spans + found["ip"] + found["card"] + found["phone"]


def may_be_disguised(text: str) -> bool:
    """Cheap test that is true for every text in which ``normalised`` changes something that matters."""
    low = text.lower()
    return ("dot" in low or BRACKETED.search(text) is not None or sum(map(low.count, DIGIT_WORDS)) > 6
            or not text.isascii() and look_alike_pattern().search(text) is not None)


def normalised(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text without disguises, and the rewritten stretches as (start, end, source start, source end).

    Look-alikes are replaced one for one; only the other disguises change the length.
    """
    if not text.isascii():
        text = text.translate(look_alikes())
    pieces, stretches, source, place = [], [], 0, 0
    for match in DISGUISE.finditer(text):
        if match.lastgroup == "digits":
            new = "".join(DIGIT_WORDS.get(word.lower(), "+") for word in DIGIT_WORD.findall(match.group()))
        else:
            new = "@" if match.lastgroup.endswith("at") else "."
        place += match.start() - source
        pieces += text[source:match.start()], new
        stretches.append((place, place + len(new), *match.span()))
        place, source = place + len(new), match.end()
    return "".join(pieces) + text[source:], stretches


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Personal data that shows only in the normalised text, or reaches further there, as spans of the source text."""
    clean, stretches = normalised(text)
    if clean == text:
        return []
    spans, starts = [], [start for start, *_ in stretches]

    def to_source(place: int, is_end: bool) -> int:
        # The last stretch that begins before the place; a start may also be where a stretch begins.
        at = (bisect_left if is_end else bisect_right)(starts, place) - 1
        if at < 0:
            return place
        _, end, source_start, source_end = stretches[at]
        if place < end or place == end and is_end:
            return source_end if is_end else source_start
        return place + source_end - end

    taken = {kind: [(s, e) for k, s, e in plain if k == kind] for kind in KINDS}
    for kind, start, end in plain_spans(clean):
        start, end = to_source(start, False), to_source(end, True)
        before = bisect_right(taken[kind], start, key=lambda span: span[0]) - 1
        if before < 0 or taken[kind][before][1] < end:
            spans.append((kind, start, end))
    return spans


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """All spans as (kind, start, end, disguised), by kind, then start."""
    plain = plain_spans(text)
    spans = [(*span, False) for span in plain]
    if may_be_disguised(text):
        spans += [(*span, True) for span in disguised_spans(text, plain)]
        spans.sort(key=lambda span: (KINDS.index(span[0]), span[1]))
    return spans


def blank_out(text: str, spans: list[tuple]) -> str:
    """Replace each span by its kind in brackets; of overlapping spans, the first names the whole stretch."""
    pieces, done = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= done:
            pieces += text[done:start], f"[{kind.upper()}]"
        done = max(done, end)
    return "".join(pieces) + text[done:]


def find_private_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``spans`` and ``clean_text`` of every whole text.

    Spans are in code points with the end exclusive, by kind (e-mail, IP address, card, phone), then start.  In
    ``clean_text`` they are replaced by their kind.  NULL and empty texts have no spans; NULL stays NULL.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in rows_of_text(batch):
                found = [find_spans(text) for text in texts]
                source = batch.column("text").slice(first, len(texts))
                clean = [blank_out(text, spans) if given else None
                         for text, spans, given in zip(texts, found, source.is_valid().to_pylist())]
                names = span.names
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)),
                     pa.array([[dict(zip(names, s)) for s in spans] for spans in found], pa.list_(span)),
                     pa.array(clean, pa.string())], names=["doc_id", "spans", "clean_text"])

    keyed = keyed_texts(documents, id_col, text_col)
    return keyed.mapInArrow(find, result_schema(keyed, (
        "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>, clean_text string")))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in all documents; the checksum covers the undisguised spans."""
    found = find_private_data(spark.read.parquet(f"{root}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS),
                        F.sha2(joined(F.filter("spans", lambda s: ~s["disguised"])), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
