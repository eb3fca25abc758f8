"""Links and groups of two tokenizers' tokens against a plain search with the tokenizers' own libraries."""

import hashlib
import json
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from funnelcake.llm.token_alignment import STRIDE, align_tokenizers, lockstep

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def plain_encoders():
    with open(A, encoding="utf-8") as file:
        vocabulary = json.load(file)
    vocabulary["added_tokens"], vocabulary["post_processor"] = [], None
    a = tokenizers.Tokenizer.from_str(json.dumps(vocabulary))
    b = sentencepiece.SentencePieceProcessor(model_file=B)

    def spans(text):
        """A's and B's tokens as (id, first byte, end), or nothing where B does not spell the text."""
        if not text:
            return [], []
        spaced = " " + text
        sizes = [len(c.encode()) for c in spaced]
        ids = a.encode(spaced, add_special_tokens=False)
        pieces = [b.id_to_piece(i) for i in b.encode(text)]
        spelled = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b.encode(text), pieces)]
        if b"".join(spelled) != spaced.encode():
            return [], []
        assert sum(map(len, ids.tokens)) == sum(sizes)
        a_ends, b_ends = np.cumsum(list(map(len, ids.tokens))), np.cumsum(list(map(len, spelled)))
        return ([(i, end - len(t), end) for i, t, end in zip(ids.ids, ids.tokens, a_ends)],
                [(i, end - len(s), end) for i, s, end in zip(b.encode(text), spelled, b_ends)])

    return spans


def by_search(texts):
    spans, found, seen = plain_encoders(), [], Counter()
    for text in texts:
        a, b = spans(text or "")
        links = [(i, j) for i, start, end in a for j, first, last in b if first < end and start < last]
        ends = sorted({x[2] for x in a} & {x[2] for x in b})
        groups = ["|".join(",".join(str(i) for i, _, end in side if before < end <= stop) for side in (a, b))
                  for before, stop in zip([0, *ends], ends)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        found.append((len(a), len(b), len(groups), links, digest))
        seen.update(set(links))
    best = Counter()
    for (i, _), n in seen.items():
        best[i] = max(best[i], n)
    return [(n_a, n_b, groups, len(links), sum(seen[x] == best[x[0]] for x in links), sum(seen[x] for x in links), digest)
            for n_a, n_b, groups, links, digest in found]


def test_equal_to_a_plain_search(spark):
    # Made-up texts, among them strings of special tokens, signs that only bytes can spell, and the space sign itself.
    texts = ["The ferry left at noon, the gulls stayed.", "antidisestablishmentarianism!!", None, "", " ", "  two  gaps ",
             "Grüße aus Köln – 12345 ☃ 🜨", "a <|endoftext|> b <s> </s> <unk>", "it▁s", "the the the", "the the the",
             "don't we'll\n\n\tyes", "日本語のテキスト", "x" * 700, "\u0000\u0001", "é" + "é"]
    rows = [(i, text, i) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_a long").repartition(3)
    got = {row[0]: tuple(row)[1:] for row in align_tokenizers(documents, A, B).collect()}
    assert [got[i] for i in range(len(texts))] == by_search(texts)


def test_equal_to_a_plain_search_on_documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").where("length(text) < 3000").select("doc_id", "text").limit(
        60).collect()
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {row[0]: tuple(row)[1:] for row in align_tokenizers(documents, A, B).collect()}
    assert [got[row["doc_id"]] for row in rows] == by_search([row["text"] for row in rows])


def test_empty_tables_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert align_tokenizers(spark.createDataFrame([], schema), A, B).count() == 0
    rows = align_tokenizers(spark.createDataFrame([(None, "one"), (None, "one"), (7, None)], schema), A, B).collect()
    assert sorted(row["n_links"] for row in rows) == [0, 1, 1]
    assert sorted(row["count_sum"] for row in rows) == [0, 2, 2]


@pytest.mark.parametrize("seed", range(5))
def test_lockstep_walks_long_texts_from_several_places(seed):
    random = np.random.default_rng(seed)
    total = 40 * STRIDE
    a, b = (np.append(np.sort(random.choice(np.arange(1, total), total // share, replace=False)), total)
            for share in (2, 3))
    a_links, b_links, a_cuts, b_cuts = lockstep(a, b)
    starts = [np.append(0, ends[:-1]) for ends in (a, b)]
    expected = {(i, j) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < b[j] and starts[1][j] < a[i]}
    assert len(a_links) == len(expected) and set(zip(a_links.tolist(), b_links.tolist())) == expected
    assert sorted(a[a_cuts]) == sorted(b[b_cuts]) == sorted(set(a) & set(b))
