"""Operators on texts against plain versions, on small made-up rows that include odd ones."""

import hashlib
import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelcake.llm import (language, ngram_scoring, packing, piece_encoding, private_data, simhash, text_fingerprints,
                            toxicity, url_filter)

LONG = "many words and a few more. " * 3000
TEXTS = [None, "", " ", "a", "The cat sat on the mat.", "The cat sat on the mat.", "  two  spaces \n \n and\ttabs ",
         "naïve café über ñandú", "🙂 emoji 🙂🙂", "a\u0000b", "<|endoftext|> <s>", "x" * 3000, "ab" * 700, LONG,
         "the cat sat on a mat today and the dog sat on the cat"]


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with ids, and columns named like those that operators make."""
    rows = [(i, text, "other", 7) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, bits string, score int").repartition(3).cache()


def by_id(rows):
    return {row["doc_id"]: row for row in rows.collect()}


def words_of(text):
    return (text or "").encode().lower().split()


def test_word_model_is_a_distribution_and_its_base_score_is_exact(documents):
    model = ngram_scoring.fit_word_model(documents)
    scores = by_id(ngram_scoring.score_texts(documents, model))
    counts = Counter(word for text in TEXTS for word in [*words_of(text), None])
    total, vocabulary = sum(counts.values()), len(counts)
    assert (model.tokens, model.vocabulary) == (total, vocabulary)
    for i, text in enumerate(TEXTS):
        expected = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (vocabulary + 1)))
                       for w in [*words_of(text), None])
        assert scores[i]["base_score"] == pytest.approx(expected)
        assert scores[i]["n_tokens"] == scores[i]["n_known"] == len(words_of(text)) + 1
    # After any word, the probabilities of all known words, the end and one unknown word add up to 1.
    known = sorted({w.decode() for w in counts if w})
    for context in ("the", "cat", "unheard"):
        logs = [model.token_scores(ngram_scoring.token_hashes([f"{context} {word}"])[0])[1] for word in
                [*known, "neverseen"]]
        end = model.token_scores(ngram_scoring.token_hashes([context])[0])[1][1]
        assert sum(10 ** log[1] for log in logs) + 10 ** end == pytest.approx(1)


def plain_kneser_ney(texts, asked):
    """Log10 probability of each asked text, straight from the formulas, with dictionaries."""
    tokens = lambda text: [None, None, *words_of(text), None]
    triples = Counter(gram for text in texts for gram in zip(*(tokens(text)[i:] for i in range(3))))
    pairs = Counter(gram[1:] for gram in triples)
    words = Counter(gram[1] for gram in pairs)
    tables = [{(w,): n for w, n in words.items()}, pairs, triples]
    cuts, sums = [], []
    for table in tables:
        cuts.append([0, *ngram_scoring.discounts(np.array([list(table.values()).count(n) for n in (1, 2, 3, 4)]))])
        total, left = Counter(), Counter()
        for gram, n in table.items():
            total[gram[:-1]] += n
            left[gram[:-1]] += cuts[-1][min(n, 3)]
        sums.append((total, left))
    size = len({w for text in texts for w in [*words_of(text), None]})

    def chance(gram):
        if not gram:
            return 1 / (size + 1)
        table, cut, (total, left) = (x[len(gram) - 1] for x in (tables, cuts, sums))
        if not total[gram[:-1]]:
            return chance(gram[1:])
        n = table.get(gram, 0)
        return (n - cut[min(n, 3)] + left[gram[:-1]] * chance(gram[1:])) / total[gram[:-1]]

    return [sum(math.log10(chance(gram)) for gram in zip(*(tokens(text)[i:] for i in range(3)))) for text in asked]


def test_word_model_equals_the_plain_formulas(spark):
    draw = np.random.default_rng(2)
    words = ["w%d" % i for i in range(40)]
    texts = [" ".join(draw.choice(words, draw.integers(0, 30), p=np.arange(40, 0, -1) / 820)) for _ in range(150)]
    asked = [*texts[:20], "w1 new w2 w3", "new", "", None, "W1 w2 w39 w38 w37"]
    learned = spark.createDataFrame([(t,) for t in [*texts, *["w0 w0 w0"] * 400]], "text string").repartition(5)
    model = ngram_scoring.fit_word_model(learned)
    got = by_id(ngram_scoring.score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model))
    expected = plain_kneser_ney([*texts, *["w0 w0 w0"] * 400], asked)
    assert [got[i]["score"] for i in range(len(asked))] == pytest.approx(expected)


def test_counts_of_any_size_are_kept(tmp_path):
    numbers = np.sort(np.random.default_rng(1).choice(2**45, 5000, replace=False)).astype(np.uint64)
    counts = np.random.default_rng(2).integers(1, 300, 5000)
    counts[::500] = 2**40 + np.arange(10)
    ngram_scoring.CountTable.write(str(tmp_path), "t-0", numbers, counts, counts[::-1])
    table = ngram_scoring.CountTable(ngram_scoring.ArrayFiles(str(tmp_path)), "t", 2)
    asked = np.concatenate((numbers, numbers + np.uint64(1), np.array([0, 2**63], np.uint64)))
    rows, values = table.find(np.zeros(len(asked), np.int64), asked)
    expected = {int(n): i for i, n in enumerate(numbers)}
    assert rows.tolist() == [expected.get(int(n), -1) for n in asked]
    assert values[:, :5000].tolist() == [counts.tolist(), counts[::-1].tolist()]
    assert not table.find(np.ones(3, np.int64), asked[:3])[1].any()
    for values in (numbers, np.array([], np.uint64), np.array([2**64 - 1, 0], np.uint64)):
        assert ngram_scoring.unpack(ngram_scoring.pack(values)).tolist() == values.tolist()


def test_word_model_of_nothing_knows_nothing(documents):
    model = ngram_scoring.fit_word_model(documents.limit(0))
    rows = by_id(ngram_scoring.score_texts(documents, model))
    assert len(rows) == len(TEXTS) and all(row["n_known"] == 0 and row["score"] <= 0 for row in rows.values())


def test_languages_are_told_apart(spark, documents):
    # Made-up languages: different letters, one word in common.
    draw = np.random.default_rng(1)
    make = lambda letters: " ".join("".join(draw.choice(list(letters), 5)) for _ in range(40)) + " radio"
    rows = [(i, make("aeiouklm" if i % 2 else "ßöäüschn"), "xa" if i % 2 else "xb") for i in range(200)]
    labelled = spark.createDataFrame(rows + [(900, None, "xa"), (901, "text", None)], "doc_id long, text string, lang string")
    tagger = language.fit_language_tagger(labelled.where("doc_id >= 60"))
    found = by_id(language.label_languages(labelled, tagger))
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in rows[:60]) >= 58
    assert found[900]["lang_pred"] == "und"
    odd = by_id(language.label_languages(documents, tagger))
    assert len(odd) == len(TEXTS) and all(0 <= row["score"] <= 1 for row in odd.values())


def test_span_hashes_and_extensions(spark):
    a, b = "abcabcabd" * 30, "xyabcabcabd" + "abc" * 9
    one, two = text_fingerprints.PrefixHashes(a), text_fingerprints.PrefixHashes(b)
    for i, j in ((0, 2), (3, 2), (1, 0), (269, 3)):
        plain = len(os.path.commonprefix([a[i:], b[j:]]))
        assert text_fingerprints.common_extension(one, two, i, j) == plain
    rows = spark.createDataFrame([(i, t, t, (t or "") + "!") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, same string, more string")
    for row in text_fingerprints.compare_texts(rows, "text", ["same", "more"]).collect():
        assert row["near_same"] == 1 and row["fingerprint"] == row["same_fingerprint"] != row["more_fingerprint"]
        assert row["common_more"] == row["n_chars"] == len(TEXTS[row["doc_id"]] or "")


def test_pieces_equal_the_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = by_id(piece_encoding.decode_ids(piece_encoding.encode_texts(documents, path), path))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        assert (rows[i]["ids"], rows[i]["decoded"]) == (ids, library.decode(ids))


def test_packed_sequences_hold_every_token_once(documents):
    library = Tokenizer.from_file(packing.vocabulary_file())
    capacity = packing.Capacity(tokens=256, documents=5, attention=256 ** 2)
    rows = packing.pack_documents(documents, packing.vocabulary_file(), capacity).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((row for row in rows if row["doc_id"] == i), key=lambda row: row["piece"])
        assert sum((row["ids"] for row in pieces), []) == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(row["length"] == 256 for row in pieces[1:])
    sequences = {}
    for row in sorted(rows, key=lambda row: row["offset"]):
        held = sequences.setdefault(row["sequence_id"], [])
        assert row["offset"] == sum(held)
        held.append(row["length"])
    assert all(sum(held) <= 256 and len(held) <= 5 for held in sequences.values())


def plain_simhash(text):
    words = words_of(text)
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, documents):
    rows = by_id(simhash.near_duplicates(documents))
    prints = [plain_simhash(text) for text in TEXTS]
    assert [int(rows[i]["fingerprint"], 16) for i in range(len(TEXTS))] == prints
    assert rows[5]["component_id"] == 4 and rows[2]["component_id"] == rows[1]["component_id"] == 0


@pytest.mark.parametrize("crowded", [1, 64])
def test_close_fingerprints_connect_all_pairs_within_two_bits(spark, monkeypatch, crowded):
    from funnelcake.operators.components import connected_components
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    draw = np.random.default_rng(2)
    bits = {int(x) for x in draw.integers(-2**63, 2**63, 30)}
    for base in list(bits)[:12]:
        for _ in range(6):
            bits.add(int(np.int64(base) ^ np.bitwise_or.reduce(np.left_shift(np.int64(1), draw.integers(0, 64, 2)))))
    bits = sorted(bits)
    links = simhash.close_fingerprints(spark.createDataFrame([(b,) for b in bits], "bits long"))
    assert all((np.int64(a) ^ np.int64(b)).astype(np.uint64).item().bit_count() <= 2 for a, b in links.collect())
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    for a in bits:
        for b in bits:
            if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                assert found[a] == found[b]


def test_private_data_plain_and_disguised(spark):
    # All addresses and numbers are made up for the test.
    texts = {0: "mail ann.b@site.example.org, +1 (555) 010-2030 or 10.0.0.300 and 10.0.0.30",
             1: "ann [at] site [dot] org", 2: "bоb@site.org", 3: "card 4539 1488 0343 6467", 4: None, 5: "",
             6: "plus one five five five zero one zero two zero three zero", 7: "meet at noon", 8: "@" * 500 + " " * 500}
    rows = by_id(private_data.find_private_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    clean = {i: row["clean_text"] for i, row in rows.items()}
    assert clean == {0: "mail [EMAIL], [PHONE] or 10.0.0.300 and [IP]", 1: "[EMAIL]", 2: "[EMAIL]", 3: "card [CARD]",
                     4: None, 5: "", 6: "[PHONE]", 7: "meet at noon", 8: texts[8]}
    # The plain part of a disguised address stays a span of its own.
    assert [s["disguised"] for i in (0, 1, 2) for s in rows[i]["spans"]] == [False] * 3 + [True] * 2 + [False]


def test_bracketed_signs_are_found_without_other_hints():
    # All addresses are made up for the test.
    for opening, closing in itertools.product("[({<", "])}>"):
        for space in ("", " ", "\t", "\n", "\u00a0"):
            sign = lambda name: f"{opening}{space}{name}{space}{closing}"
            for text, kind in ((f"ann{sign('@')}site.org", "email"), (f"ann{sign('AT')}site.org", "email"),
                               (f"ann@site{sign('.')}org", "email"), (sign(".").join("1234"), "ip")):
                assert (kind, 0, len(text), True) in private_data.find_spans(text), text


def test_lexicon_counts_clean_texts_of_all_partitions(spark):
    # Made-up texts: "market" is as frequent in both classes, "grobnik" marks the toxic ones.
    make = lambda label, word: spark.createDataFrame(
        [("market" if i % 10 == 0 else word, label) for i in range(200)], "text string, label double")
    lexicon = toxicity.learn_lexicon(make(1.0, "grobnik").union(make(0.0, "friend")))
    assert "grobnik" in lexicon and "market" not in lexicon


def test_toxic_texts_score_higher(spark, documents):
    # Made-up toxic texts: an insult that only the labels reveal, and a well-known one.
    rows = [(i, ("plain words here " * (i % 7 + 1)) + (["you grobnik", "you idiot"][i % 2] if i % 5 == 0 else "friend"),
             int(i % 5 == 0)) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.where("doc_id >= 100"), frame.select("doc_id", "toxic"), trees=3)
    scores = by_id(toxicity.score_toxicity(frame, model))
    assert all(scores[i]["predicted"] == label for i, _, label in rows[:100])
    assert all(0 <= row["score"] <= 1 for row in toxicity.score_toxicity(documents, model).collect())
    assert toxicity.fit_toxicity(frame.limit(0), frame.select("doc_id", "toxic")) is None


def test_url_rules_and_verdicts(spark):
    urls = {0: "http://A.Example.NET/en/1?x=1", 1: "https://example.net/de/", 2: "http://x.org/fr/2#a", 3: None,
            4: "no address", 5: "http://net", 6: "http://myexample.com/de/1", 7: "ftp://example.com/de/", 8: ""}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    rows = {row["page_id"]: row for row in url_filter.judge_urls(pages, url_filter.RULES, trees=2).collect()}
    assert [rows[i]["rule"] for i in range(9)] == ["example.net/en/", "net/", "org/fr/", None, None, None, None,
                                                   "example.com/de/", None]
    assert [rows[i]["verdict"] for i in (0, 1, 2, 7)] == ["allow", "block", "allow", "block"]
    assert (rows[0]["host"], rows[0]["path"], rows[3]["host"], rows[5]["path"]) == ("a.example.net", "/en/1", "", "")
    assert all(row["verdict"] in ("allow", "block") for row in rows.values())


def test_url_statistics_cover_addresses_outside_the_sample(spark):
    # Only the host tells blocked from allowed; the sample leaves some hosts out.
    rules = [(("allow", "block")[n % 2], f"k{n}.org/a/") for n in range(10, 50)]
    urls = [(n * 10 + i, f"http://k{n}.org/{'b' if i == 5 else 'a'}/{i}") for n in range(10, 50) for i in range(6)]
    rows = by_id(url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules, sample=60,
                                       trees=2).withColumnRenamed("page_id", "doc_id"))
    assert all(rows[n * 10 + 5]["verdict"] == ("allow", "block")[n % 2] for n in range(10, 50))


def test_new_hosts_with_addresses_like_blocked_ones_are_blocked(spark):
    # Made-up addresses, each on a host of its own: the ones full of digits were blocked.
    rows = [(i, f"https://host{chr(97 + i % 26)}{chr(97 + i // 26)}.{'com' if i % 2 else 'org'}/"
                + ("8837261/9934/177263" if i % 2 else "about/our/garden")) for i in range(120)]
    rules = [(url_filter.BLOCK if i % 2 else url_filter.ALLOW, url.split("/")[2] + "/") for i, url in rows[:80]]
    judged = {r["page_id"]: r for r in url_filter.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    verdicts = [judged[i]["verdict"] == (url_filter.BLOCK if i % 2 else url_filter.ALLOW) for i in range(80, 120)]
    assert all(judged[i]["rule"] is None for i in range(80, 120)) and sum(verdicts) >= 38


@pytest.mark.parametrize("number", [0, 1, 2, 3, 5, 8])
def test_toxicity_with_very_few_labels(spark, documents, number):
    labels = spark.createDataFrame([(i, (i + 1) % 2) for i in range(4, 4 + number)] * 2, "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, labels)
    rows = toxicity.score_toxicity(documents, model).collect()
    assert len(rows) == len(TEXTS) and all(0 <= row["score"] <= 1 for row in rows)


def test_letters_of_any_script_but_no_number_signs():
    assert not any(map(language.has_letter, ["", "½ ² ①", "12_34", "🙂 …"]))
    assert all(map(language.has_letter, ["½a", "é", "日", "ʰ", "7ж"]))


def test_language_sample_counts_each_id_once(spark):
    rows = [(7, "la mer est belle", "fr")] * 60 + [(8, "the sea is calm", "en"), (9, None, "en"), (None, "x", "de")]
    seen = []
    original = language.train_tagger
    language.train_tagger = lambda texts, labels, **_: seen.append((texts, labels)) or original(texts, labels, steps=2)
    try:
        language.fit_language_tagger(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    finally:
        language.train_tagger = original
    assert seen == [(["la mer est belle", "the sea is calm"], ["fr", "en"])]


def test_long_words_are_merged_like_the_libraries_do():
    folder = os.environ["TOKENIZER_DIR"]
    draw = np.random.default_rng(6)
    # Texts without spaces: Chinese characters, runs of one letter, and word parts in any order.
    texts = ["".join(map(chr, draw.integers(0x4E00, 0x5200, 3000))), "a" * 3001, "banana" * 300, "mississippi" * 200,
             "中国人民" * 500, *("".join(draw.choice(["the", "ing", "ation", "ness", "issi", "aaa", "s"], n)) for n in (9, 90, 2000)),
             *("".join(draw.choice(list("abcdeins"), n)) for n in range(1, 900, 13))]
    pieces = piece_encoding.PieceCodec(os.path.join(folder, "piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    assert [ids.tolist() for ids in pieces.encode(texts)] == [library.encode(text) for text in texts]
    codec = packing.ByteCodec(os.path.join(folder, "byte_bpe_50k.json"))
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in codec.encode(texts)] == [
        library.encode(text, add_special_tokens=False).ids for text in texts]
