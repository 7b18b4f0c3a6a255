"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from relgraph.llm import (exact_dedup, language_id, line_dedup, lm_score, packing, piece_codec,
                          quality_ranker, quality_rules, secret_scan, subwords)
from relgraph.session import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size string, grp string"
#: Null, empty, blank, repeated and very long texts, and letters that grow when lowered.
ODD = [None, "", " \n\t ", "word", "word", "İstanbul ▁ x  y", "a" * 30_000, "one two three four five " * 2_000]


def pieces_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def table(spark, texts, langs=None):
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, lang, None, len(t or ""), "r", "s", "g")
                                  for i, (t, lang) in enumerate(zip(texts, langs, strict=True))], SCHEMA)


def invented_texts(n: int, seed: int = 0) -> list[str]:
    """Random prose with exact copies, near copies and a passage that many texts share."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]
    passage = draw.choices(vocabulary, k=12)
    texts = []
    for _ in range(n):
        kind = draw.random()
        if texts and kind < 0.2:
            texts.append(draw.choice(texts))
        elif texts and kind < 0.5:
            words = draw.choice(texts).split(" ")
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(draw.choices(vocabulary, k=draw.randint(1, 60)) + passage * (kind > 0.8)))
    return texts


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(spark, keep):
    texts = ODD + invented_texts(60)
    pick = min if keep == "smallest" else max
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(table(spark, texts), keep=keep).collect()}
    for i, text in enumerate(texts):
        same = [j for j, t in enumerate(texts) if (t or "") == (text or "")]
        row = got[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (pick(same), len(same), pick(same) == i)
        assert row["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_exact_duplicates_survive_a_hash_collision(spark):
    found = exact_dedup.exact_duplicates(table(spark, ["a", "b", "a"]), hash_of=lambda text: F.unhex(F.lit("00")))
    assert {(r["doc_id"], r["keep_id"]) for r in found.collect()} == {(0, 0), (1, 1), (2, 0)}


def test_dropping_exact_duplicates_keeps_one_of_repeated_rows(spark):
    docs = table(spark, ["a", "b", "a"])
    kept = exact_dedup.drop_exact_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(0, "a"), (1, "b")]


def test_quality_counts_and_verdicts(spark):
    clean = [f"the {a} of {b} and a {c} is for that" for a, b, c in
             itertools.islice(itertools.permutations(["house", "tree", "river", "cloud", "stone", "field"], 3), 60)]
    good = [" ".join(random.Random(i).sample(clean, 12)) for i in range(20)]
    texts = [*good, " ".join(f"{w}***" for w in good[0].split()), "same words again " * 40, "x\nx\n\n\nx", *ODD]
    got = {r["doc_id"]: r for r in quality_rules.quality_verdicts(table(spark, texts, ["en"] * len(texts))).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        assert (got[i]["n_words"], got[i]["n_repeat_words"], got[i]["n_dup_lines"]) == (
            len(words), len(covered), len(lines) - len(set(lines)))
        assert got[i]["word_chars"] == sum(len(w.decode()) for w in words)
        assert got[i]["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
    assert got[20]["n_symbols"] == 3 * len(good[0].split()) and not got[20]["kept"]
    assert all(got[i]["kept"] for i in range(20) if not got[i]["base_failed"])


def test_texts_of_small_languages_are_not_held_against_large_ones(spark):
    draw = random.Random(10)

    def prose(letters: str, n: int) -> str:
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(n))

    # Random letters stand for texts: many in one language, ten long ones in Arabic, one in Korean.
    texts = [prose("abcdefgh", 60) for _ in range(1200)] + [prose("ابتثجحخد", 11_000) for _ in range(10)]
    texts += [prose("가나다라마바사", 200), prose("#*$%", 200), prose("#*$%", 200), "가나 " * 60]
    langs = ["en"] * 1200 + ["ar"] * 10 + ["ko", "ar", "en", "ko"]
    rows = {r["doc_id"]: r for r in quality_rules.quality_verdicts(table(spark, texts, langs)).collect()}
    assert len(rows) == len(texts) and all(rows[i]["kept"] for i in range(1211))
    assert rows[1200]["character_distance"] < 0.1 and rows[1210]["character_distance"] is None
    assert not any(rows[i]["kept"] for i in (1211, 1212, 1213))


def test_secrets_are_found_and_masked(spark):
    # All credentials here are made up for the test.
    body = "A1b2C3d4E5" * 3
    value, check = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        check = secret_scan.BASE62[digit] + check
    texts = ['x api_key = "abcdef123" y', "token: token: abcdef", f"é AKIA{'B' * 16} {'0a' * 12}", f"ghp_{body}{check} z",
             f"ghp_{body}AAAAAA", *ODD]
    rows = {r["doc_id"]: r for r in secret_scan.scan_secrets(table(spark, texts)).collect()}
    assert rows[0]["spans"] == "assign:2:22" and rows[1]["spans"] == ""
    assert rows[2]["spans"] == "access:2:22,hex:23:47"
    assert rows[3]["spans"] == "token:0:40" and rows[4]["spans"] == ""
    assert rows[5]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    masked = {r["doc_id"]: r for r in secret_scan.mask_secrets(table(spark, texts), length_col="n_chars").collect()}
    assert masked[0]["text"] == "x [SECRET]\" y" and masked[0]["n_chars"] == len(masked[0]["text"])
    # A run of 30,000 a's is a hexadecimal key by the rule; no other odd text holds a secret.
    changed = [i for i, t in enumerate(ODD) if masked[i + 5]["text"] != t]
    assert changed == [6]


def test_packing_is_gapless_and_tight(spark):
    texts = ODD + invented_texts(200, 1)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(table(spark, texts), file, capacity=128, with_ids=True).collect()
    whole = packing.wordwise_tokenizer(file).tokenizer
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = [x for r in pieces for x in r["ids"]]
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r["length"] == 128 for r in pieces[:-1])
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in pieces)
    ends: Counter[int] = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 128
    assert len(ends) <= math.ceil(sum(ends.values()) / 128) * 1.02 + 1


def test_lattice_sums_all_segmentations():
    vocab = subwords.vocabulary(pieces_file())
    number = {p: i for i, p in enumerate(vocab.pieces)}

    def brute(text: bytes) -> float:
        if not text:
            return 1.0
        return sum(math.exp(vocab.log_prior[number[text[:k]]]) * brute(text[k:])
                   for k in range(1, len(text) + 1) if text[:k] in number)

    words = [b"the", b"", "été".encode(), b"thenation"]
    got = subwords.log_probabilities(vocab, words, vocab.log_prior[:, None])[:, 0]
    assert np.allclose(got, [math.log(brute(b" " + w)) for w in words])


def test_likelihood_prefers_text_like_its_training(spark):
    texts = ODD + invented_texts(150, 2)
    docs = table(spark, texts)
    rows = {r["doc_id"]: r for r in lm_score.likelihoods(docs, pieces_file(), F.col("doc_id") % 5 != 1).collect()}
    counts: Counter[bytes] = Counter()
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts]
    for i, own in enumerate(tokens):
        counts.update(own if i % 5 != 1 else [])
    total, types = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in own)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))
        assert rows[i]["train_tokens"] == total and rows[i]["base_score"] == pytest.approx(base)
        assert -math.inf < rows[i]["score"] < 0
    held = [i for i in range(len(ODD), len(texts)) if i % 5 == 1]
    strange = table(spark, [" ".join("qzx" + w[::-1] for w in texts[i].split()) if i in held else t
                            for i, t in enumerate(texts)])
    other = {r["doc_id"]: r["score"] for r in
             lm_score.likelihoods(strange, pieces_file(), F.col("doc_id") % 5 != 1).collect()}
    assert all(rows[i]["score"] > other[i] for i in held)


def test_language_is_found_on_held_out_texts(spark):
    words = {"en": "the house of that with and from this".split(), "de": "das haus und nicht mit der von ein".split(),
             "fr": "la maison et dans une que pour les".split()}
    langs = [lang for lang in words for _ in range(30)]
    texts = [" ".join(random.Random(i).choices(words[lang], k=20)) for i, lang in enumerate(langs)]
    docs = table(spark, [*texts, None, "123 ***"], [*langs, "en", None])
    rows = language_id.identify_languages(docs, pieces_file(), F.col("doc_id") % 3 != 0).collect()
    found = {r["doc_id"]: r["lang_pred"] for r in rows}
    assert all(found[i] == langs[i] for i in range(0, len(langs), 3))
    assert found[len(langs)] == found[len(langs) + 1] == "und"


def test_piece_codec_takes_the_best_path_and_returns_the_text(spark):
    codec = piece_codec.piece_codec(pieces_file())

    def best(text: str) -> float:
        scores = [0.0]
        for end in range(1, len(text) + 1):
            ways = [scores[a] + codec.score[text[a:end]][0] for a in range(max(0, end - codec.longest), end)
                    if text[a:end] in codec.score]
            scores.append(max([*ways, scores[end - 1] + codec.lowest] if text[end - 1] not in codec.score else ways))
        return scores[-1]

    text = " " + "".join(random.Random(3).choices("thenationé☃", k=400))
    parts = list(codec.stream(text, window=20))
    ids = [i for part in parts for i in part]
    assert len(parts) > 1 and ids == [i for part in codec.stream(text, window=10_000) for i in part]
    by_id = {i: s for s, i in codec.score.values()}
    unknown = ids.count(codec.byte_ids[ord(" ")])  # the vocabulary has no usable lone space
    assert sum(by_id.get(i, 0.0) for i in ids) + unknown * codec.lowest == pytest.approx(best(text))
    encoded = piece_codec.encode_documents(table(spark, ODD), pieces_file())
    decoded = piece_codec.decode_documents(encoded, pieces_file())
    assert all(r["text"] == (ODD[r["doc_id"]] or "") for r in decoded.collect())


def test_ranker_reads_texts_once_and_scores_from_their_measures(spark, tmp_path):
    # Made-up texts.
    rows = [(i, "Plain words in a calm line." if i % 2 else "BUY $$$ NOW !!! ###") for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    scored = quality_ranker.quality_scores(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    assert not set(scored.inputFiles()) & set(docs.inputFiles())
    assert {r["doc_id"]: r["predicted"] for r in scored.collect()} == {i: i % 2 for i in range(40)}


def test_ranker_separates_held_out_texts(spark):
    texts = invented_texts(200, 4)
    good = [i % 4 != 0 for i in range(200)]
    docs = table(spark, [t if g else "!!! ".join(t.upper().split()) + "!!!" for t, g in zip(texts, good, strict=True)] + ODD)
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good) if i % 3], "doc_id long, quality int")
    rows = quality_ranker.quality_scores(docs, labels).collect()
    held = [r for r in rows if r["doc_id"] < 200 and r["doc_id"] % 3 == 0]
    assert np.mean([r["predicted"] == good[r["doc_id"]] for r in held]) > 0.9
    assert len(rows) == 200 + len(ODD) and all(0 <= r["score"] <= 1 for r in rows)


def test_every_labelled_text_is_learned_from():
    draw = np.random.default_rng(3)
    table, good = draw.random((900, 4)), draw.random(900) < 0.1
    apart = quality_ranker.preferences(table, good)
    sides = {tuple(np.round(g - b, 12)): (i, j) for i, g in enumerate(table) if good[i] for j, b in enumerate(table) if not good[j]}
    met = Counter(x for row in apart for x in sides[tuple(np.round(row, 12))])
    assert len(met) == 900 and min(met.values()) == quality_ranker.PARTNERS


def test_distinct_words_are_counted_in_the_whole_text():
    varied, draw = [f"w{i}" for i in range(200)], random.Random(9)
    for words in ([], ["a"], ["a"] * 3, varied, varied + ["a", "b"] * 300, draw.choices(varied, k=777)):
        windows = [words[i:i + 200] for i in range(max(len(words) - 199, 1))]
        expected = np.mean([len(set(w)) / max(len(w), 1) for w in windows])
        got = quality_ranker.measures(" ".join(words))[quality_ranker.MEASURES.index("distinct")]
        assert got == pytest.approx(expected)


def lowest_ids(n: int, alike) -> list[int]:
    """Smallest index that links lead to, by comparing all pairs."""
    group = list(range(n))
    for i, j in itertools.combinations(range(n), 2):
        if group[i] != group[j] and alike(i, j):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return group


def test_an_edit_changes_two_character_bits_at_most():
    draw = random.Random(8)
    for _ in range(300):
        line = "".join(draw.choices("abc XYZ019é☃", k=30))
        at = draw.randrange(30)
        edited = line[:at] + draw.choice(["", "q", f"q{line[at]}"]) + line[at + 1:]
        apart = np.array([line_dedup.character_bits(line) ^ line_dedup.character_bits(edited)]).view(np.uint64)
        assert np.bitwise_count(apart)[0] <= 2


def test_copied_lines(spark):
    draw = random.Random(6)
    lines = ["".join(draw.choices("abc de", k=40)) for _ in range(15)]
    lines += [x[:9] + "z" + x[9 + k:] for x in lines for k in (0, 1, 4)]
    lines += ["All rights reserved.", "All rights reserved", "}", "x" * 23, "x" * 24, " "]
    texts = ["\n".join(draw.choices(lines, k=4)) for _ in range(25)] + ["}\n\n}", "All rights reserved. "] * 2 + ODD
    flat = [(i, k, x.strip()) for i, t in enumerate(texts) for k, x in enumerate((t or "").split("\n"))]
    flat = [x for x in flat if x[2]]

    def distance(one: str, other: str) -> int:
        row = list(range(len(other) + 1))
        for i, x in enumerate(one, 1):
            row, last = [i], row
            for j, y in enumerate(other, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    compared = lambda x: line_dedup.MIN_CHARS <= len(x) < 100
    group = lowest_ids(len(flat), lambda i, j: flat[i][2] == flat[j][2] or (
        compared(flat[i][2]) and compared(flat[j][2]) and distance(flat[i][2], flat[j][2]) <= 2))
    expected = {i: [] for i in range(len(texts))}
    for at, (i, k, _) in enumerate(flat):
        if group[at] != at:
            expected[i].append(k)
    rows = line_dedup.copied_lines(table(spark, texts)).collect()
    assert {r["doc_id"]: r["copied"] for r in rows} == expected


def test_number_signs_are_no_letters():
    assert language_id.letters("½ ² ① ٣ 一 Straße_x").split() == ["一".encode(), "straße".encode(), b"x"]
