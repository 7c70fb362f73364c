"""Operators that weigh documents, phrases and lines by counts over the whole corpus, against plain versions."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import line_dedup, phrases, resampling
from shelfcast.llm.perfect_hash import PerfectHash
from shelfcast.llm.ranking import rank_rows


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_ranks_follow_the_order_over_many_partitions(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 1000).alias("v"), "id").repartition(13)
    found = rank_rows(rows, [F.desc("v"), F.asc("id")]).collect()
    assert [(r["v"], r["id"]) for r in sorted(found, key=lambda r: r["rank"])] == sorted(((r["v"], r["id"]) for r in found), key=lambda p: (-p[0], p[1]))
    assert {r["rank"] for r in found} == set(range(1, 5001))


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_version(spark, documents, longest, monkeypatch):
    monkeypatch.setattr(resampling, "CHARS_AT_A_TIME", 500)
    rng = np.random.default_rng(11)
    words = [f"w{i}" for i in range(60)] + ["É", "日本", "x-y", "A1"]
    rows = [(i, " ".join(rng.choice(words, rng.integers(0, 60))), "s") for i in range(300)]
    rows += [(900, None, "s"), (901, "", None), (902, "?! \x00", "s"), (903, "w1 W2, " * 3000, "s"), (None, "w3 " * 30, "s"), (5, "w4 " * 25, "s"), (5, "w4 " * 25, "s")]
    wanted = [(1, "w1 w2 w3 w4 w5 É"), (2, "w1 w1"), (3, None)]
    target = spark.createDataFrame(wanted, "item_id long, text string")

    def buckets(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        return len(found), [zlib.crc32(" ".join(found[i : i + n]).encode()) % 100 for n in range(1, longest + 1) for i in range(len(found) - n + 1)]

    s, t = (Counter(b for row in side for b in buckets(row[1])[1]) for side in (rows, wanted))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 100) / ((s[b] + 1) * (t.total() + 100)))) for b in range(100)]
    expected, able = [], []
    for doc, text, _ in rows:
        size, own = buckets(text)
        weight = math.floor(sum(gain[b] for b in own) / len(own)) if own else 0
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append((doc, len(own), weight, score))
        if size >= 20:
            able.append((-score, doc is None, doc or 0))
    found = resampling.resample(documents(rows), target, 25, 7, longest, 100).collect()
    assert Counter((r["id"], r["n_features"], r["weight"], r["score"]) for r in found) == Counter(expected)
    drawn = sorted((r["rank"], r["id"]) for r in found if r["rank"] is not None)
    best = sorted(able)[: len(able) * 25 // 100]
    assert drawn == [(rank, None if last else doc) for rank, (_, last, doc) in enumerate(best, 1)]
    assert resampling.resample(documents(rows).limit(0), target.limit(0), 25, 7).count() == 0


def _plain_phrases(rows, least, most, longest=5):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        able = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in able.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside[p[i : i + n]], a)
        kept = []
        for p, a in able.items():
            if inside[p] < a:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), a, f[p[:k]], f[p[k:]], totals[lang], score))
        result += [(lang, rank, p.decode(), *rest) for rank, (_, _, p, *rest) in enumerate(sorted(kept)[:most], 1)]
    return sorted(result)


def test_phrases_equal_counting_every_sequence(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PERIOD", 3)
    monkeypatch.setattr(phrases, "HELD", 50)
    rng = np.random.default_rng(12)
    words = [f"w{i}" for i in range(15)] + ["É", "New\tYork", "a\x1cb", "x,", "y\n"]
    odds = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, rng.integers(0, 80), p=odds / odds.sum())) for _ in range(150)]
    rows = [(lang, text, "kept") for text in texts for lang in ("en", None)][:250] + [("de", texts[0], "kept")] * 40 + [("und", None, "kept"), ("en", "", "kept"), ("fr", "w " * 30_000, "kept"), (None, "Of The Top of the top OF THE TOP. " * 30, "kept")]
    table = spark.createDataFrame(rows, "lang string, text string, phrase string")
    found = sorted(tuple(row) for row in phrases.mine_phrases(table, 20, 50).collect())
    assert found == _plain_phrases([(lang, text) for lang, text, _ in rows], 20, 50)
    assert phrases.mine_phrases(table.limit(0), 20, 50).count() == 0


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    # Frequencies made up for the test: of a corpus of many trillion words.
    a, left, right, n = 9_999_999_999_999, 99_999_999_999_998, 9_999_999_999_999, 99_999_999_999_999_999
    sequences = spark.createDataFrame([("x", "p q", a, 2), ("x", "p", left, 1), ("x", "q", right, 1)], "lang string, phrase string, f long, size int")
    row = phrases.score_phrases(sequences, spark.createDataFrame([("x", n)], "lang string, n long")).first()
    assert row["score"] == 1000 * a * n // (left * right)


def test_perfect_hash_numbers_every_key():
    keys = np.random.default_rng(13).integers(0, 2**64, (20_000, 2), dtype=np.uint64)
    keys[:100, 0] = keys[0, 0]
    assert sorted(PerfectHash.build(keys)(keys).tolist()) == list(range(20_000))
    assert PerfectHash.build(keys[:0])(keys[:3]).tolist() == [-1] * 3


def test_shared_lines_stay_in_one_document(documents, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES", 40)
    monkeypatch.setattr(line_dedup, "PROBES", 100)
    rng = np.random.default_rng(14)
    lines = [f"shared line number {i} of all" for i in range(200)] + ["short", "", "  Shared Line NUMBER 7 of all\t\r", "é" * 20, "é" * 19]
    odds = 1 / np.arange(1, len(lines) + 1)
    rows = [(i, "\n".join(["the one line that every document has"] * 2 + rng.choice(lines, rng.integers(0, 30), p=odds / odds.sum()).tolist()), "s") for i in range(400)]
    rows += [(900, None, "s"), (901, "", None), (902, "\n\n", "s"), (None, rows[0][1], "s"), (903, "a line of its own, long enough\n" * 20_000, "s")]
    key = {text: _lower(text.strip(" \t\n\x0b\x0c\r")) for _, whole, _ in rows for text in (whole or "").split("\n")}
    held = defaultdict(list)
    for doc, text, _ in rows:
        if doc is not None:
            for own in {key[line] for line in (text or "").split("\n")}:
                held[own].append(doc)
    expected = Counter()
    for doc, text, _ in rows:
        whole = (text or "").split("\n")
        kept = [line for line in whole if doc is None or len(key[line]) < 20 or len(held[key[line]]) < 3 or max(held[key[line]]) == doc]
        expected[doc, "\n".join(kept), len(whole), len(whole) - len(kept)] += 1
    assert Counter(tuple(row) for row in line_dedup.drop_shared_lines(documents(rows)).collect()) == expected
    assert line_dedup.drop_shared_lines(documents(rows).limit(0)).count() == 0
