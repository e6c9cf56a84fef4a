"""Counts, likelihood ratios and scores of the quality rules against a plain version, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
import xxhash

from fleetlens.llm.target_likeness import likelihood_ratios, quality_rules

BUCKETS = 64


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def buckets_of(text):
    words = words_of(text)
    signed = lambda h: h - (1 << 64) if h >> 63 else h
    one = [xxhash.xxh64_intdigest(w.encode(), 42) for w in words]
    two = [xxhash.xxh64_intdigest(w.encode(), h) for h, w in zip(one, words[1:])]
    return [signed(h) % BUCKETS for h in one + two]


def plain_ratios(texts, trusted):
    raw = Counter(b for t in texts.values() for b in buckets_of(t))
    target = Counter(b for i in trusted if i in texts for b in buckets_of(texts[i]))
    total, everything = sum(target.values()), sum(raw.values())
    return [math.log((target[b] + 10 * raw[b] * BUCKETS / everything + 1e-3) / (total + 10 * BUCKETS)
                     / ((raw[b] + 1e-3) / everything)) if raw[b] else 0.0 for b in range(BUCKETS)]


def plain_counts(text):
    words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for w in words for c in w),
            len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    some = "der die das naïve é #tag a*b $5 50% x|y <b> word another".split()
    passage = " ".join(rng.choice(some) + str(i) for i in range(12))
    made = {i: rng.choice([" ", "\n", "\t "]).join(
        rng.choice([*some, passage, "same line\nsame line"]) for _ in range(rng.randrange(40))) for i in range(120)}
    return made | {900: None, 901: "", 902: " \n\t", 903: "one", 904: passage + "\n" + passage}


def test_rules_equal_the_plain_version(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, page string")
    trusted = [*range(0, 120, 3), 3, 900, 5_000]              # one twice, one without text, one unknown
    ids = spark.createDataFrame([(i, 1) for i in trusted] + [(None, 1)], "doc_id long, slot int")
    ratios = likelihood_ratios(docs, ids, BUCKETS)
    assert ratios == pytest.approx(plain_ratios(texts, set(trusted)), abs=1e-9)
    rows = quality_rules(docs, ratios, least_score=0.0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, *rest = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, *rest)
        score = sum(ratios[b] for b in buckets_of(texts[r.doc_id])) / max(1, 2 * n - 1)
        assert r.score == pytest.approx(score, abs=1e-5)
        assert r.base_failed == (n < 20 or 100 * r.n_repeat_words > 30 * n)
        assert r.kept == (not r.base_failed and r.score >= 0)


def test_without_documents_or_trusted_ones_all_ratios_are_zero(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    nobody = spark.createDataFrame([], "doc_id long")
    assert set(likelihood_ratios(docs, nobody, BUCKETS)) == set(likelihood_ratios(docs.limit(0), nobody, BUCKETS)) == {0.0}
