"""Phrase mining, whitening and SimHash groups against plain versions, on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fleetlens.llm import simhash
from fleetlens.llm.collocations import collocations, phrase_counts
from fleetlens.llm.simhash import simhash_components
from fleetlens.llm.whitening import pivoted_cholesky, principal_components, whiten

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# --- phrases

def made_up_texts(rows=400):
    rng = random.Random(11)
    common = "new york city hall|hot dog|New York|out of the box|of the".split("|")
    words = [*common, *"a b c d é ü naïve x y . , \n \t ; :".split(" "), "\x0b", "!"]
    texts = [(rng.choice(["en", "de", None]), " ".join(rng.choice(words) for _ in range(rng.randrange(60))))
             for _ in range(rows)]
    return [*texts, ("en", None), ("en", ""), (None, " \n"), ("fr", "seul"), ("en", "hot dog " * 4000)]


def plain_counts(rows, longest=4):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(FOLD)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    counts[lang or "und", tuple(words[i:i + k])] += 1
    return counts, totals


def plain_collocations(rows, least, share, top):
    counts, totals = plain_counts(rows)
    phrases = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    found = defaultdict(list)
    for (lang, words), a in phrases.items():
        around = [b for (other, longer), b in phrases.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if any(100 * b >= share * a for b in around):
            continue
        score, k = min((2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k)
                       for k in range(1, len(words)))
        found[lang].append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return sorted((lang, i + 1, p.decode(), -a, l, r, totals[lang], -score) for lang, rows in found.items()
                  for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top]))


@pytest.mark.parametrize("bits", [15, 20])             # a crowded and a roomy table of rare pairs
def test_phrases_equal_the_plain_version(spark, bits):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, words string, a int")
    found = collocations(docs, least=12, top=40, table_bits=bits)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 12, 80, 40)


def test_phrase_counts_keep_every_frequent_phrase(spark):
    rows = made_up_texts(150)
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = {(r.lang, tuple(r.words)): r.a for r in phrase_counts(docs, longest=3, least=5, table_bits=16).collect()}
    counts, totals = plain_counts(rows, 3)
    expected = {p: a for p, a in counts.items() if a >= 5} | {(lang, ()): n for lang, n in totals.items() if n}
    assert found == expected


def test_phrases_of_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string"), table_bits=15).count() == 0


# --- whitening

def test_components_of_random_matrices():
    rng = np.random.default_rng(2)
    for size, rank in ((1, 1), (5, 5), (8, 3), (17, 16)):
        factor = rng.normal(size=(size, rank)) * 10.0 ** rng.uniform(-3, 3, rank)
        scatter = factor @ factor.T
        assert np.allclose(pivoted_cholesky(scatter) @ pivoted_cholesky(scatter).T, scatter)
        values, axes = principal_components(scatter)
        assert len(values) == rank
        assert np.allclose(values, np.linalg.eigvalsh(scatter)[::-1][:rank], rtol=1e-9, atol=1e-9 * values[0])
        assert np.allclose(axes.T @ axes, np.eye(rank), atol=1e-9)
    assert len(principal_components(np.zeros((4, 4)))[0]) == 0


def test_whitened_vectors_equal_the_plain_version(spark):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(200, 6)) * [9, 5, 3, 2, 1, 0.5] + 100).astype(float)
    odd = [None, [], [1.0] * 5, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1e300] * 6]
    rows = [(i, v.tolist(), 0.0) for i, v in enumerate(data)] + [(1000 + i, v, 0.0) for i, v in enumerate(odd)]
    rows.append(rows[0])                                     # a repeated row counts twice
    table = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened double"), 4).toPandas()
    x = np.floor(1024 * np.vstack((data, data[:1]))) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    wanted = ((x - sums / n) @ axes / np.sqrt(values))[:, ::-1][:, :4]
    table = table.sort_values(["vec_id", "component"], kind="stable")
    assert table.n.eq(n).all() and table.component.value_counts().to_dict() == dict.fromkeys((1, 2, 3, 4), n)
    # Rows of vector 0 come first, twice each component.
    found = table[table.vec_id > 0].whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(np.abs(found), np.abs(wanted[1:-1]), atol=1e-9)
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x[1:-1]]
    assert [int(d) for d in table[(table.component == 1) & (table.vec_id > 0)].deviation] == exact
    assert np.allclose(table.groupby("component").explained.first(), values[::-1][:4] / values.sum())
    assert table.identity_error.max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)], [(1, [])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0


def test_large_deviations_stay_exact(spark):
    rows = [(1, [2.0 ** 41]), (2, [-2.0 ** 41]), (3, [0.5])]
    found = {r.vec_id: int(r.deviation) for r in whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    steps = [int(1024 * v[0]) + 100_000 for _, v in rows]
    assert found == {i + 1: (3 * x - sum(steps)) ** 2 for i, x in enumerate(steps)}


# --- fingerprints

def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(FOLD))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable from each, where ``prints`` maps ids to fingerprints."""
    group = {i: i for i in prints}
    changed = True
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("largest_point", [20_000, 3])     # the second splits every crowded point
def test_fingerprint_groups_equal_the_plain_version(spark, largest_point):
    rng = random.Random(5)
    texts = [None, "", " \n", "One", "one", "a b c", "a b c d", "Déjà vu encore une fois"]
    for _ in range(25):
        base = [rng.choice("abcdefgh") + str(rng.randrange(30)) for _ in range(rng.randrange(5, 200))]
        for edits in (0, 0, 1, 1, 2):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(rng.choice(["  ", " ", "\n"]).join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id)
             for r in simhash_components(docs, largest_point=largest_point).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_groups(prints)
    assert found == {i: (prints[i], groups[i]) for i in prints}
    assert len(set(groups.values())) < len(texts) - 30


def test_fingerprints_that_differ_in_up_to_four_bits_meet():
    import pyarrow as pa

    rng = np.random.default_rng(8)
    for apart in (1, 2, 3, 4, 5):
        for _ in range(300):
            a = int(rng.integers(0, 1 << 63, dtype=np.uint64))
            b = a
            for bit in rng.choice(63, apart, replace=False).tolist():
                b ^= 1 << bit
            batch = pa.RecordBatch.from_arrays([pa.array([a, b], pa.int64())], ["fingerprint"])
            links = simhash._compare(pa.Table.from_batches(simhash._points([batch])))
            assert len(links) == (apart <= 4)


def test_fingerprints_of_an_empty_table_and_a_long_text(spark):
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    long_text = " ".join(str(i % 977) for i in range(200_000))
    assert simhash.simhash(long_text.encode()) % (1 << 64) == plain_fingerprint(long_text)
