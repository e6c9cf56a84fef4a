"""The corpus operators on small made-up rows, against plain Python versions."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest

from fleetlens.llm.bpe import decode_ids, encode_texts, word_encoder
from fleetlens.llm.components import connected_components
from fleetlens.llm.main_text import main_text
from fleetlens.llm.nearest import nearest_neighbours
from fleetlens.llm.ngram_join import _folded, _outline, _surely_links, ngram_jaccard_components
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.sharding import shard_by_bytes
from fleetlens.llm.target_likeness import likelihood_ratios, quality_rules
from fleetlens.llm.toxicity import fit_toxicity, score_toxicity
from fleetlens.llm.quality_fm import fit_quality, score_quality
from fleetlens.llm.url_reputation import host_reputation, url_verdicts

DOCS = "doc_id long, text string, entry string"     # entry clashes with names used inside


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)


def made_up_texts():
    rng = random.Random(3)
    word = lambda: rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) + str(rng.randrange(40))
    texts = [None, "", " \n", "one two", "One  two", "one two three"]
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(20, 90))]
        for edits in (0, 0, 1, 2, 4):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("list_rows", [50_000, 3])         # the second cuts nearly every list
def test_similarity_groups_equal_brute_force(spark, list_rows):
    texts = made_up_texts()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group, links = list(range(len(texts))), [set() for _ in texts]
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                links[a].add(b)
                links[b].add(a)
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: r for r in ngram_jaccard_components(docs(spark, texts), list_rows=list_rows).collect()}
    assert len(found) == len(texts)
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    for i, known in enumerate(links):
        assert found[i].linked_to in known if known else found[i].linked_to is None
    assert ngram_jaccard_components(docs(spark, texts).limit(0)).count() == 0


def test_documents_of_one_template_are_told_apart_in_blocks(spark):
    rng = random.Random(8)
    template = " ".join(f"t{i}" for i in range(60))
    texts = [template + " " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(40)]
    texts += [texts[0] + " end", texts[7] + " end"]
    found = {r.doc_id: r.component_id for r in ngram_jaccard_components(docs(spark, texts), list_rows=8).collect()}
    assert found == {i: i for i in range(40)} | {40: 0, 41: 7}


def test_outlines_never_pass_sets_that_differ_too_much():
    rng = np.random.default_rng(4)
    sure = 0
    for size in [40, 300, 2_000, 20_000] * 50:
        shared = rng.integers(0, 2**63, size, dtype=np.uint64)
        # Two sets with just too many differing shingles, and two with half as many.
        for differing, links in ((2 * size // 6 + 2, False), (size // 6, True)):
            own = rng.integers(0, 2**63, differing, dtype=np.uint64)
            a, b = _outline(np.concatenate((shared, own[::2]))), _outline(np.concatenate((shared, own[1::2])))
            n = min(len(a), len(b))
            apart = (int.from_bytes(_folded(a, n)) ^ int.from_bytes(_folded(b, n))).bit_count()
            assert apart <= differing
            found = _surely_links(75, apart, 2 * size + differing, 8 * n)
            assert links or not found
            sure += found
    assert sure >= 100


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert len({found[i] for i in range(41)}) == 1 and found[100] == found[101] != found[0]


def test_neighbours_of_few_vectors_are_exact(spark):
    values = np.random.default_rng(1).normal(size=(60, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(60, values[0].tolist()), (61, None), (62, [0.0] * 8),
                                                              (63, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id in (0, 61)"), k=3, budget=1.0).orderBy("rank").collect()
    distance = np.sqrt(((values - values[0]) ** 2).sum(axis=1))
    assert [r.vec_id for r in found] == [60, *np.argsort(distance)[1:3].tolist()]
    assert {r.query_id for r in found} == {0} and found[0].score == 0.0


@pytest.mark.parametrize("chunk", [50_000, 40])
def test_tokens_equal_the_library_and_decode_to_the_text(spark, chunk):
    texts = [None, "", "It's  a \n\n test,   don't!", "word " * 60, "x" * 200, "ünï   çødé 12345 " * 9, "a\n\n\nb " * 30]
    whole = word_encoder(None).whole
    found = {r.doc_id: r for r in decode_ids(encode_texts(docs(spark, texts), chunk_chars=chunk, overlap_chars=12)).collect()}
    for i, text in enumerate(texts):
        assert found[i].ids == whole(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()


def test_packed_pieces_cover_every_document_once(spark):
    texts = [None, "a", *("w%d " % i * (37 * i) for i in range(1, 60))]
    rows = pack_documents(docs(spark, texts)).collect()
    for i in range(len(texts)):
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert r.start == at
            at += r.length
        assert at == r.doc_tokens
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024


def test_shards_are_even_and_keep_equal_texts(spark):
    texts = [None, "", *("t%d" % (i % 150) * (i % 150 + 1) for i in range(400))]
    rows = shard_by_bytes(docs(spark, texts), shards=4).collect()
    loads, slots, home = [0] * 4, [[] for _ in range(4)], {}
    for r in rows:
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        assert home.setdefault(texts[r.doc_id], r.shard) == r.shard
    assert max(loads) - min(loads) < 0.03 * sum(loads)
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_large_groups_of_equal_texts_are_placed_one_by_one(spark):
    rows = shard_by_bytes(docs(spark, ["abcd"[i % 4] * 50 for i in range(80)]), shards=4, packets=1).collect()
    assert len({r.shard for r in rows}) == 4


def test_classifiers_learn_what_tells_the_labels_apart(spark):
    rng = random.Random(5)
    plain = lambda: " ".join(rng.choice(["tree", "river", "stone", "cloud", "field"]) for _ in range(30))
    rows = [(i, plain() + (" Dunce!" if i % 2 else ""), i % 2) for i in range(200)]     # made up for the test
    sample = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in score_toxicity(sample, fit_toxicity(sample)).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in scores)
    rows = [(i, plain() if i % 2 else plain().replace(" ", "$$$ "), i % 2) for i in range(200)] + [(500, None, None)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in score_quality(sample, fit_quality(sample.where("label is not null"))).collect()}
    assert all((scores[i] >= 0.7) == bool(i % 2) for i in range(200)) and 0 <= scores[500] <= 1


def test_rule_counts(spark):
    phrase = "a b c d e f g h"
    texts = [None, "x#y\nx#y\n \n z", " ".join([phrase, phrase, *map(str, range(40))]), " ".join([phrase] * 3)]
    table = docs(spark, texts)
    ratios = likelihood_ratios(table, table.where("doc_id = 2"))
    rows = {r.doc_id: r for r in quality_rules(table, ratios).collect()}
    assert (rows[1].n_words, rows[1].word_chars, rows[1].n_symbols, rows[1].n_dup_lines) == (3, 7, 2, 1)
    assert [rows[i].n_repeat_words for i in range(4)] == [0, 0, 16, 24]
    assert [rows[i].base_failed for i in range(4)] == [True, True, False, True]
    assert rows[2].kept and not rows[0].kept


def test_all_trusted_documents_are_counted(spark):
    table = spark.range(20_100).selectExpr("id as doc_id", "concat('w', id) as text")
    assert max(map(abs, likelihood_ratios(table, table))) < 0.01


def test_url_rules_and_reputation(spark):
    outcomes = spark.createDataFrame([("bad.example.com", True)] * 60 + [("good.example.com", False)] * 60, "host string, bad boolean")
    urls = [None, "no scheme", "http://BAD.example.com/x?u=http://good.example.com", "https://good.example.com/x",
            "http://a.b.example.net/en/1", "http://example.net/de/", "http://notexample.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = (("net/", "block"), ("example.net/en/", "allow"))
    rows = {r.page_id: r for r in url_verdicts(pages, host_reputation(outcomes), rules).collect()}
    assert [rows[i].verdict for i in range(7)] == ["allow", "allow", "block", "allow", "allow", "block", "allow"]
    assert rows[2].host == "bad.example.com" and rows[2].path == "/x" and rows[0].host == ""
    assert [rows[i].rule for i in (3, 4, 5, 6)] == [None, "example.net/en/", "net/", None]


def test_sites_under_a_suffix_of_two_labels_are_judged_apart(spark):
    # Made-up hosts of two sites that share the suffix co.uk.
    outcomes = spark.createDataFrame([(f"{c}.{site}.co.uk", site == "spam") for c in "abcdefgh" for site in ("spam", "fine")
                                      for _ in range(20)], "host string, bad boolean")
    pages = spark.createDataFrame([(1, "http://new.spam.co.uk/"), (2, "http://new.fine.co.uk/"), (3, "http://spam.co.uk"),
                                   (4, "http://co.uk/"), (5, "http://uk/")], "page_id long, url string")
    reputation = host_reputation(outcomes)
    assert {r.name for r in reputation.where("level = 'domain'").collect()} == {"spam.co.uk", "fine.co.uk"}
    assert {r.name for r in reputation.where("level = 'suffix'").collect()} == {"co.uk"}
    found = {r.page_id: r.verdict for r in url_verdicts(pages, reputation).collect()}
    assert found == {1: "block", 2: "allow", 3: "block", 4: "allow", 5: "allow"}
    one = host_reputation(outcomes, suffixes=()).where("level = 'domain'").collect()
    assert [r.name for r in one] == ["co.uk"]


def test_hosts_without_labels_count_as_their_domain_or_suffix(spark):
    # Made-up hosts: all of spam.com and of .bad are bad, those of mixed.com half, all others good.
    hosts = {f"{c}.spam.com": (20, 20) for c in "abc"} | {f"{c}.fine.org": (20, 0) for c in "abcdefghi"}
    hosts |= {f"{c}.mixed.com": (20, 20 * (c < "c")) for c in "abcd"} | {f"{c}.{c}{c}.bad": (20, 20) for c in "abcd"}
    outcomes = spark.createDataFrame([(h, i < bad) for h, (n, bad) in hosts.items() for i in range(n)],
                                     "host string, bad boolean")
    names = ["new.spam.com", "new.fine.org", "new.mixed.com", "a.mixed.com", "d.mixed.com", "new.new.bad", "new.new.xyz"]
    pages = spark.createDataFrame([(i, f"http://{h}/x") for i, h in enumerate(names)] + [(7, None)],
                                  "page_id long, url string")
    rows = {r.page_id: r for r in url_verdicts(pages, host_reputation(outcomes)).collect()}
    assert len(rows) == 8
    assert [rows[i].verdict for i in range(8)] == ["block", "allow", "allow", "block", "allow", "block", "allow", "allow"]
    assert rows[0].bad_rate > 0.9 and 0.4 < rows[2].bad_rate < 0.6 and rows[6].bad_rate is not None
    assert rows[7].bad_rate is None


def test_main_text_leaves_the_page_furniture():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><div id=content><h1>Title</h1><p>First &amp; best,
      with <b>bold</b> text.<p>Second paragraph, longer than the first one, by some words.</div>
    <div class="comments"><p>I disagree, strongly, with all of it.</p></div><footer>Bye</footer></body></html>"""
    assert main_text(page) == ("Title First & best, with bold text. "
                               "Second paragraph, longer than the first one, by some words.")
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert "TOKENIZER_DIR" in os.environ


@pytest.mark.parametrize("page", [
    "<div><p class=notice>Old<p>{}</div>",
    "<div><p class=notice>Old <span class=ad>x<p>{}</div>",
    "<div><p class=notice>Old<h2>{}</h2></div>",
    "<div><ul><li class=share>Old<p>x<li>{}</ul></div>",
    "<div><ul><li class=share>Old<ul><li>x</ul>y</ul><p>{}</div>",
    "<table><tr><td class=ad>Old<td>{}</table>",
    "<table><tr><td class=ad>Old<tr><td>{}</table>",
    "<table><tr class=ad><td>Old<td>x<tr><td>{}</table>",
    "<dl><dt class=ad>Old<dd>{}</dl>",
    "<dl><dd class=ad>Old</dl><p>{}",
    "<div><span class=ad>Old<span>x</span>y</span>{}</div>",
    "<div><div class=ad>Old<div>x</div>y</div><p>{}</div>"])
def test_dropped_elements_end_without_their_end_tag(page):
    text = "The article, with some words, goes on."
    assert main_text(page.format(text)) == text


@pytest.mark.parametrize("page", [
    *(f'<div id=content class="{name}"><p>{{}}</p></div><div class=related><p>Old, older, oldest, and more.</p></div>'
      for name in ("has-sidebar", "no-sidebar", "with-comments", "nav-open", "two-col has-no-header wide")),
    "<div class=sidebar><article><p>{}</p><div class=share>Old</div></article></div>",
    "<div class='page widget'><main><p>{}</p></main></div>",
    "<div class=banner><p>{}</p><p class=notice>Old</p></div><p class=ad>Old</p>",
    "<div><p>{}</p></div><div class=post-comments><p>Old, older, oldest.</p><p>Old, older, oldest.</p></div>",
    "<div class=notice><p>Old, older, oldest, old, older, oldest, old, older.</p></div><article><p>{}</p></article>",
    "<article><p>{}</p><div class=related><article>Old</article></div></article>",
    "<div class=site-header><p>Old</p></div><div><p>{}</p></div><div class=menu-item>Old</div>"])
def test_names_of_the_layout_keep_the_article(page):
    text = "The article, with some words, goes on, and on, and ends."
    assert main_text(page.format(text)) == text


@pytest.mark.parametrize("page,text", [
    ("<article><p><a href=it's>One</a> two three</p><p>Don't lose this, please.</p><p>End.</p></article>",
     "One two three Don't lose this, please. End."),
    ('<p class="x>One two three</p>', "One two three"),
    ("<p title = 'a > b' data-x=\"c > d\">One, two</p>", "One, two"),
    ("<p a='b' c\">One, 5 < 6 and 7 > 6</p><!-- > --><!x><p>two</p><p", "One, 5 < 6 and 7 > 6 two"),
    ("<div><p>One, two</p><!-- left open <p>three</p></div>", "One, two")])
def test_broken_tags_cost_no_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", [
    "<a ", "<a b=\"", "<a b='>", "<!", "<!-- ", "<div>", "<div></p>", "<div><li></li>", "<span class=ad>", "<div class=ad>x</div>",
    "<td><div></section>", "<ul><li>", "<dl><dd><p>", "&amp", "<script>", "<p class=a-"])
def test_long_broken_pages_are_read_in_linear_time(part):
    start = time.process_time()
    main_text("<section><p>One, two.</p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20


def test_vectors_of_another_length_take_no_part_in_the_search(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 6)] + [(6, [1.0]), (7, [1.0, 2.0, 3.0]), (8, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest_neighbours(vectors, vectors, k=2).collect()}
    assert found == {(1, 1): (2, 1.0), (1, 2): (3, 2.0), (2, 1): (1, 1.0), (2, 2): (3, 1.0), (3, 1): (2, 1.0),
                     (3, 2): (4, 1.0), (4, 1): (3, 1.0), (4, 2): (5, 1.0), (5, 1): (4, 1.0), (5, 2): (3, 2.0)}
