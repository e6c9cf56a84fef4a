"""Phrases whose words keep company: word sequences far more common than chance.

Every word of a text opens a window of up to four words, padded where its piece of text
ends.  Only these longest windows are counted; a ROLLUP over the window's columns then
sums them to the counts of all shorter phrases, as each phrase is the prefix of the
windows that open with it.

Most windows are unique, so before counting they are cut where they can't matter: a
first pass counts the hashes of short runs of words, and a window ends before a run that
is too rare to be part of any phrase.  Equal hashes only leave a window longer than needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.scratch import Scratch
from fleetlens.llm.words import as_bytes, mix, slabs, span_hashes

_ROWS = 1_000                         # texts held as Python objects at a time
_PAGE_BITS = 15                       # bits that Spark's bitmap functions put in one row
_BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"   # a phrase never runs across one of these
_FOLD = bytes.maketrans(_BREAKS + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ",
                        b"\n" * len(_BREAKS) + b" abcdefghijklmnopqrstuvwxyz")


class _Slab:
    """The words of some texts, and by language the hashes of all runs of up to ``widest`` words.

    ``runs`` has an entry per run length: the hashes, and whether such a run starts at each word.
    """

    def __init__(self, texts: list[bytes], langs: np.ndarray, widest: int):
        self.text = b"\n".join(texts).translate(_FOLD) + b"\n"
        data = np.frombuffer(self.text, dtype=np.uint8)
        broken = data == ord("\n")
        edges = np.flatnonzero(np.diff(broken | (data == ord(" ")), prepend=True))
        starts, ends = edges[0::2], edges[1::2]
        bounds = np.cumsum([len(t) + 1 for t in texts])
        self.owner = np.searchsorted(bounds, starts, "right")
        self.langs = langs[self.owner]
        self.words = span_hashes(data, starts, ends) + self.langs
        piece = np.cumsum(broken)[starts]
        joined = np.append(piece[1:] == piece[:-1], False)[:len(starts)]
        self.runs = [(mix(self.words), np.ones(len(starts), dtype=bool))]
        for i in range(1, widest):
            hashes, whole = self.runs[-1]
            self.runs.append((mix(hashes + np.roll(self.words, -i)), whole & np.roll(joined, 1 - i)))


def _read(batch: pa.RecordBatch, widest: int) -> Iterator[tuple[_Slab, list[str]]]:
    langs = batch.column("lang").to_pylist()
    # Python's own hash of a text differs from process to process.
    codes = {lang: span_hashes(np.frombuffer(lang.encode() + b" ", dtype=np.uint8), np.array([0]),
                               np.array([len(lang.encode())]))[0] for lang in set(langs)}
    for part in range(0, len(langs), _ROWS):
        at, texts_of = part, as_bytes(batch.column("text").slice(part, _ROWS))
        for texts in slabs(texts_of):
            names = langs[at:at + len(texts)]
            at += len(texts)
            yield _Slab(texts, np.array([codes[x] for x in names], dtype=np.uint64), widest), names


def _slot_counts(bits: int, widest: int):
    """How often runs of up to ``widest`` words fall on each slot of a hashed table."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab, _ in _read(batch, widest):
                hashes = np.concatenate([hashes[whole] for hashes, whole in slab.runs])
                slots, n = np.unique(hashes >> np.uint64(64 - bits), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64)), pa.array(n)], ["slot", "n"])
    return run


def _common_slots(docs: DataFrame, bits: int, widest: int, least: int) -> np.ndarray:
    """One bit per slot: whether at least ``least`` runs fall on it."""
    slots = docs.mapInArrow(_slot_counts(bits, widest), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    pages = slots.where(F.col("n") >= least).groupBy(F.shiftright("slot", _PAGE_BITS).alias("page")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND((1 << _PAGE_BITS) - 1)).alias("bits"))
    size = (1 << _PAGE_BITS) // 8
    table = np.zeros(max(size, (1 << bits) // 8), dtype=np.uint8)
    for row in pages.toLocalIterator():
        table[row.page * size:(row.page + 1) * size] = np.frombuffer(row.bits, dtype=np.uint8)
    return table


def _windows(bits: int, widest: int, longest: int, common):
    """The window that opens at each word, cut before the first run that is too rare."""
    columns = ["lang", *[f"w{i}" for i in range(longest)], "n"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = common.value

        def known(hashes: np.ndarray) -> np.ndarray:
            slots = hashes >> np.uint64(64 - bits)
            return (table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

        for batch in batches:
            for slab, names in _read(batch, widest):
                frequent = [whole & known(hashes) for hashes, whole in slab.runs]
                key, length, inside = slab.langs, np.zeros(len(slab.words), dtype=np.int8), True
                for i in range(longest):
                    run = min(i + 1, widest)                 # that ends with the window's next word
                    inside = inside & np.roll(frequent[run - 1], run - 1 - i)
                    key = np.where(inside, mix(key + np.roll(slab.words, -i)), key)
                    length += inside
                _, first, n = np.unique(key, return_index=True, return_counts=True)
                words = pa.array(slab.text.split(), pa.binary())
                picked = [words.take(pa.array(np.minimum(first + i, len(words) - 1), mask=length[first] <= i))
                          .cast(pa.string()) for i in range(longest)]
                langs = pa.array(names, pa.string()).take(pa.array(slab.owner[first]))
                yield pa.RecordBatch.from_arrays([langs, *picked, pa.array(n)], columns)
    return run


def _joined(words: Column | str, start, length) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4,
                  least: int = 30, table_bits: int = 29) -> DataFrame:
    """Exact counts of all phrases of 1 to ``longest`` words found at least ``least`` times.

    Returns ``lang, words, a``; the row without words has the language's total of words.
    A-Z are lower-cased; phrases end at punctuation and line ends.  A null language is
    ``und``; null and empty texts have no words.  ``table_bits``: the table of rare runs has
    2**table_bits bits, however large the corpus.  A fuller table only lets more windows
    through; the counts are the same.
    """
    docs = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    widest = max(1, longest - 1)
    common = docs.sparkSession.sparkContext.broadcast(_common_slots(docs, table_bits, widest, least))
    window = [f"w{i}" for i in range(longest)]
    schema = "lang string, " + "".join(f"{w} string, " for w in window) + "n long"
    counted = docs.mapInArrow(_windows(table_bits, widest, longest, common), schema).groupBy("lang", *window).agg(
        F.sum("n").alias("n"))
    words = F.array_compact(F.array(*window))
    # A window's padding is no word: such rows repeat the count of a shorter phrase.
    full = F.size(words) == longest - F.bit_count("level")
    return (counted.rollup("lang", *window).agg(F.grouping_id().alias("level"), F.sum("n").alias("a"))
            .where((F.col("level") < 1 << longest) & full & ((F.col("a") >= least) | (F.size(words) == 0)))
            .select("lang", words.alias("words"), "a"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30,
                 share: int = 80, top: int = 2_000, table_bits: int = 29) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    A phrase has 2 to ``longest`` words and occurs ``a`` >= ``least`` times.  Cut in two, its
    parts occur l and r times; its score is 2,000,000 a / (l + r), rounded down, at the cut where
    that is lowest (the first such cut).  A phrase is left out if a longer one around it
    occurs at least ``share`` percent as often.  Returns ``lang, rank, phrase, a, l, r, n, score``,
    where n is the language's number of words; ties go to the more frequent phrase, then
    by its bytes.  Nulls are handled as in ``phrase_counts``; an empty table gives no rows.
    """
    keep = Scratch(docs.sparkSession, "collocations").keep
    counts = keep(phrase_counts(docs, text, lang, longest, least, table_bits)
                  .withColumn("phrase", F.array_join("words", " ")))
    phrases, size = counts.where(F.size("words") > 1), F.size("words")
    known = counts.where(size > 0).select("lang", "phrase", "a")
    cuts = phrases.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _joined("words", F.lit(1), F.col("k")).alias("head"),
        _joined("words", F.col("k") + 1, size).alias("tail"))
    scored = (cuts.join(known.toDF("lang", "head", "l"), ["lang", "head"])
              .join(known.toDF("lang", "tail", "r"), ["lang", "tail"])
              .withColumn("score", F.expr("cast(a as decimal(20)) * 2000000 div (l + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(
        F.sequence(F.lit(1), size - m + 1), lambda start: _joined("words", start, m))))
    around = phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")).groupBy(
        "lang", "phrase").agg(F.max("longer").alias("longer"))
    open_ended = scored.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(F.expr(f"cast(longer as decimal(20)) * 100 < cast(a as decimal(20)) * {int(share)}"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = open_ended.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where(size == 0).select("lang", F.col("a").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
