"""Quality rules: does a text read more like trusted text than like the raw corpus?

Words and word pairs are hashed into a fixed number of buckets.  Over all documents
the buckets give the raw corpus's multinomial, over trusted documents the target's;
a text's score is the mean log-likelihood ratio of its n-grams under the two, so long
and short texts compare.  Simple counts (length, symbols, repeated lines and repeated
passages) catch what no such model is needed for.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.ordered import materialize

_SYMBOLS = "#*$%&|<>"
_WINDOW = 8
_TABLE_BITS = 26                      # the table of trusted ids has 2**26 bits, or 8 MB
_PAGE_BITS = 15                       # bits that Spark's bitmap functions put in one row


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _grams(words: str, buckets: int) -> Column:
    """Buckets of a text's words and adjacent word pairs."""
    one = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(buckets)).cast("int"))
    after = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    two = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), after,
                     lambda v, w: F.pmod(F.xxhash64(v, w), F.lit(buckets)).cast("int"))
    return F.concat(one, two)


def _bucket_counts(docs: DataFrame, buckets: int) -> list[int]:
    counts = [0] * buckets
    rows = (docs.select(_words(F.col("text")).alias("words")).select(F.explode(_grams("words", buckets)).alias("b"))
            .groupBy("b").count().collect())
    for row in rows:
        counts[row.b] = row["count"]
    return counts


def _trusted_documents(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The documents named by ``trusted_ids``, moving few other texts.

    A bit table of hashed ids, of the same small size for any corpus, goes to the documents first;
    only those it lets through are shuffled to meet the ids themselves.
    """
    page, place = F.shiftright("slot", _PAGE_BITS), F.col("slot").bitwiseAND((1 << _PAGE_BITS) - 1)
    slot = F.xxhash64("doc_id").bitwiseAND((1 << _TABLE_BITS) - 1)
    ids = trusted_ids.select("doc_id")
    pages = ids.select(slot.alias("slot")).groupBy(page.alias("page")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    seen = F.expr("shiftright(byte, cast(slot & 7 as int)) & 1") == 1
    likely = (docs.select("doc_id", "text", slot.alias("slot")).withColumn("page", page)
              .join(F.broadcast(pages), "page").withColumn("byte", byte).where(seen).select("doc_id", "text"))
    # Spark would move a semi join ahead of the bit table, but keeps the order of inner joins.
    return likely.join(ids.distinct().hint("merge"), "doc_id")


def likelihood_ratios(docs: DataFrame, trusted_ids: DataFrame, buckets: int = 10_000) -> list[float]:
    """Per bucket the log of its share in trusted text over its share in all of ``docs``.

    ``docs`` has doc_id and text; ``trusted_ids`` has the doc_id of trusted documents,
    which are all counted.  Without any, all ratios are 0.  Rare buckets are smoothed towards 0.
    """
    target = _bucket_counts(_trusted_documents(docs, trusted_ids), buckets)
    raw = _bucket_counts(docs, buckets)
    total, all_raw = sum(target), sum(raw)
    if not total:
        return [0.0] * buckets
    weight = 10.0                         # trusted n-grams that a bucket is given beforehand
    return [math.log((t + weight * r * buckets / all_raw + 1e-3) / (total + weight * buckets)
                     / ((r + 1e-3) / all_raw)) if r else 0.0 for t, r in zip(target, raw)]


def _repeat_columns(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in windows of eight that a text holds more than once."""
    starts = F.sequence(F.lit(1), F.size("words") - (_WINDOW - 1))
    windows = F.when(F.size("words") > _WINDOW,
                     F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, _WINDOW))))
    docs = docs.withColumn("windows", windows)
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    # Only texts with a repeat need the rest: equal windows side by side, then their places in order.
    docs = docs.withColumn("ranked", F.when(some, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, k: F.coalesce(F.get("ranked", k)["h"] == x["h"], F.lit(False))
    docs = docs.withColumn("places", F.sort_array(F.transform(
        F.filter("ranked", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])))
    # A window adds its eight words, or only those before the next repeated window.
    added = F.transform("places", lambda p, k: F.least(
        F.lit(_WINDOW), F.coalesce(F.get("places", k + 1) - p, F.lit(_WINDOW))))
    return docs.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(added, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long")).drop(
        "windows", "ranked", "places")


def quality_rules(docs: DataFrame, ratios: list[float], least_score: float = -0.12,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its counts, ``score`` and whether to keep it.

    ``ratios`` come from ``likelihood_ratios``.  Returns ``doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, score``, ``base_failed`` (under 20 words, or over 30 % of them in repeated passages),
    and ``kept`` (not failed and a score of at least ``least_score``).
    Null and empty texts have no words, score 0 and fail.  Every text is judged whole.
    """
    buckets = len(ratios)
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    body = F.coalesce(F.col(text), F.lit(""))
    docs = docs.select(F.col(doc_id).alias("doc_id"), body.alias("body")).withColumn("words", _words(F.col("body")))
    lines = F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumn("joined", F.array_join("words", "")).withColumn("lines", lines)
    bare = F.col("joined")
    for symbol in _SYMBOLS:
        bare = F.replace(bare, F.lit(symbol), F.lit(""))
    docs = _repeat_columns(docs)
    total = F.aggregate(_grams("words", buckets), F.lit(0.0), lambda a, b: a + F.get(table, b))
    n = F.size("words").cast("long")
    counted = docs.select(
        "doc_id", n.alias("n_words"), F.length("joined").cast("long").alias("word_chars"),
        (F.length("joined") - F.length(bare)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", (total / F.greatest(2 * n - 1, F.lit(1))).alias("score"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # Stored, as a filter on the verdict would otherwise be planned as the whole computation
    # over again for every count that it uses.
    return materialize(counted.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("score") >= least_score)))
