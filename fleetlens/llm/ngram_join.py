"""Documents linked by the Jaccard similarity of their word shingles.

The join is a T-occurrence search over an inverted index.  A document of n
shingles can only reach a similarity of 0.75 with another if both share one of
its n - ceil(0.75 n) + 1 rarest shingles, so only those short lists are built and
merged; the long lists of common shingles are never read as lists, but probed by
binary search for the few candidates that the merge finds (DivideSkip).

Documents with equal shingle sets are one entry of the index.  A first round
compares every entry with one random neighbour in each of its lists, which
already joins groups of near copies; the second compares all entries that share
a list and are not yet in one component.  So a large group of near copies never
turns into all of its pairs, and no link between components is lost.

Long lists are cut into a grid of blocks that many tasks compare, so no task holds a
whole list.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.scratch import Scratch
from fleetlens.llm.words import as_bytes, mix, shingle_sets

_PROFILE = "doc_id long, n_shingles long, entry long, outline binary, sketch binary, block int, counts binary"
_LISTS = "bucket int, keys binary, entries binary, sizes binary, early binary"
_SHARED = "bucket int, key long, entry long, size int, early boolean, near long"
_BLOCKS = 64
_OUTLINE_BITS = 4096
_SKETCH_BITS = 1024                           # a folded outline, small enough to travel with lists


def _entry(shingles: np.ndarray) -> int:
    """One 64-bit id per shingle set (equal sets, equal ids)."""
    total = mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(total[None])[0].astype(np.int64))


def _outline(shingles: np.ndarray) -> bytes:
    """A bit for each remainder that an odd number of shingles has; at least four bits a shingle.

    Two outlines differ in no more bits than the sets differ in shingles.
    """
    bits = max(_OUTLINE_BITS, 1 << (4 * len(shingles) - 1).bit_length()) if len(shingles) else _OUTLINE_BITS
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _folded(outline: bytes, size: int) -> bytes:
    """The outline that the same set has with fewer remainders."""
    if len(outline) == size:
        return outline
    return np.bitwise_xor.reduce(np.frombuffer(outline, dtype=np.uint8).reshape(-1, size), axis=0).tobytes()


def _profile(width: int, bits: int):
    """Per document its set size and entry; per task the shingle counts of a hashed table."""
    names = ["doc_id", "n_shingles", "entry", "outline", "sketch", "block", "counts"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, dtype=np.int64)
        for batch in batches:
            sizes, entries, outlines, slots = [], [], [], []
            for s in shingle_sets(as_bytes(batch.column("text")), width):
                sizes.append(len(s))
                entries.append(_entry(s) if len(s) else None)
                outlines.append(_outline(s))
                slots.append((s >> np.uint64(64 - bits)).astype(np.int64))
                if len(slots) == 256:
                    np.add.at(counts, np.concatenate(slots), 1)
                    slots = []
            if slots:
                np.add.at(counts, np.concatenate(slots), 1)
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(entries, pa.int64()),
                 pa.array(outlines, pa.binary()),
                 pa.array([_folded(x, _SKETCH_BITS // 8) for x in outlines], pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                names)
        parts = [zlib.compress(p.astype(np.uint32).tobytes(), 1) for p in np.split(counts, _BLOCKS)]
        none = pa.nulls(_BLOCKS, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, *[pa.nulls(_BLOCKS, pa.binary())] * 2, pa.array(range(_BLOCKS), pa.int32()),
             pa.array(parts, pa.binary())], names)
    return run


def _add_counts(table: pa.Table) -> pa.Table:
    """Sum one block of the hashed count table over all tasks; keep half powers of two."""
    total = sum(np.frombuffer(zlib.decompress(c), dtype=np.uint32).astype(np.int64)
                for c in table.column("counts").to_pylist())
    levels = np.round(2 * np.log2(total + 1.0)).astype(np.uint8)
    return pa.table({"block": table.column("block")[:1], "levels": pa.array([levels.tobytes()], pa.binary())})


def _rarity(profile: DataFrame, bits: int, shingles: int) -> np.ndarray:
    """How common each slot of the count table is: a byte each, so 2**bits bytes in all."""
    rows = (profile.where("block is not null").select("block", "counts").groupBy("block")
            .applyInArrow(_add_counts, "block int, levels binary").collect())
    levels = np.zeros(1 << bits, dtype=np.uint8)
    for row in rows:
        part = np.frombuffer(row.levels, dtype=np.uint8)
        levels[row.block * len(part):(row.block + 1) * len(part)] = part
    # Slots near the average hold unrelated rare shingles; only above it do counts tell.
    usual = round(2 * math.log2(2 * shingles / len(levels) + 2))
    return np.maximum(levels, usual) - np.uint8(usual)


def _lists(width: int, percent: int, bits: int, buckets: int, rarity):
    """Each set's rarest shingles, packed into one row per bucket of the index and batch."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = rarity.value, set()
        for batch in batches:
            keys, entries, sizes, early = [], [], [], []
            for s in shingle_sets(as_bytes(batch.column("text")), width):
                n = len(s)
                if not n or (entry := _entry(s)) in seen:
                    continue
                seen.add(entry)
                common = table[(s >> np.uint64(64 - bits)).astype(np.int64)]
                length = n - -(-percent * n // 100) + 1
                # Of a pair, the smaller set meets the larger one already in a shorter prefix.
                short = n - -(-2 * percent * n // (100 + percent)) + 1
                keys.append(s[np.argsort(common, kind="stable")[:length]])
                entries.append(np.full(length, entry, dtype=np.int64))
                sizes.append(np.full(length, n, dtype=np.int32))
                early.append(np.arange(length) < short)
            if not keys:
                continue
            key, entry = np.concatenate(keys), np.concatenate(entries)
            size, first = np.concatenate(sizes), np.concatenate(early)
            key = mix(key)
            # Four bytes tell a bucket's shingles apart; a chance collision adds a candidate, no link.
            bucket, key = (key % np.uint64(buckets)).astype(np.int32), (key >> np.uint64(32)).astype(np.uint32)
            order = np.argsort(bucket, kind="stable")
            key, entry, size, first, bucket = (x[order] for x in (key, entry, size, first, bucket))
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            pack = lambda x: pa.array([p.tobytes() for p in np.split(x, cuts)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[np.concatenate(([0], cuts))], pa.int32()),
                 pack(key), pack(entry), pack(size), pack(first)],
                ["bucket", "keys", "entries", "sizes", "early"])
    return run


def _merge(percent: int):
    """Merge the lists of one bucket: what entries share a shingle with one of similar size."""
    def run(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)
        bucket = table.column("bucket")[0].as_py()
        key = read("keys", np.uint32).astype(np.uint64) | np.uint64(bucket << 32)
        entry = read("entries", np.int64)
        size, early = read("sizes", np.int32), read("early", bool)
        order = np.lexsort((entry, size, key))
        key, entry, size, early = key[order], entry[order], size[order], early[order]
        if len(key):
            new = np.ones(len(key), dtype=bool)      # other tasks post copies of a set again
            new[1:] = (key[1:] != key[:-1]) | (entry[1:] != entry[:-1])
            key, entry, size, early = key[new], entry[new], size[new], early[new]
        close = np.zeros(len(key) + 1, dtype=bool)
        if len(key):
            close[1:-1] = (key[1:] == key[:-1]) & (100 * size[:-1].astype(np.int64)
                                                   >= percent * size[1:].astype(np.int64))
        keep = close[1:] | close[:-1]
        key, entry, size, early = key[keep], entry[keep], size[keep], early[keep]
        # A neighbour in an order that differs from list to list.
        order = np.lexsort((mix(entry.astype(np.uint64) ^ key), key))
        key, entry, size, early = key[order], entry[order], size[order], early[order]
        near, other = np.roll(entry, -1), np.roll(size, -1).astype(np.int64)
        fits = (np.roll(key, -1) == key) & (100 * np.minimum(size, other) >= percent * np.maximum(size, other))
        return pa.table({
            "bucket": pa.array(np.full(len(key), bucket, dtype=np.int32)),
            "key": pa.array(key.view(np.int64)), "entry": pa.array(entry), "size": pa.array(size),
            "early": pa.array(early), "near": pa.array(near, mask=~fits)})
    return run


def _may_link(percent: int, differing: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes (summed) can be similar if so many outline bits differ."""
    return (100 + percent) * differing <= (100 - percent) * sizes


def _surely_links(percent: int, differing: int, sizes: int, bits: int) -> bool:
    """Whether so few differing outline bits rule out that the sets differ too much to link.

    Shingles vanish from an outline in pairs of equal remainder.  Of d differing ones, c
    such pairs exist with a probability below (d * d / 2 / bits) ** c / c!; less than
    1e-12 counts as never, as equal 64-bit hashes count as equal shingles.
    """
    least = (100 - percent) * sizes // (100 + percent) + 1      # differing shingles without a link
    pairs = (least - differing + 1) // 2
    expected = least * least / 2 / bits
    return pairs > expected and pairs * math.log(expected) - math.lgamma(pairs + 1) < math.log(1e-12)


def _judge(percent: int):
    """Drop pairs whose outlines show too many differing shingles; tell the sure links from the rest."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, sure = [], []
            sizes = (batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()).tolist()
            for x, y, n in zip(batch.column("outline_a").to_pylist(), batch.column("outline_b").to_pylist(), sizes):
                size = min(len(x), len(y))
                apart = (int.from_bytes(_folded(x, size)) ^ int.from_bytes(_folded(y, size))).bit_count()
                keep.append((100 + percent) * apart <= (100 - percent) * n)
                sure.append(keep[-1] and _surely_links(percent, apart, n, 8 * size))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(sure, pa.bool_())],
                                             ["a", "b", "sure"]).filter(pa.array(keep, pa.bool_()))
    return run


def _across(percent: int):
    """All pairs of one grid cell's lists that can be similar and lie in different components."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("entry", "ascending")])
        key, entry, size, early, part, row, column = (
            table.column(c).to_numpy() for c in ("key", "entry", "size", "early", "component", "row", "column"))
        size = size.astype(np.int64)
        outline = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint64)
        outline = outline.reshape(-1, _SKETCH_BITS // 64)
        found: list[np.ndarray] = [np.empty((0, 2), dtype=np.int64)]
        waiting = 0
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(key)) + 1, [len(key)]))
        for first, last in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            p, r, c = part[first:last], row[first:last], column[first:last]
            if last - first < 2 or (p == p[0]).all():
                continue
            if r.all() and c.all():                   # a whole list: its largest component needs no rows
                names, counts = np.unique(p, return_counts=True)
                r = p != names[counts.argmax()]
            left, right = np.flatnonzero(r) + first, np.flatnonzero(c) + first
            rows = max(1, 1_000_000 // max(1, len(right)))
            n, e, soon, p = size[right], entry[right], early[right], part[right]
            for at in range(0, len(left), rows):
                i = left[at:at + rows][:, None]
                smaller = (size[i] < n) | ((size[i] == n) & (entry[i] < e))
                ok = (part[i] != p) & (100 * np.minimum(size[i], n) >= percent * np.maximum(size[i], n))
                ok &= np.where(smaller, early[i], soon)
                x, y = np.nonzero(ok)
                x, y = i[x, 0], right[y]
                apart = np.bitwise_count(outline[x] ^ outline[y]).sum(axis=1, dtype=np.int64)
                fits = _may_link(percent, apart, size[x] + size[y])
                a, b = entry[x[fits]], entry[y[fits]]
                found.append(np.stack((np.minimum(a, b), np.maximum(a, b)), axis=1))
                waiting += len(a)
                if waiting > 2_000_000:
                    found, waiting = [np.unique(np.concatenate(found), axis=0)], 0
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pa.array(pairs[:, 0].copy()), "b": pa.array(pairs[:, 1].copy())})
    return run


def _grid(postings: DataFrame, list_rows: int) -> DataFrame:
    """Deal the postings to cells: a list of up to ``list_rows`` is one, a longer one a grid.

    In a grid every posting is a column of some cells; those outside the list's largest
    component are rows of others too, so each pair of different components meets.
    """
    counts = postings.groupBy("key", "component").count()
    long = (counts.groupBy("key").agg(F.sum("count").alias("n"), F.max("count").alias("most"),
                                      F.max_by("component", "count").alias("main"))
            .where(F.col("n") > list_rows)
            .select("key", "main", F.ceil(F.col("n") / list_rows).cast("int").alias("columns"),
                    F.ceil((F.col("n") - F.col("most")) / list_rows).cast("int").alias("rows")))
    cell = lambda i, j, row, column: F.struct(
        i.alias("i"), j.alias("j"), F.lit(row).alias("row"), F.lit(column).alias("column"))
    own = lambda count: F.pmod(F.xxhash64("entry"), F.col(count)).cast("int")
    upto = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    as_column = F.transform(upto("rows"), lambda i: cell(i, own("columns"), False, True))
    as_row = F.transform(upto("columns"), lambda j: cell(own("rows"), j, True, False))
    cells = (F.when(F.col("main").isNull(), F.array(cell(F.lit(0), F.lit(0), True, True)))
             .when(F.col("component") == F.col("main"), as_column).otherwise(F.concat(as_column, as_row)))
    return (postings.join(long, "key", "left").withColumn("cell", F.explode(cells))
            .withColumn("bin", F.when(F.col("main").isNull(), F.col("bucket")).otherwise(F.col("key")))
            .withColumn("long", F.col("main").isNotNull())
            .select("bin", "long", "key", "entry", "size", "early", "component", "sketch", "cell.*"))


def _probe(width: int, percent: int):
    """Keep the pairs whose sets reach the required overlap, probing one set in the other."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            left = shingle_sets(as_bytes(batch.column("text_a")), width)
            right = shingle_sets(as_bytes(batch.column("text_b")), width)
            for x, y in zip(left, right):
                if len(x) > len(y):
                    x, y = y, x
                at = np.searchsorted(y, x)
                both = int((y[np.minimum(at, len(y) - 1)] == x).sum()) if len(x) else 0
                keep.append(100 * both >= percent * (len(x) + len(y) - both) and both > 0)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")],
                                             ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _look_up(rows: DataFrame, names: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` left-joined with ``names``, whose column ``n`` tells how many rows each key has.

    Keys of more than a thousandth of all ``total`` rows, so a thousand at most, are sent to
    the rows; the rest is shuffled, and rows without a key stay where they are.
    """
    often = F.col("n") * 1000 > total
    hot, cold = F.broadcast(names.where(often).drop("n")), names.where(~often).drop("n")
    others = rows.where(F.col(key).isNotNull()).join(hot, key, "left_anti").join(cold, key, "left")
    return (rows.join(hot, key).unionByName(others)
            .unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True))


def ngram_jaccard_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             width: int = 5, percent: int = 75, count_bits: int = 22,
                             entries_per_bucket: int = 10_000, broadcast_ids: int = 1_000_000,
                             list_rows: int = 50_000) -> DataFrame:
    """Per document its shingle count and the smallest document id reachable by links.

    ``docs`` needs a unique long id and a text column; others are ignored.  Two
    documents link when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` / 100.  Returns ``doc_id, n_shingles,
    component_id, linked_to``.  ``linked_to`` is one document that this one links to
    directly, or null if there is none: the links of a group are not listed or counted in
    full, as they grow with its square.  Null, empty and blank texts have no shingles
    and stand alone; equal texts share a component; an empty table gives no rows.

    ``count_bits``: the table that tells common from rare shingles has 2**count_bits
    bytes, however large the corpus; it steers the order of the lists only, never
    what is found.  ``broadcast_ids``: up to so many ids of documents to be read again are
    sent to the texts; beyond that both are shuffled.  ``list_rows``: longer lists
    of the index are compared in blocks of about so many entries.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    keep = Scratch(spark, "ngram-join").keep
    profile = keep(docs.mapInArrow(_profile(width, count_bits), _PROFILE))
    sets = profile.where("block is null").select("doc_id", "n_shingles", "entry")
    totals = sets.agg(F.sum("n_shingles"), F.count("entry")).first()
    if not totals[1]:
        return sets.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"),
                           F.lit(None).cast("long").alias("linked_to"))
    rarity = spark.sparkContext.broadcast(_rarity(profile, count_bits, totals[0]))
    buckets = max(32, totals[1] // entries_per_bucket)
    shared = keep(docs.mapInArrow(_lists(width, percent, count_bits, buckets, rarity), _LISTS)
                  .groupBy("bucket").applyInArrow(_merge(percent), _SHARED))

    # One document stands for each entry; only entries with candidates need their outlines.
    first = keep(profile.where("entry is not null").groupBy("entry")
                 .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"), F.count("*").alias("n")))
    documents = first.select("entry", "doc_id")
    met = shared.select("entry").distinct().join(documents, "entry")
    outlines = keep(profile.select("doc_id", "outline", "sketch", F.col("n_shingles").alias("n"))
                    .join(met, "doc_id").select("entry", "outline", "sketch", "n"))

    def links(pairs: DataFrame) -> DataFrame:
        shapes = outlines.drop("sketch")
        judged = keep(pairs.join(shapes.toDF("a", "outline_a", "n_a"), "a")
                      .join(shapes.toDF("b", "outline_b", "n_b"), "b")
                      .mapInArrow(_judge(percent), "a long, b long, sure boolean"))
        unsure = judged.where("not sure").select("a", "b")
        wanted = keep(unsure.select(F.explode(F.array("a", "b")).alias("entry")).distinct().join(documents, "entry"))
        few = wanted.count() <= broadcast_ids
        texts = keep(docs.join(wanted.hint("broadcast" if few else "shuffle_hash"), "doc_id").select("entry", "text"))
        probed = (unsure.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                  .select("a", "b", "text_a", "text_b").mapInArrow(_probe(width, percent), "a long, b long"))
        return keep(judged.where("sure").select("a", "b").union(probed))

    near = links(shared.where("near is not null").select(
        F.least("entry", "near").alias("a"), F.greatest("entry", "near").alias("b")).distinct())
    groups = connected_components(near)
    # The first round compares the only pair of a list of two.
    component = F.coalesce("component", "entry")
    labelled = keep(shared.drop("near").join(groups.withColumnRenamed("node", "entry"), "entry", "left")
                    .withColumn("component", component))
    # A passage gives many lists of the same entries; one of them serves for all.
    members = F.struct(F.sum(F.shiftright(F.xxhash64("entry"), 16)), F.sum(F.shiftright(F.xxhash64("entry", "size"), 16)))
    open_lists = labelled.groupBy("key").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
        members.alias("members")).where("n > 2 and low < high")
    same = open_lists.groupBy("n", "members").agg(F.min("key").alias("list"), F.collect_list("key").alias("keys"))
    postings = keep(labelled.join(same.select("list", F.explode("keys").alias("key")), "key")
                    .groupBy("list", "entry", "size", "component").agg(F.max("early").alias("early"))
                    .withColumnRenamed("list", "key").withColumn("bucket", F.shiftright("key", 32))
                    .join(outlines.select("entry", "sketch"), "entry"))
    rest = links(_grid(postings, list_rows).groupBy("bin", "long", "i", "j")
                 .applyInArrow(_across(percent), "a long, b long").distinct())
    found = near.union(rest)
    groups = connected_components(found)

    partner = found.union(found.select("b", "a")).toDF("entry", "other").groupBy("entry").agg(F.min("other").alias("other"))
    partner = partner.join(documents.toDF("other", "partner"), "other").select("entry", "partner")
    linked = keep(groups.withColumnRenamed("node", "entry").join(first, "entry").join(partner, "entry"))
    smallest = keep(linked.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")))
    linked = _look_up(linked, smallest, "component", linked.count()).select("entry", "component_id", "partner")
    names = keep(first.join(linked, "entry", "left").select(
        "entry", "n", "last", F.col("doc_id").alias("first"), "partner",
        F.coalesce("component_id", "doc_id").alias("component_id")))
    # Of equal sets, the first document has a partner of its own; the others link to the first.
    doc, other = F.col("doc_id"), F.col("last") != F.col("first")
    linked_to = F.when(doc != F.col("first"), F.col("first")).otherwise(
        F.coalesce("partner", F.when(other, F.col("last"))))
    return _look_up(sets, names, "entry", totals[1]).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        linked_to.alias("linked_to"))
