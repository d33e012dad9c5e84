"""Near-duplicate documents: an exact Jaccard join of word n-gram sets.

Two sets with a high Jaccard similarity share one of their rarest n-grams, so an index
over each set's few rarest n-grams finds every similar pair. Two relations between sets
keep that index small:

* A list of the index is ordered by how many n-grams follow in each set. Members whose
  remaining n-grams cannot make up the overlap with a partner's size are skipped.
* Equal sets are joined once, through their smallest id. Of each list, the set most like
  the others answers first; those that link to it take over its answer, and a list whose
  members all share one answer is done. Only members that still differ are compared.

A candidate pair is first held against its parity sketches: each bit says whether a set has
an odd number of n-grams in a bucket, and every bit in which two sets differ stands for at
least one n-gram that only one of them has. A sketch has at least one bit for each n-gram, so
long sets are told apart as well as short ones. Only pairs that pass are compared in full.

So thousands of near copies cost one comparison each, not one for every pair, and no link
between different groups is lost. N-grams that are frequent anywhere are counted first and
ordered last, which keeps passages that many documents share out of the index.

Defined results: a text with fewer words than an n-gram is one n-gram, the whole; a null
text, or one without words, has an empty set and links with nothing. Rows with the same
id are one document. Other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlens.llm.components import components, stored
from peerlens.llm.words import BY_SPACE, slices, split_words

NGRAM_WORDS = 5
LEAST_PERCENT = 80
#: Text counted together when looking for frequent n-grams, and how often one must occur there.
COUNTED_BYTES = 8 << 20
FREQUENT_IN_PART = 3
#: The n-grams ordered by their count, the most frequent ones; all others count as rare.
FREQUENT_NGRAMS = 1 << 17
#: Places of the bitmap of candidate ids: some for each id, from 128 KB to 16 MB in all. Beyond that it
#: lets more other sets through, which costs time but changes no result.
PLACES_PER_ID = 16
ID_PLACES = (1 << 20, 1 << 27)
#: Places in one row of that bitmap, as Spark's bitmap functions build it.
PLACES_IN_ROW = 1 << 15
#: The shortest parity sketch, in bits: one array entry.
LEAST_SKETCH_BITS = 64

_MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct n-grams as sorted 64-bit hashes."""
    words = split_words(texts, BY_SPACE)
    hashes = words.hashes().astype(np.uint64)
    grams = hashes[: max(0, len(hashes) - size + 1)].copy()
    for offset in range(1, size):
        grams = (grams * _MIX) ^ hashes[offset : offset + len(grams)]
        grams ^= grams >> np.uint64(29)
    sets = []
    for start, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        if end - start >= size:
            own = grams[start : end - size + 1].copy()
            own.sort()
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            whole = np.zeros(int(end > start), np.uint64)
            for word in hashes[start:end]:
                whole = (whole * _MIX) ^ word ^ np.uint64(end - start)
            sets.append(whole)
    return sets


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


def frequent_ngrams(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, sorted, and their counts: at most ``FREQUENT_NGRAMS``.

    They only set the order of the index, so any approximation leaves its results exact.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=COUNTED_BYTES):
            grams = np.concatenate(ngram_sets(batch.column("text"), size))
            bucket = (grams >> np.uint64(42)).astype(np.int64)
            grams = grams[np.bincount(bucket, minlength=1 << 22)[bucket] >= FREQUENT_IN_PART]
            values, counts = np.unique(grams, return_counts=True)
            keep = counts >= FREQUENT_IN_PART
            yield pa.RecordBatch.from_arrays([pa.array(values[keep].view(np.int64)), pa.array(counts[keep])], ["gram", "docs"])

    counted = _rows(docs).select("text").mapInArrow(count, "gram bigint, docs bigint").groupBy("gram").agg(F.sum("docs").alias("docs"))
    top = counted.orderBy(F.desc("docs"), "gram").limit(FREQUENT_NGRAMS).toArrow()
    grams, counts = top["gram"].to_numpy().view(np.uint64), top["docs"].to_numpy()
    order = np.argsort(grams)
    return grams[order], counts[order]


def parity_sketches(grams: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Each set's sketch: as many bits as n-grams, rounded up to a power of two."""
    bits = np.maximum(LEAST_SKETCH_BITS, 2 ** np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(bits)])
    cells = np.repeat(bounds[:-1], lengths) + (grams.view(np.int64) & (np.repeat(bits, lengths) - 1))
    parity = np.packbits((np.bincount(cells, minlength=bounds[-1]) & 1).astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds // 64, pa.int32()), pa.array(parity))


def index_entries(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray], size: int, percent: int) -> DataFrame:
    """Per document: its set's size and digest, how common its n-grams are, and its rarest ones in order.

    ``rare`` counts the leading entries of ``ngrams`` that are not among the frequent ones.
    """
    known, counts = np.append(frequent[0], np.uint64(0)), np.append(frequent[1], 0)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = ngram_sets(batch.column("text"), size)
            lengths = np.array([len(own) for own in sets], np.int64)
            everything = np.concatenate(sets)
            at = np.searchsorted(known[:-1], everything)
            often = np.where(known[at] == everything, counts[at], 0)
            mixed = (everything ^ (everything >> np.uint64(31))) * _MIX
            starts = np.concatenate([[0], np.cumsum(lengths)])
            sketches = parity_sketches(everything, lengths)
            digests, common, first, rare = np.zeros((2, len(sets)), np.uint64), np.zeros(len(sets)), [], []
            for row, (start, end) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                own, seen = everything[start:end], often[start:end]
                digests[:, row] = own.sum(dtype=np.uint64), (mixed[start:end] ^ (mixed[start:end] >> np.uint64(27))).sum(dtype=np.uint64)
                kept = end - start + 1 + (-percent * (end - start) // 100) if end > start else 0
                order = np.argsort(seen, kind="stable")[:kept]
                first.append(own[order].view(np.int64))
                rare.append(int((seen[order] == 0).sum()))
                common[row] = np.log1p(seen).mean() if end > start else 0
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in first])])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(lengths), pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
                pa.array(common), pa.array(rare, pa.int32()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(first))),
                sketches,
            ], ["doc_id", "size", "digest", "digest2", "common", "rare", "ngrams", "sketch"])

    return _rows(docs).mapInArrow(
        entries, "doc_id bigint, size bigint, digest bigint, digest2 bigint, common double, rare int, ngrams array<bigint>, sketch array<bigint>"
    )


def _postings(entries: DataFrame) -> DataFrame:
    """(ngram, id, size, left, common): the lists of the index that hold more than one set.

    ``left`` counts the set's n-grams from this one on. Lists of frequent n-grams are long
    but known, so only rare ones, whose lists are short, are grouped to drop the single ones.
    """
    def lists(ngrams: Column, before: Column) -> DataFrame:
        rows = entries.select("doc_id", "size", "common", before.alias("before"), F.posexplode(ngrams).alias("at", "ngram"))
        return rows.select("ngram", F.col("doc_id").alias("id"), "size", (F.col("size") - F.col("before") - F.col("at")).alias("left"), "common")

    rare = lists(F.slice("ngrams", F.lit(1), F.col("rare")), F.lit(0))
    often = lists(F.slice("ngrams", F.col("rare") + 1, F.size("ngrams")), F.col("rare"))
    several = rare.withColumn("members", F.count("*").over(Window.partitionBy("ngram"))).where("members > 1").drop("members")
    return several.unionByName(often)


def _can_link(percent: int) -> Column:
    """Whether members x and y of a list can still share enough n-grams."""
    return F.least("x.left", "y.left") * (100 + percent) >= (F.col("x.size") + F.col("y.size")) * percent


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _bitmap(ids: DataFrame) -> tuple[np.ndarray, int]:
    """The hashed places of the ids as packed bits, and the number of places, a power of two that follows the ids."""
    wanted = PLACES_PER_ID * ids.agg(F.approx_count_distinct("id")).first()[0]
    places = min(max(ID_PLACES[0], 1 << int(wanted).bit_length()), ID_PLACES[1])
    place = F.pmod(F.xxhash64("id"), F.lit(places))
    rows = ids.groupBy(F.floor(place / PLACES_IN_ROW).alias("row")).agg(F.bitmap_construct_agg(F.pmod(place, F.lit(PLACES_IN_ROW))).alias("bits"))
    packed = np.zeros((places // PLACES_IN_ROW, PLACES_IN_ROW // 8), np.uint8)
    for row in rows.toLocalIterator():
        packed[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return packed.ravel(), places


def _sets_of(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(id, grams) of at least the given ids. Their hashed ids, a bounded bitmap, select the texts without a shuffle."""
    packed, places = _bitmap(ids)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen(batch: pa.RecordBatch) -> pa.Array:
            place = batch.column("place").to_numpy()
            return pa.array((packed[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool))

        for batch in slices(batch.filter(chosen(batch)) for batch in batches):
            grams = [own.tobytes() for own in ngram_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(grams, pa.binary())], ["id", "grams"])

    return _rows(docs).withColumn("place", F.pmod(F.xxhash64("doc_id"), F.lit(places))).mapInArrow(sets, "id bigint, grams binary")


def _folded(sketch: str, length: Column) -> Column:
    """The sketch as it would be with only ``length`` entries; both lengths are powers of two."""
    entry = lambda at: F.aggregate(
        F.sequence(at, F.size(sketch), length), F.lit(0).cast("bigint"), lambda bits, place: bits.bitwiseXOR(F.element_at(sketch, place))
    )
    return F.when(F.size(sketch) == length, F.col(sketch)).otherwise(F.transform(F.sequence(F.lit(1), length), entry))


def _may_link(pairs: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches do not rule them out."""
    side = lambda name: entries.select(F.col("doc_id").alias(name), F.col("size").alias(f"{name}_size"), F.col("sketch").alias(f"{name}_sketch"))
    length = F.least(F.size("a_sketch"), F.size("b_sketch"))
    differing = F.zip_with(_folded("a_sketch", length), _folded("b_sketch", length), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(differing * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent)).select("a", "b")


def _linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough. Only their texts are turned into sets again."""
    pairs = stored(pairs, "pairs")
    sets = stored(_sets_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), size), "ngram-sets")
    side = lambda name: sets.select(F.col("id").alias(name), F.col("grams").alias(f"{name}_grams"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a_grams"), batch.column("b_grams")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(a, b), len(a) - 1)
                shared = int((a[at] == b).sum())
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_grams", "b_grams").mapInArrow(compare, "a bigint, b bigint")


def similar_groups(docs: DataFrame, size: int = NGRAM_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id it is linked to over any links."""
    entries = stored(index_entries(docs, frequent_ngrams(docs, size), size, percent), "ngram-entries")
    keys = ["digest", "digest2", "size"]
    equal = entries.where("size > 0").groupBy(*keys).agg(F.min("doc_id").alias("id"))
    lists = stored(_postings(entries.join(equal.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")), "ngram-lists")

    # The most typical member of each list answers first.
    leaders = lists.groupBy("ngram").agg(F.max(F.struct("common", "id", "size", "left")).alias("leader")).select("ngram", "leader.*")
    led = lists.alias("x").join(leaders.alias("y"), "ngram").where((F.col("x.id") != F.col("y.id")) & _can_link(percent))
    links = stored(_linked(_may_link(_pairs(led), entries, percent), docs, size, percent), "links")

    # Then the members whose answers still differ.
    answers = components(links)
    answered = lists.join(answers, "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = answered.groupBy("ngram").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("size").alias("least"))
    several = several.where("low != high").select("ngram", "least")
    open_ = answered.join(several, "ngram").where(F.col("left") * (100 + percent) >= (F.col("size") + F.col("least")) * percent)
    rest = open_.alias("x").join(open_.alias("y"), "ngram").where(
        (F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component")) & _can_link(percent)
    )
    links = stored(links.unionByName(_linked(_may_link(_pairs(rest), entries, percent), docs, size, percent)), "links")

    named = equal.join(components(links), "id", "left").select(*keys, F.coalesce("component", "id").alias("component"))
    grouped = entries.select("doc_id", *keys).join(named, keys, "left")
    return grouped.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree by 85 percent or more."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), size=4, percent=85)
