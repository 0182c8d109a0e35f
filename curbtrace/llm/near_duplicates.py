"""Near-duplicate documents by HyperMinHash sketches.

Each document becomes the set of its five-word shingles.  A sketch splits the hashed shingles into buckets and keeps,
for the smallest hash of each bucket, its count of leading zeros and the first mantissa bits.  Documents that agree
in all registers of a band become candidates; a Jaccard estimate corrected for chance collisions of the short
registers sorts out most of them, and the full shingle sets decide the rest.

No step lists all pairs of a group.  Equal sets are one node.  In each band bucket, all members are first compared
with one member, a different one in each band, which links nearly all of a large group.  Only members that are still
apart are then compared with each other, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtrace.llm.frames import components, lists, map_arrow, saved, table
from curbtrace.llm.wordhash import SPACED, mix, shingles, words

SHINGLE_WORDS = 5
#: Two documents are linked if 100 * |intersection| >= LINKED * |union|.
LINKED = 75

BUCKETS, BAND_REGISTERS, MANTISSA_BITS = 128, 4, 10
#: Buckets of the wide sketch, which only candidates get, and the estimate below which they can't be linked:
#: over four standard deviations under the threshold.
WIDE_BUCKETS, UNLIKELY = 512, 0.66
#: Rows of one side of a block in which remaining members of a bucket are compared.
BLOCK = 1000

_PROBES = np.array([np.random.default_rng(k).permutation(BUCKETS) for k in range(BUCKETS)])


def registers(shingle_set: np.ndarray, buckets: int) -> np.ndarray:
    """HyperMinHash registers of a sorted set of 64-bit hashes; 0 marks an empty bucket.

    The top bits of a hash choose its bucket.  A register joins the count of leading zeros of the bucket's smallest
    remaining bits with the mantissa bits that follow the first one.
    """
    shift = np.uint64(buckets.bit_length() - 1)
    edges = np.arange(buckets, dtype=np.uint64) << (np.uint64(64) - shift)
    first = np.searchsorted(shingle_set, edges)
    filled = np.append(first[1:], len(shingle_set)) > first
    lowest = (shingle_set[np.minimum(first, len(shingle_set) - 1)] << shift) | np.uint64(1)
    mantissa, exponent = np.frexp(lowest.astype(np.float64))
    packed = ((65 - np.maximum(exponent, 1)) << MANTISSA_BITS) + ((2 * mantissa - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return np.where(filled, packed, 0).astype(np.uint16)


def filled_up(sketch: np.ndarray) -> np.ndarray:
    """Each empty bucket borrows from the first filled one in an order of its own, so short texts have full sketches."""
    filled = sketch > 0
    return sketch if filled.all() else sketch[_PROBES[np.arange(BUCKETS), np.argmax(filled[_PROBES], axis=1)]]


def bands_of(shingle_set: np.ndarray) -> np.ndarray:
    """The registers of a set that isn't empty, those of a band joined in one integer."""
    return filled_up(registers(shingle_set, BUCKETS)).view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from register rows, less the matches expected by chance.

    The expected number of chance matches is that of the published HyperMinHash analysis for sets larger than the
    number of buckets; with fewer shingles than buckets, chance matches are rarer still and nothing is taken off.
    """
    used = np.maximum(((a > 0) | (b > 0)).sum(axis=-1), 1)
    ratio = size_a / size_b
    chance = 0.16992 * a.shape[-1] / (1 << MANTISSA_BITS) * 4 * ratio / (1 + ratio) ** 2
    chance = np.where(np.minimum(size_a, size_b) > a.shape[-1], chance, 0)
    return (((a == b) & (a > 0)).sum(axis=-1) - chance) / used


def wide_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``WIDE_BUCKETS`` registers for each set.  Sets travel without them: they would double the rows."""
    return np.array([registers(s, WIDE_BUCKETS) for s in sets], np.uint16).reshape(-1, WIDE_BUCKETS)


def _as_sets(column: pa.Array | pa.ChunkedArray, size: np.ndarray) -> list[np.ndarray]:
    """The shingle sets of an Arrow column of lists."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.split(whole.flatten().to_numpy().view(np.uint64), np.cumsum(size)[:-1]) if len(size) else []


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two full shingle sets are linked."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= LINKED * (len(a) + len(b) - common)


def _set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """Two 64-bit fingerprints of each whole set."""
    with np.errstate(over="ignore"):
        return np.array([[np.sum(mix(s + np.uint64(k))) + np.uint64(len(s)) for k in (1, 2)] for s in sets], np.uint64).reshape(-1, 2)


def sketches(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, key1, key2, sketch) of each document; sketch holds one long per band, null without words."""

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for found in words(batch["text"], SPACED):
            sets = shingles(found.hashes, found.bounds, SHINGLE_WORDS)
            keys = _set_keys(sets).view(np.int64)
            bands = [bands_of(s) if len(s) else np.zeros(0, np.int64) for s in sets]
            yield {"id": batch["id"][found.first : found.first + len(sets)], "n_shingles": np.array([len(s) for s in sets]), "key1": keys[:, 0], "key2": keys[:, 1], "sketch": lists(bands, pa.int64())}

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return map_arrow(rows, run, "id long, n_shingles long, key1 long, key2 long, sketch array<long>")


def _full_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, size, shingles) for each of ``nodes`` (node, key1, key2), from the documents' texts."""

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        wanted = np.stack([batch["key1"].to_numpy(), batch["key2"].to_numpy()], axis=1)
        for found in words(batch["text"], SPACED):
            sets = shingles(found.hashes, found.bounds, SHINGLE_WORDS)
            same = (_set_keys(sets).view(np.int64) == wanted[found.first : found.first + len(sets)]).all(axis=1)
            own = [s for s, x in zip(sets, same, strict=True) if x]
            yield {"node": batch["node"][found.first : found.first + len(sets)].filter(pa.array(same)), "size": np.array([len(s) for s in own], np.int64), "shingles": lists([s.view(np.int64) for s in own], pa.int64())}

    texts = docs.join(nodes, F.col("id") == F.col("node")).select("node", "key1", "key2", "text")
    return map_arrow(texts, run, "node long, size long, shingles array<long>")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""

    def run(batch: pa.RecordBatch) -> dict:
        size_a, size_b = (batch[f"size_{side}"].to_numpy() for side in "ab")
        sets_a, sets_b = _as_sets(batch["shingles_a"], size_a), _as_sets(batch["shingles_b"], size_b)
        linked = estimate(wide_sketches(sets_a), wide_sketches(sets_b), size_a, size_b) >= UNLIKELY
        for k in np.flatnonzero(linked):
            linked[k] = similar(sets_a[k], sets_b[k])
        return {x: batch[x].filter(pa.array(linked)) for x in "ab"}

    side = lambda x: sets.select(F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("size", "shingles")))
    return map_arrow(pairs.join(side("a"), "a").join(side("b"), "b"), run, "a long, b long")


def _links_left(bands: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that join different components of one band bucket.

    In each bucket, the members outside its largest component are compared with all members, block by block.  A pair
    that shares several buckets is compared in the first of them only, and one link between two components is enough.
    """
    bucket = ["band", "value"]
    members = bands.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = members.groupBy(*bucket, "component").agg(F.count("*").alias("n"))
    mixed = parts.groupBy(*bucket).agg(F.sum("n").alias("members"), F.max("n").alias("most"), F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("main")).where("parts > 1 and members > 2")
    blocks = (F.floor((F.col("members") - 1) / BLOCK) + 1).cast("int")
    outside = (F.floor((F.col("members") - F.col("most") - 1) / BLOCK) + 1).cast("int")
    members = members.join(mixed.select(*bucket, F.col("main.component").alias("main"), blocks.alias("blocks"), outside.alias("asking")), bucket)
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    each = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    cell = lambda block, ask_block: F.struct(block.alias("block"), ask_block.alias("ask_block"))
    # Where a member both asks and is asked, one row does for both.
    asked = F.transform(each("asking"), lambda k: cell(own("blocks"), k))
    asking = F.transform(each("blocks"), lambda k: cell(k, own("asking")))
    outside = F.col("component") != F.col("main")
    cells = members.withColumn("cell", F.explode(F.when(outside, F.array_union(asked, asking)).otherwise(asked)))
    rows = cells.select(*bucket, "node", "component", "cell.*", (F.col("cell.block") == own("blocks")).alias("asked"), (outside & (F.col("cell.ask_block") == own("asking"))).alias("asks"))
    rows = rows.join(sets, "node")

    def run(group: pa.Table) -> pa.Table:
        band = group["band"][0].as_py()
        node, component, size, asked, asks = (group[c].to_numpy() for c in ("node", "component", "size", "asked", "asks"))
        sets = _as_sets(group["shingles"], size)
        wide = wide_sketches(sets)
        sketch = np.array([bands_of(s) for s in sets])
        others = np.flatnonzero(asked)
        joined, a, b = component.copy(), [], []
        for k in np.flatnonzero(asks):
            mates = others[component[others] != component[k]]
            mates = mates[np.argmax(sketch[mates] == sketch[k], axis=1) == band]
            likely = estimate(wide[mates], wide[k], size[mates], size[k])
            order = np.argsort(-likely, kind="stable")
            for j in mates[order[likely[order] >= UNLIKELY]]:
                if joined[j] != joined[k] and similar(sets[k], sets[j]):
                    joined[joined == joined[j]] = joined[k]
                    a.append(node[k])
                    b.append(node[j])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows.groupBy(*bucket, "block", "ask_block").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, n_shingles, component_id, kept) per document.

    ``component_id`` is the smallest id that links of similar documents reach; ``kept`` marks the document with that
    id.  Null and wordless texts are linked with nothing.  Rows that repeat an id count as one node, linked with
    whatever any of them is; a null id is no node, and such a row is kept.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = saved(sketches(docs, "id", "text"))
    own = rows.where("n_shingles > 0 and id is not null")
    nodes = saved(own.groupBy("key1", "key2").agg(F.min("id").alias("node"), F.first("sketch").alias("sketch")))
    bands = nodes.select("node", F.posexplode("sketch").alias("band", "value"))
    # The smallest member under another bit mask in each band: a cheap random choice that needs no sort.
    mask = F.xxhash64("band")
    hubs = bands.groupBy("band", "value").agg(F.min(F.col("node").bitwiseXOR(mask)).alias("hub"), F.count("*").alias("n")).where("n > 1")
    pairs = bands.join(hubs, ["band", "value"]).select(F.col("node").alias("a"), F.col("hub").bitwiseXOR(mask).alias("b")).where("a <> b")
    pairs = saved(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    met = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = saved(_full_sets(docs, nodes.join(met, "node").select("node", "key1", "key2")))
    links = saved(_verified(pairs, sets))
    near = bands.join(met, "node")
    more = _links_left(near, components(links), sets)
    # An id whose rows hold several texts joins their nodes.
    of_ids = own.join(nodes.select("key1", "key2", "node"), ["key1", "key2"]).select("id", "node")
    repeated = of_ids.groupBy("id").agg(F.min("node").alias("b"), F.max("node").alias("high")).where("b <> high")
    several = of_ids.join(repeated, "id").select(F.col("node").alias("a"), "b")
    labels = components(links.union(more).union(several))
    found = nodes.join(labels, "node", "left").select("key1", "key2", F.coalesce("component", "node").alias("component_id"))
    rows = rows.join(found, ["key1", "key2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return rows.withColumn("component_id", component).select(F.col("id").alias(id_column), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(table(spark, root, "documents"))
