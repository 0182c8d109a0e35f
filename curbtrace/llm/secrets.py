"""Find secrets in documents and tell live-looking credentials from widely copied examples.

Patterns give candidates; their hashes are then counted over the whole corpus by distinct repositories and owners.  A
value that many owners show, each in a passage of its own, is a copied example; any other looks live.  Copies of one
passage count once, so a copied document does not turn its credential into an example.  Values assigned to a
secret's name somewhere are also found where they stand alone in other documents.  Everything runs as SQL expressions,
and a value leaves its document only as a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtrace.llm.frames import components, saved, table

#: Kinds in the order in which spans with the same start are listed: pattern, group that holds the value, least length of the value.
ASSIGNED = """((?i)password|passwd|secret|token|api_?key)["']?\\x20*[:=]\\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGNED, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
}
#: A value standing alone; it counts as a secret only if it is assigned to a secret's name elsewhere.
ALONE = "[A-Za-z0-9+/_.=-]{16,}"
#: Independent owners from which on a value counts as a copied example.
COPIED_OWNERS = 5
#: Characters on each side of a value that tell its passage, and words in a row that two copies of a passage share.
AROUND, SHARED_WORDS = 240, 8
#: Runs of words kept of each side: those with the smallest hashes, which copies with small changes mostly share.
KEPT_RUNS = 4

#: Texts are searched in blocks of about so many characters, so the work grows with the text and not with the square of its matches.
BLOCK = 4000
#: A block ends after a character that no match holds, or after a space between two words, which no match spans.
_BLOCKS = rf"(?s).{{{BLOCK},}}?(?:[^A-Za-z0-9+/_.=\x20:\"'-]|[A-Za-z0-9+/_.-]\x20(?=[A-Za-z0-9+/_.-]))|.+"

_SPAN = "array<struct<start:int,rank:int,kind:string,end:int,hash:long>>"


def _spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches as structs with code-point positions.

    SQL has no function for match positions, but splitting at the pattern gives the gaps between the matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.slice(F.split(text, pattern), F.lit(1), F.size(found)).alias("gap"), found.alias("match"), values.alias("value"))
    empty = F.array().cast(_SPAN)

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), F.xxhash64(part["value"]).alias("hash"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    listed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), listed).otherwise(empty)


def _blocks(text: Column) -> Column:
    """The blocks of a text in order, each with its ``number``, its place ``at``, and the characters ``before`` and ``after``; one at least."""
    parts = F.regexp_extract_all(text, F.lit(_BLOCKS), F.lit(0))
    parts = F.when(F.length(text) > BLOCK, parts).otherwise(F.array(text))

    def described(parts: Column) -> Column:
        ends = F.aggregate(parts, F.array(F.lit(0)), lambda ends, part: F.array_append(ends, F.element_at(ends, -1) + F.length(part)))
        beside = lambda k: F.coalesce(F.get(parts, k), F.lit(""))
        return F.transform(F.arrays_zip(parts.alias("text"), F.slice(ends, 1, F.size(parts)).alias("at")), lambda part, k: F.struct(
            k.alias("number"), part["at"].alias("at"), F.substring(beside(k - 1), -AROUND, AROUND).alias("before"), part["text"].alias("text"), F.substring(beside(k + 1), 1, AROUND).alias("after")))

    # Inside a lambda the parts are a variable, found once.
    return F.flatten(F.transform(F.array(parts), described))


def _passage(text: Column, span: Column) -> Column:
    """Hashes of runs of words on both sides of a span; where both sides are short, one hash of all their words."""
    first = F.greatest(span["start"] - AROUND, F.lit(0))
    sides = [F.substring(text, first + 1, span["start"] - first), F.substring(text, span["end"] + 1, F.lit(AROUND))]
    sides = [F.filter(F.split(side, "\\s+"), lambda word: word != "") for side in sides]

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - SHARED_WORDS + 1)
        hashes = F.transform(starts, lambda k: F.xxhash64(F.slice(words, k, SHARED_WORDS)))
        return F.when(F.size(words) >= SHARED_WORDS, F.slice(F.array_sort(hashes), 1, KEPT_RUNS)).otherwise(F.array().cast("array<long>"))

    found = F.concat(*map(runs, sides))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.xxhash64(*sides)))


def _independent_owners(shown: DataFrame) -> DataFrame:
    """``shown`` (hash, owner, passage) as rows (hash, independent).

    Places that share a run of words around the same value, directly or through others, are copies of one passage.
    Each passage counts for one of its owners, and each owner once.
    """
    nodes = F.transform("passage", lambda run: F.xxhash64("hash", run))
    shown = saved(shown.select("hash", "owner", nodes.alias("nodes")).distinct())
    links = shown.select(F.col("nodes")[0].alias("a"), F.explode("nodes").alias("b"))
    passages = shown.select("hash", "owner", F.col("nodes")[0].alias("node")).distinct().join(components(links), "node", "left")
    first = passages.groupBy("hash", F.coalesce("component", "node").alias("passage")).agg(F.min("owner").alias("owner"))
    return first.select("hash", "owner").distinct().groupBy("hash").agg(F.count("*").alias("independent"))


def _found(docs: DataFrame, id_column: str, text_column: str, owner_column: str, repository_columns: tuple[str, ...]) -> DataFrame:
    """One row (id, own, blocks) per document; ``blocks`` maps the number of a block to its spans, in order."""
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("own"), name(owner_column).alias("owner"), F.xxhash64(*map(name, repository_columns)).alias("repository"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.monotonically_increasing_id()).select("row", "id", "own", "owner", "repository", F.inline(_blocks(F.col("text"))))
    text = F.col("text")
    alone = F.filter(_spans(text, len(KINDS), "alone", ALONE, 0, 16), lambda s: F.regexp_like(F.substring(text, s["start"] + 1, s["end"] - s["start"]), F.lit("[0-9]")))
    rows = rows.withColumns({kind: _spans(text, rank, kind, *found) for rank, (kind, found) in enumerate(KINDS.items())} | {"alone": alone})
    base = F.concat(*KINDS)
    apart = F.filter("alone", lambda a: ~F.exists("base", lambda b: (b["start"] < a["end"]) & (a["start"] < b["end"])))
    rows = rows.withColumn("base", base).withColumn("alone", apart)
    # Passages reach into the blocks beside; then places count from the start of the document.
    around, shift = F.concat("before", "text", "after"), F.length("before")
    moved = lambda s, by: s.withField("start", s["start"] + by).withField("end", s["end"] + by)
    spans = F.transform(F.concat("base", "alone"), lambda s: moved(s, F.col("at")).withField("passage", _passage(around, moved(s, shift))))
    rows = saved(rows.select("row", "id", "own", "owner", "repository", "number", spans.alias("spans")))
    each = rows.select("row", "number", "owner", "repository", F.inline("spans"))
    # Counted in steps, each combined before its shuffle, so a value found everywhere is no hot key.
    seen = each.groupBy("hash", "owner", "repository").agg(F.max((F.col("kind") != "alone").cast("int")).alias("named"))
    seen = seen.groupBy("hash", "owner").agg(F.count("*").alias("repositories"), F.max("named").alias("named"))
    seen = seen.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), F.max("named").alias("named")).where("named = 1").drop("named")
    seen = saved(seen)
    # What one owner shows needs no comparison of passages.
    several = each.join(seen.where("owners > 1").select("hash"), "hash").select("hash", "owner", "passage")
    seen = seen.join(_independent_owners(several), "hash", "left").withColumn("owners", F.coalesce("independent", "owners")).drop("independent")
    span = F.struct("start", "rank", "kind", "end", "owners", "repositories", (F.col("owners") < COPIED_OWNERS).alias("live"))
    found = each.join(seen, "hash").groupBy("row", "number").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    found = found.groupBy("row").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("number", "spans")))).alias("blocks"))
    return rows.where("number = 0").select("row", "id", "own").join(found, "row", "left").drop("row")


def secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", owner_column: str = "source", repository_columns: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """One row (id, own, spans) per document.

    Each span has its code-point ``start`` and ``end``, its ``kind``, the number of ``owners`` that show the value
    independently, that of all ``repositories`` with it, and ``live``: fewer than ``COPIED_OWNERS`` owners.  ``kind`` is that of the pattern or
    "alone" for an assigned value that is repeated by itself.  ``own`` is a fingerprint of the text, which with the
    id finds the document again.  A null text is empty; a null owner counts as one owner.
    """
    found = _found(docs, id_column, text_column, owner_column, repository_columns)
    spans = F.flatten(F.map_values("blocks"))
    none = F.array().cast(found.select(spans.alias("spans")).schema["spans"].dataType)
    return found.select(F.col("id").alias(id_column), "own", F.coalesce(spans, none).alias("spans"))


def without_live_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", mask: str = "<secret>", owner_column: str = "source", repository_columns: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """The documents with live-looking secrets replaced by ``mask``; all columns, and all other text, stay as they are."""
    found = _found(docs, id_column, text_column, owner_column, repository_columns)
    found = found.withColumn("blocks", F.transform_values("blocks", lambda _, spans: F.filter(spans, lambda s: s["live"])))
    found = found.where(F.exists(F.map_values("blocks"), lambda spans: F.size(spans) > 0))
    # Longer than any column of the documents, so these names are free.
    free = max(docs.columns, key=len)
    key, own, blocks = (f"{free}_{c}" for c in ("id", "own", "blocks"))
    found = found.select(F.col("id").alias(key), F.col("own").alias(own), F.col("blocks").alias(blocks)).dropDuplicates([key, own])

    def masked(block: Column) -> Column:
        text, at = block["text"], block["at"]

        def step(done: Column, span: Column) -> Column:
            kept = F.substring(text, done["at"] - at + 1, span["start"] - done["at"])
            new = F.concat(done["text"], kept, F.lit(mask))
            return F.struct(F.when(span["start"] >= done["at"], new).otherwise(done["text"]).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

        start = F.struct(F.lit("").alias("text"), at.alias("at"))
        rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] - at + 1, F.length(text)))
        return F.coalesce(F.aggregate(F.col(blocks)[block["number"]], start, step, rest), text)

    joined = docs.join(found, F.col(id_column).eqNullSafe(F.col(key)) & (F.xxhash64(text_column) == F.col(own)), "left")
    cut = F.array_join(F.transform(_blocks(F.col(text_column)), masked), "")
    return joined.withColumn(text_column, F.when(F.col(blocks).isNotNull(), cut).otherwise(F.col(text_column))).select(docs.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document.

    The documents table has no accounts; each source stands for an owner, and its languages for that owner's repositories.
    """
    found = secrets(table(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    number = lambda keep: F.size(F.filter("spans", keep)).cast("long")
    of_kind = lambda kind: number(lambda s: s["kind"] == kind).alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(of_kind, KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "alone")), 256).alias("base_sha256"), listed("spans").alias("spans"),
        number(lambda s: s["live"]).alias("n_live"), number(lambda s: ~s["live"]).alias("n_copied"),
    )
