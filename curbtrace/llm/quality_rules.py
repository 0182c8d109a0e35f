"""Quality rules whose cutoffs are proven on labelled documents to reject few good ones.

Each rule compares one measure of a text with a cutoff.  For every language, cutoffs are tried from the mildest to the
strictest on documents labelled as good.  A cutoff is accepted if an exact binomial test shows that it rejects at most
an allowed share of good documents; the first that fails ends the rule's sequence, which needs no correction within
it.  The error probability is divided by the number of rules and languages (Bonferroni), so all accepted cutoffs hold
together.  Everything runs as SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtrace.llm.frames import saved, table

#: Good documents of a language that all rules together may reject, and the probability of exceeding that anywhere.
FALSE_REJECTIONS, ERROR = 0.05, 0.05

#: Measure of each rule and its cutoffs from mild to strict; a text is rejected above the cutoff.
RULES = {
    "symbols_per_word": (2.0, 1.5, 1.0, 0.75, 0.5, 0.35, 0.25, 0.15, 0.1),
    "repeated_word_share": (0.9, 0.75, 0.6, 0.5, 0.4, 0.3, 0.2),
    "repeated_line_share": (0.9, 0.75, 0.6, 0.5, 0.4, 0.3, 0.2),
    "capital_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2),
    "exclamations_per_word": (2.0, 1.5, 1.0, 0.75, 0.5, 0.35, 0.25, 0.15, 0.1),
}

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW_WORDS = 8


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang") -> DataFrame:
    """Counts and rule measures of each whole text; a null text is an empty one, a null stratum is ''.

    ``n_repeat_words`` counts the words in 8-word windows that occur twice or more in the text.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split(text, "[ \\t-\\r]+"), "")).withColumn("lines", F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != ""))
    n_words = F.size("words")
    windows = F.when(n_words >= WINDOW_WORDS, F.transform(F.sequence(F.lit(1), n_words - WINDOW_WORDS + 1), lambda k: F.xxhash64(F.slice("words", k, WINDOW_WORDS))))
    rows = rows.select(
        "id", "stratum", n_words.cast("long").alias("n_words"), _without(text, SPACES).cast("long").alias("word_chars"),
        (F.length("text") - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), F.size("lines").alias("n_lines"),
        (F.length("text") - _without(text, CAPITALS)).alias("capitals"), (F.length("text") - F.length(F.replace(text, F.lit("!"), F.lit("")))).alias("exclamations"),
        windows.alias("windows"),
    )
    # Only texts with a repeated window are looked at more closely: their windows sorted, so that equal ones are neighbours.
    placed = F.array_sort(F.transform("windows", lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
    rows = rows.withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)).drop("windows")
    hash_at = lambda k: F.get("sorted", k)["hash"]
    repeated = F.filter(F.transform("sorted", lambda x, k: F.when((hash_at(k - 1) == x["hash"]) | (hash_at(k + 1) == x["hash"]), x["at"])), lambda k: k.isNotNull())
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    joined = F.aggregate(F.array_sort(repeated), start, lambda done, k: F.struct((done["n"] + k + WINDOW_WORDS - F.greatest(done["end"], k)).alias("n"), (k + WINDOW_WORDS).alias("end")), lambda done: done["n"])
    rows = rows.withColumn("n_repeat_words", F.coalesce(joined, F.lit(0)).cast("long"))
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return rows.select(
        "id", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "n_words").alias("symbols_per_word"), share("n_repeat_words", "n_words").alias("repeated_word_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"), share("capitals", "word_chars").alias("capital_share"),
        share("exclamations", "n_words").alias("exclamations_per_word"),
    )


def shows_at_most(rejected: Column, n: Column, share: float, error: Column) -> Column:
    """Whether ``rejected`` of ``n`` prove, but for probability ``error``, that at most ``share`` of all are rejected.

    That is so if as few rejections would be that improbable at a true rate of ``share``: an exact binomial tail,
    summed in logarithms.
    """
    odds = F.log(F.lit(share / (1 - share)))
    first = F.struct((n * F.log(F.lit(1 - share))).alias("term"), (n * F.log(F.lit(1 - share))).alias("sum"))

    def add(done: Column, k: Column) -> Column:
        term = done["term"] + F.log((n - k + 1) / k) + odds
        high = F.greatest(term, done["sum"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(F.least(term, done["sum"]) - high))).alias("sum"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<long>"))
    tail = F.aggregate(steps, first, add, lambda done: done["sum"])
    return F.when(rejected <= n * share, tail <= F.log(error)).otherwise(False)


def cutoffs(measured: DataFrame, good: DataFrame) -> DataFrame:
    """One row per stratum with a cutoff for each rule, null where no cutoff is proven.

    ``good`` holds the ids of documents labelled as good.
    """
    labelled = measured.join(good.select(F.col("id")).distinct(), "id")
    name = lambda rule, k: f"{rule}_{k}"
    counts = labelled.groupBy("stratum").agg(F.count("*").alias("n"), *(F.sum((F.col(rule) > cut).cast("long")).alias(name(rule, k)) for rule, cuts in RULES.items() for k, cut in enumerate(cuts)))
    counts = saved(counts)
    error = F.lit(ERROR / (len(RULES) * max(1, counts.count())))
    chosen = []
    for rule, cuts in RULES.items():
        held = F.array(*(shows_at_most(F.col(name(rule, k)), F.col("n"), FALSE_REJECTIONS / len(RULES), error) for k in range(len(cuts))))
        passed = F.array_position(F.array_append(held, F.lit(False)), False) - 1
        chosen.append(F.when(passed > 0, F.get(F.array(*map(F.lit, cuts)), (passed - 1).cast("int"))).alias(f"{rule}_cutoff"))
    return counts.select("stratum", *chosen)


def judged(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang") -> DataFrame:
    """Measures, base verdict and final verdict of each document.

    ``labels`` has doc_id and quality, 1 for good.  ``base_failed`` marks texts of under 20 words and those with over
    30 % of their words in repeated windows; they are never kept.  Others are kept unless a proven cutoff of their
    stratum rejects them, so a stratum without enough labels loses nothing to the rules.
    """
    measured = saved(measures(docs, id_column, text_column, stratum_column))
    found = saved(cutoffs(measured, labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").alias("id"))))
    # One row per language: broadcast while they are few, joined by key otherwise.
    rows = measured.join(F.broadcast(found) if found.count() <= 10_000 else found, "stratum", "left")
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    over = reduce(Column.__or__, (F.coalesce(F.col(rule) > F.col(f"{rule}_cutoff"), F.lit(False)) for rule in RULES))
    return rows.withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & ~over).withColumnRenamed("id", id_column)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule verdicts on the documents table, with cutoffs proven on its labels."""
    found = judged(table(spark, root, "documents"), table(spark, root, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
