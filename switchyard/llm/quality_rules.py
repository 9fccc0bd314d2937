"""Quality rules whose cutoffs keep false rejections below a stated risk.

Every text is measured by a few ratios, each with a ladder of cutoffs from mild
to strict.  The ladders are climbed one after another on documents labelled
good.  A step is taken only if an exact binomial test shows that all cutoffs
taken so far reject together no more than the permitted share; the first step
that fails ends its rule's ladder.  The tests come in a fixed order until one
fails, so the many steps need no correction among themselves; only the ways in
which steps can have failed do.

Each language is tested on its own labels.  One with too few labels to prove
anything uses cutoffs proven on all languages together, as far as its own labels
don't speak against them; the permitted share then holds for all languages
together.  Where even these are too few, the rules reject nothing.
"""

from __future__ import annotations

from functools import reduce
from math import comb, exp, lgamma, log, log1p

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.joins import broadcast_if_bounded
from switchyard.llm.tables import read, saved, unused

RISK = 0.02  # share of good documents of a language that all rules together may reject
LEVEL = 0.05  # probability that this share is exceeded anywhere
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

WHITE = (" ", "\t", "\n", "\x0b", "\x0c", "\r")

# Each rule's ratio, as (name, numerator, denominator), with cutoffs from mild to strict.
# Repetition comes last, as good texts have some too and would use up the risk.
RULES = {
    "symbols_per_word": ("n_symbols", "n_words", (2.0, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02, 0.01)),
    "word_length": ("word_chars", "n_words", (20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.5, 7.0)),
    "capitals": ("n_capitals", "n_words", (3.0, 2.0, 1.0, 0.7, 0.5, 0.3, 0.2)),
    "repeated_lines": ("n_dup_lines", "n_words", (0.2, 0.1, 0.05, 0.02, 0.01)),
    "repeated_words": ("n_repeat_words", "n_words", (0.28, 0.24, 0.2, 0.15, 0.1, 0.05)),
}


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found again in the text, the first find included."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW))))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(rows: Column) -> Column:
            same = lambda i, j: F.get(rows, i)["h"].eqNullSafe(F.get(rows, j)["h"])
            found = F.filter(rows, lambda x, i: same(i, i - 1) | same(i, i + 1))
            return F.array_sort(F.transform(found, lambda x: x["i"]))

        def length(at: Column) -> Column:
            own = lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))
            return F.aggregate(F.transform(at, own), F.lit(0), lambda a, x: a + x)

        return bound(bound(ordered, places), length)

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0)

    return F.coalesce(bound(windows, count), F.lit(0)).cast("long")


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def measures(text: Column) -> dict[str, Column]:
    """The measures of a text; a null text is an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    solid = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE, text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_words = bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("again")))
    return {
        "of_words": by_words,
        "word_chars": F.length(solid).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
    }


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, lang (null: empty) and the measures of each document."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    rows = docs.select("doc_id", lang.alias("lang"), *[c.alias(n) for n, c in measures(F.col("text")).items()])
    rows = rows.withColumns({"n_words": F.col("of_words.n"), "n_repeat_words": F.col("of_words.again")}).drop("of_words")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed)


def binomial_tail(n: int, k: int, p: float) -> float:
    """Probability of at most k out of n, for k below n * p.

    The terms fall from k downwards; the sum ends where a double holds no more."""
    term = total = 1.0
    for j in range(k, 0, -1):
        term *= j * (1 - p) / ((n - j + 1) * p)
        total += term
        if term < total * 1e-17:
            break
    return exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log1p(-p)) * total


def climb(proof: list[Row], own: list[Row], risk: float, level: float) -> dict[str, float]:
    """The strictest cutoffs for which ``proof`` shows that they keep the risk and ``own`` doesn't deny it.

    Rows have n, a number of good documents, and for each rule how many cutoffs these stay within."""
    steps = sum(len(ladder) for _, _, ladder in RULES.values())
    taken, failed = dict.fromkeys(RULES, 0), 0

    def count(rows: list[Row], trial: dict[str, int]) -> tuple[int, int]:
        return sum(r["n"] for r in rows), sum(r["n"] for r in rows if any(r[rule] < k for rule, k in trial.items()))

    for rule, (_, _, ladder) in RULES.items():
        while taken[rule] < len(ladder):
            trial = taken | {rule: taken[rule] + 1}
            (n, k), (own_n, own_k) = count(proof, trial), count(own, trial)
            # half the level is for the first way, and the rest for all ways with one failed step, two and so on
            part = level / 2 ** (failed + 1) / comb(steps, failed)
            if own_k > own_n * risk or k >= n * risk or binomial_tail(n, k, risk) > part:
                failed += 1
                break
            taken = trial
    return {rule: RULES[rule][2][k - 1] for rule, k in taken.items() if k}


def cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, level: float = LEVEL) -> DataFrame:
    """A row for each lang of ``measured``: limits, the proven cutoff of each rule that has one.

    ``labels`` has doc_id and quality (1: good).  Documents that the fixed
    limits reject take no part, as the rules never see them."""
    good = labels.where("quality = 1").select(F.col("doc_id").alias("good_id")).distinct()
    held = measured.where("not base_failed").join(good, F.col("doc_id") == F.col("good_id"))
    within = [sum((~exceeds(rule, F.lit(c))).cast("int") for c in ladder).alias(rule) for rule, (_, _, ladder) in RULES.items()]
    # no more rows than places on the ladders, however many documents
    rows = held.select("lang", *within).groupBy("lang", *RULES).agg(F.count(F.lit(1)).alias("n")).collect()
    by_lang: dict[str, list[Row]] = {r["lang"]: [] for r in measured.select("lang").distinct().collect()}
    for row in rows:
        by_lang[row["lang"]].append(row)
    part = level / (sum(map(bool, by_lang.values())) + 1)  # one for all languages together
    limits = []
    for lang, own in by_lang.items():
        enough = (1 - risk) ** sum(r["n"] for r in own) <= part / 2
        limits.append((lang, climb(own if enough else rows, own, risk, part)))
    return measured.sparkSession.createDataFrame(limits, "lang string, limits map<string, double>")


def exceeds(rule: str, cutoff: Column) -> Column:
    top, bottom, _ = RULES[rule]
    return F.col(top) > cutoff * F.col(bottom)


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with kept: neither the fixed limits nor a proven cutoff reject the document."""
    limits = limits.withColumnRenamed("lang", "limits_lang")
    joined = measured.join(broadcast_if_bounded(limits), F.col("lang") == F.col("limits_lang"), "left")
    rejected = reduce(lambda a, b: a | b, [F.coalesce(exceeds(r, F.col("limits")[r]), F.lit(False)) for r in RULES])
    return joined.withColumn("kept", ~F.col("base_failed") & ~rejected).drop("limits_lang", "limits")


def good_documents(docs: DataFrame, labels: DataFrame, risk: float = RISK) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang) that the rules keep, unchanged.

    A null text is an empty one and is rejected, as it has too few words."""
    judged = judge(measured := saved(measure(docs), "measures"), cutoffs(measured, labels, risk))
    bad = unused(docs, "rejected_id")
    rejected = judged.where("not kept").select(F.col("doc_id").alias(bad))
    return docs.join(rejected, F.col("doc_id").eqNullSafe(F.col(bad)), "left_anti")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and verdict."""
    measured = saved(measure(read(spark, data_dir, "documents")), "measures")
    judged = judge(measured, cutoffs(measured, read(spark, data_dir, "labels")))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "lang", "n_capitals")
