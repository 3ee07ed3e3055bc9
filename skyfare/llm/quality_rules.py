"""Quality rules whose thresholds are chosen with a bound on falsely rejected documents.

Every document is measured with built-in functions only. A base rule drops very
short and very repetitive documents. Each further rule compares a measure with a
threshold of the document's stratum (its language). The thresholds of all rules
are tightened together. The strictest setting stays for which labelled good
documents prove, by an exact binomial bound, that all rules together reject no
more than the allowed share of good documents. Settings are tried in a fixed
order from the mildest on and the first failure ends the search, so that only
the number of strata needs a (Bonferroni) correction.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import BLANKS, whole_row

SYMBOLS = "#*$%&|<>"
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
REPEAT_WORDS = 8
#: Measures that further rules bound from above, each with the thresholds tried, from the mildest to the strictest.
RULES = {
    "marks_per_word": [4.0, 3.0, 2.5, 2.0, 1.5, 1.2, 1.0, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "repeat_share": [0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.01],
    "dup_line_share": [0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05],
}
_STEPS = len(RULES["marks_per_word"]) - 1
#: Joint thresholds of all rules, in the order in which they are tried. The rules on repeats tighten
#: later than the one on marks, because the base rule already bounds repeats.
SETTINGS = [(marks, *[RULES[rule][k * k * (len(RULES[rule]) - 1) // _STEPS**2] for rule in ("repeat_share", "dup_line_share")])
            for k, marks in enumerate(RULES["marks_per_word"])]
MAX_FALSE_REJECTION = 0.05
CONFIDENCE = 0.95


def _repeated_words(hashes: Column, window: int) -> Column:
    """Words inside windows that occur twice or more, from the windows' hashes in text order."""
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(pairs: Column) -> Column:
        same = lambda k, other: F.coalesce(F.get(pairs, k)["h"] == F.get(pairs, other)["h"], F.lit(False))
        twice = F.filter(F.transform(pairs, lambda p, k: F.when(same(k, k - 1) | same(k, k + 1), p["i"])),
                         lambda i: i.isNotNull())
        step = lambda seen, i: F.struct((seen["n"] + F.least(F.lit(window), i - seen["last"])).alias("n"), i.alias("last"))
        return F.aggregate(F.array_sort(twice), F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")), step,
                           lambda seen: seen["n"])

    # a one-element array keeps the sorted pairs from being computed for every use
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        F.get(F.transform(F.array(ordered), covered), F.lit(0))).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Measure every whole ``text``: the struct ``row`` with all columns, and the measures.

    Words are runs of characters other than ASCII white space. Null texts have
    no words and measures of 0.
    """
    blank = "[\\x20\\x09-\\x0D]"
    text = F.coalesce(F.col("row.text"), F.lit(""))
    words = docs.select(whole_row(docs)).select(
        "row", F.array_remove(F.split(text, blank + "+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0).alias("lines"))
    count = F.size("words")
    hashed = words.select(
        "row", count.cast("long").alias("n_words"), F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.translate(text, MARKS, ""))).cast("long").alias("n_marks"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = hashed.withColumn("windows", F.when(
        F.size("hashes") >= REPEAT_WORDS,
        F.transform(F.sequence(F.lit(1), F.size("hashes") - (REPEAT_WORDS - 1)),
                    lambda i: F.xxhash64(F.slice("hashes", i, REPEAT_WORDS)))).otherwise(
        F.array().cast("array<bigint>"))).drop("hashes")
    counted = windows.withColumn("n_repeat_words", _repeated_words(F.col("windows"), REPEAT_WORDS)).drop("windows")
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    measures = F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"),
        share("n_marks", "n_words").alias("marks_per_word"), share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"))
    # a generator is a fence: filters on the measures are not moved below it, where they would compute them again
    return counted.select("row", F.explode(F.array(measures)).alias("m")).select("row", "m.*")


def _log_factorial(n: Column) -> Column:
    """ln n! to about 1e-10, by Stirling's series for n + 8 and the product of the steps back."""
    x = n + 9.0
    series = ((x - 0.5) * F.log(x) - x + 0.918938533204672742 + 1 / (12 * x) - 1 / (360 * x * x * x)
              + 1 / (1260 * x * x * x * x * x))
    return series - reduce(lambda a, b: a + b, [F.log(n + float(k)) for k in range(1, 9)])


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(at most ``k`` of ``n``) at chance ``p``, for ``k`` below ``n * p``; 1 for larger ``k``.

    Terms are added from ``k`` down until the rest is below any double's reach.
    """
    n, k = n.cast("double"), k.cast("double")
    top = (_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
           + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    terms = F.least(k, F.ceil(12 * F.sqrt(n * p)) + 40).cast("int")
    step = lambda s, i: F.struct((s["term"] * (k - i + 1) / (n - k + i) * ((1 - p) / p)).alias("term"),
                                 (s["sum"] + s["term"]).alias("sum"))
    total = F.aggregate(F.sequence(F.lit(1), terms + 1), F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")), step,
                        lambda s: s["sum"])
    return F.when(k < n * p, F.least(F.lit(1.0), F.exp(top) * total)).otherwise(1.0)


def choose_thresholds(measures: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                      confidence: float = CONFIDENCE) -> DataFrame:
    """The thresholds of the strictest proven setting; a row for each stratum that has one.

    The holdout is every labelled good document that passes the base rule, one
    row for each id. All rules together keep within the allowed share, with the
    given confidence for all strata. A stratum with too few labelled documents to
    prove even the mildest setting has no row.
    """
    good = labels.filter("quality = 1").select(F.col("doc_id").alias("labelled")).distinct()
    held = (measures.filter(~F.col("base_failed")).select(
        F.col("row.doc_id").alias("labelled"), F.coalesce(F.col("row.lang"), F.lit("")).alias("stratum"), *RULES)
        .join(good, "labelled", "left_semi"))
    rejects = lambda setting: reduce(lambda a, b: a | b, [F.col(rule) > limit for rule, limit in zip(RULES, setting)])
    counts = held.groupBy("stratum").agg(F.count("*").alias("n"), *[
        F.count_if(rejects(setting)).alias(f"rejected_{k}") for k, setting in enumerate(SETTINGS)])
    # counted in a step of its own: beside the generator, the window would count its rows
    counts = counts.withColumn("strata", F.count("*").over(Window.partitionBy()))
    tests = counts.select("stratum", "n", "strata", F.explode(F.array(*[
        F.struct(F.lit(k).alias("step"), F.col(f"rejected_{k}").alias("rejected"),
                 *[F.lit(limit).alias(f"max_{rule}") for rule, limit in zip(RULES, setting)])
        for k, setting in enumerate(SETTINGS)])).alias("t")).select("stratum", "n", "strata", "t.*")
    chance = binomial_tail(F.col("rejected"), F.col("n"), max_false_rejection)
    tests = tests.withColumn("failed", chance > (1 - confidence) / F.col("strata"))
    so_far = Window.partitionBy("stratum").orderBy("step")
    proven = tests.withColumn("failed", F.max("failed").over(so_far)).filter(~F.col("failed"))
    return proven.groupBy("stratum").agg(*[F.min(f"max_{rule}").alias(f"max_{rule}") for rule in RULES])


def judge(measures: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``kept``: the base rule and all proven rules of the document's stratum are passed."""
    over = reduce(lambda a, b: a | b, [F.coalesce(F.col(rule) > F.col(f"max_{rule}"), F.lit(False)) for rule in RULES])
    return (measures.join(thresholds, F.coalesce(F.col("row.lang"), F.lit("")) == F.col("stratum"), "left")
            .withColumn("kept", ~F.col("base_failed") & ~over).drop("stratum", *[f"max_{rule}" for rule in RULES]))
