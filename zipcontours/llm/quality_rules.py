"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Each rule rejects documents in which one measure exceeds a cutoff. The cutoffs are chosen per
stratum (here: language) on labelled documents. A cutoff counts as safe if an exact binomial test
shows that it rejects at most a stated share of the good documents.

There are two ways to choose. Either all rules tighten together, as multiples of usual limits, and are
tested as one against the whole share; a few hundred labelled good documents are enough for that. Or each
rule has a cutoff of its own and a part of the share, which suits strata whose good documents are unusual
in one measure, but takes many more labels. Of the safe cutoffs each way takes the one that sets most bad
documents apart from good ones, and each stratum the better way. All tests share the error probability
(Bonferroni); cutoffs are tested from the loosest to the strictest, which needs no further correction.
Strata with too few labels for either get no cutoff, so their documents pass. Everything is DataFrame
functions.
"""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipcontours.session import cut_lineage

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Measures that rules test, each with the step of its cutoffs. More than STEPS steps count alike.
RULES = {"symbols_per_word": 0.02, "duplicate_line_share": 0.01, "repeated_word_share": 0.01, "chars_per_word": 0.25}
STEPS = 100

#: Usual limits of the measures, in common filters for web text. Rules that tighten together are at the same
#: multiple of them, in steps of LIMIT_STEP.
LIMITS = {"symbols_per_word": 0.1, "duplicate_line_share": 0.3, "repeated_word_share": 0.3, "chars_per_word": 10.0}
LIMIT_STEP = 0.05
TOGETHER = "together"
#: Part of the error probability for the rules together; strata with few labels rest on that test alone.
TOGETHER_ERROR = 0.9

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _without(text: Column, chars: str) -> Column:
    return F.length(F.translate(text, chars, ""))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of each whole text.

    Words are what white space (ASCII) separates; NULL and blank texts have none. ``n_dup_lines``
    counts lines with a word that equal an earlier line, ``n_repeat_words`` the words inside any
    three-word window that the text holds twice or more.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(t, F.lit(SPACE))
    lines = F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    out = docs.withColumns({
        "_w": F.when(trimmed != "", F.split(trimmed, "[ \t-\r]+")).otherwise(F.array().cast("array<string>")),
        "_lines": lines,
        "word_chars": _without(t, SPACE).cast("long"),
        "n_symbols": (F.length(t) - _without(t, SYMBOLS)).cast("long"),
    })
    w = F.col("_w")
    windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                          lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    out = out.withColumns({
        "n_words": F.size(w).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_h": F.when(F.size(w) >= 3, windows).otherwise(F.array().cast("array<long>")),
    }).drop("_w", "_lines")
    # Equal windows meet when sorted; texts without any skip the sort.
    h = F.col("_h")
    out = out.withColumn("_s", F.when(
        F.size(F.array_distinct(h)) < F.size(h),
        F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))))).drop("_h")
    s = F.col("_s")
    repeated = F.filter(s, lambda x, j: F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
                        | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False)))
    out = out.withColumn("_at", F.sort_array(F.transform(repeated, lambda x: x["i"]))).drop("_s")
    at = F.col("_at")
    covered = F.transform(at, lambda x, j: F.least(F.lit(3), x - F.coalesce(F.get(at, j - 1), F.lit(-3))))
    return out.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long"))).drop("_at")


def _rule_values() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words,
            "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
            "repeated_word_share": F.col("n_repeat_words") / words,
            "chars_per_word": F.col("word_chars") / words}


def _steps(rule: str) -> Column:
    """How many steps of the rule's cutoffs lie below the document's measure; for TOGETHER, below its highest
    measure as a multiple of the limit."""
    values = _rule_values()
    if rule == TOGETHER:
        steps = F.greatest(*[values[r] / F.lit(LIMITS[r]) for r in RULES]) / F.lit(LIMIT_STEP)
    else:
        steps = values[rule] / F.lit(RULES[rule])
    return F.least(F.ceil(steps), F.lit(STEPS)).cast("int")


def _beyond(steps: dict[str, Column], cutoffs: Column) -> Column:
    """Whether any of the rules' steps exceeds its cutoff; rules without one reject nothing."""
    return functools.reduce(operator.or_, [F.coalesce(at > cutoffs[r], F.lit(False)) for r, at in steps.items()])


def _by_stratum(cutoffs: DataFrame) -> DataFrame:
    return cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X of n trials of probability ``p``, added up term by term in logarithms."""
    first = n * F.lit(math.log1p(-p))
    start = F.struct(first.alias("term"), F.exp(first).alias("sum"))

    def add(a, i):
        term = a["term"] + F.log((n - i + 1) / i) + F.lit(math.log(p / (1 - p)))
        return F.struct(term.alias("term"), (a["sum"] + F.exp(term)).alias("sum"))

    return F.when(k > 0, F.aggregate(F.sequence(F.lit(1).cast("long"), k), start, add, lambda a: a["sum"])
                  ).otherwise(F.exp(first))


def safe_cutoffs(measures: DataFrame, labels: DataFrame, stratum: str = "lang", max_rejected: float = 0.02,
                 error: float = 0.05) -> DataFrame:
    """Per stratum and rule the chosen cutoff, in steps: columns ``stratum``, ``rule``, ``cutoff``. A stratum
    has either a cutoff for TOGETHER or some for single rules.

    With probability 1 - ``error``, no stratum loses more than ``max_rejected`` of its good
    documents to all rules together. ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; rows
    with another or no value are left out, repeated rows count once).
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("_q"))
    rules = [*RULES, TOGETHER]
    # Labelled documents with equal steps are one row, written once and read for the tests and the choice.
    alike = cut_lineage(
        measures.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), *[_steps(r).alias(r) for r in rules])
        .join(known, "doc_id").groupBy("stratum", *rules).agg(F.sum("_q").alias("good"), F.sum(1 - F.col("_q")).alias("bad")))
    bins = (alike.select("stratum", "good", "bad", F.explode(F.create_map(*[x for r in rules for x in (F.lit(r), F.col(r))])).alias("rule", "at"))
            .groupBy("stratum", "rule", "at").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")))
    one = Window.partitionBy("stratum", "rule")
    above = one.orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    tests = bins.select(
        "stratum", "rule", "at", F.size(F.collect_set("stratum").over(Window.partitionBy())).alias("strata"),
        F.sum("good").over(one).alias("n"),
        F.coalesce(F.lead("at").over(one.orderBy("at")), F.lit(STEPS + 1)).alias("next"),
        F.coalesce(F.sum("good").over(above), F.lit(0)).alias("k"),
        F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("caught"))

    def passed(share: float, error: float) -> Column:
        k, n = F.col("k"), F.col("n")
        return F.when(k < n * share, binomial_tail(k, n, share) <= error / F.col("strata")).otherwise(False)

    safe = tests.where(F.col("caught") > F.col("k")).where(
        F.when(F.col("rule") == TOGETHER, passed(max_rejected, error * TOGETHER_ERROR))
        .otherwise(passed(max_rejected / len(RULES), error * (1 - TOGETHER_ERROR) / len(RULES))))
    # Every cutoff up to the next measure seen does the same on the labels; take the middle.
    middle = F.floor((F.col("at") + F.col("next") - 1) / 2).cast("int")
    best = cut_lineage(safe.groupBy("stratum", "rule").agg(
        F.max_by(middle, F.struct(F.col("caught") - F.col("k"), F.col("at"))).alias("cutoff")))

    def gain(*names: str) -> Column:
        return F.sum(F.when(_beyond({r: F.col(r) for r in names}, F.col("_cutoffs")), F.col("bad") - F.col("good")).otherwise(0))

    better = (alike.join(_by_stratum(best), F.col("stratum") == F.col("_stratum")).groupBy("_stratum")
              .agg((gain(TOGETHER) > gain(*RULES)).alias("_together")))
    return (best.join(better, F.col("stratum") == F.col("_stratum"))
            .where((F.col("rule") == TOGETHER) == F.col("_together")).select("stratum", "rule", "cutoff"))


def judged(measures: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measures`` with ``base_failed`` and ``kept``.

    The base rule rejects documents of under 50 words and those of which more than half the words
    are repeated; the others are kept unless a measure exceeds its stratum's cutoff.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    beyond = _beyond({r: _steps(r) for r in [*RULES, TOGETHER]}, F.col("_cutoffs"))
    return (measures.join(_by_stratum(cutoffs), F.coalesce(F.col(stratum).cast("string"), F.lit("")) == F.col("_stratum"), "left")
            .withColumns({"base_failed": failed, "kept": ~failed & ~beyond}).drop("_cutoffs", "_stratum"))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every document with its counts, ``base_failed`` and ``kept``; ``keep`` names the columns of
    ``docs`` to return beside them (by default ``doc_id`` and ``lang``). Columns named like a count
    are replaced. The counts are written once and read for both the cutoffs and the verdicts."""
    columns = dict.fromkeys(["doc_id", "lang", *(keep or [])])
    table = docs.select(*dict.fromkeys([*columns, "text"]))
    counts = measured(table)
    counts = cut_lineage(counts if "text" in columns else counts.drop("text"))
    return judged(counts, safe_cutoffs(counts, labels))
