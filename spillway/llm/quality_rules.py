"""Quality rules as one table of thresholds, compiled into Spark expressions.

All measures come from built-in functions, so the rules run inside the scan's
own stage: no user function, no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "for", "with", "on", "as", "are", "was", "by", "at", "from", "this", "be", "it", "or",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "est", "que", "dans", "pour", "au", "par",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "im", "ein", "eine", "auf", "nicht", "sich", "auch",
    "el", "los", "las", "y", "del", "se", "por", "con", "una", "su", "para", "no", "lo", "es",
)


class Rule(NamedTuple):
    """A document passes while ``low <= measure <= high``; an open end is None."""

    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("n_words", 50, 100_000),
    Rule("mean_word_chars", 2, 15),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.02, None),
    Rule("dup_line_share", None, 0.5),
)


def _measures(docs: DataFrame, text: str) -> DataFrame:
    """Counts and ratios of each text beside the columns of ``docs``."""
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    docs = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    docs = docs.withColumn("_words", F.regexp_extract_all("_text", F.lit(r"[^ \x09-\x0D]+"), F.lit(0)))
    docs = docs.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]")))
    # A run of three words is known by its words' hashes, shifted by their place in it.
    docs = docs.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    ahead = lambda i, n: F.shiftleft(F.get("_hashes", i + n), n)
    runs = F.transform(
        F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - 2, F.lit(0))),
        lambda h, i: F.struct(h.bitwiseXOR(ahead(i, 1)).bitwiseXOR(ahead(i, 2)).alias("run"), i.alias("at")),
    )
    docs = docs.withColumn("_runs", F.sort_array(runs))
    same = lambda run, i: F.coalesce(run["run"] == F.get("_runs", i)["run"], F.lit(False))
    docs = docs.withColumn("_repeated", F.array_sort(F.transform(F.filter("_runs", lambda run, i: same(run, i - 1) | same(run, i + 1)), lambda run: run["at"])))
    covered = F.aggregate(
        "_repeated",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, at: F.struct((seen["n"] + at + 3 - F.greatest(seen["end"], at)).alias("n"), (at + 3).alias("end")),
        lambda seen: seen["n"],
    )
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace("_text", f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": covered.cast("long"),
        "_stop_words": F.size(F.filter("_words", lambda w: w.isin(*STOP_WORDS))),
    })
    return docs.withColumns({
        "mean_word_chars": share(F.col("word_chars"), F.col("n_words")),
        "symbols_per_word": share(F.col("n_symbols"), F.col("n_words")),
        "stop_word_share": share(F.col("_stop_words"), F.col("n_words")),
        "dup_line_share": share(F.col("n_dup_lines"), F.size("_lines")),
    })


def passes(rules: tuple[Rule, ...]) -> Column:
    """All thresholds as one condition."""
    condition = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            condition &= F.col(rule.measure) >= rule.low
        if rule.high is not None:
            condition &= F.col(rule.measure) <= rule.high
    return condition


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, counts, base_failed, kept, and the ratios that rules may name.

    Words are runs without ASCII white space; a repeated word lies in a run of
    three words that the text holds twice or more. ``base_failed`` marks texts
    under 50 words or with more than half of their words repeated; such a text,
    like an empty or null one, is never kept. Other columns are not carried.
    """
    measured = _measures(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), "text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ratios = ["mean_word_chars", "symbols_per_word", "stop_word_share", "dup_line_share"]
    # A column that is not deterministic keeps later filters above this projection. Pushed
    # below it, a filter would spell out all measures once for each place that names them.
    kept = ~failed & passes(rules) & (F.spark_partition_id() >= 0)
    return measured.select(F.col("id").alias(doc_id), *counts, failed.alias("base_failed"), kept.alias("kept"), *ratios)
