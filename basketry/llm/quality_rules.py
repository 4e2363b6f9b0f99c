"""Quality rules as weak supervision: each rule votes good, bad or abstains on a text.

Expectation maximisation estimates how far each rule can be trusted from how
the rules agree, without labels.  The posterior probability that a text is good
replaces a filter that every rule must pass.  All work is built-in column
expressions; the model is fitted on counts per vote pattern.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.storage import stored

SPACES = r"[\x20\x09-\x0D]+"
#: Rule: (measure, at most this votes good, at least this votes bad); else, or where a bound is missing, it abstains.
RULES = {
    "marks": ("n_marks / word_chars", 0.1, 0.25),
    "symbols": ("n_symbols / n_words", None, 0.2),
    "long_words": ("word_chars / n_words", None, 14.0),
    "capitals": ("n_capitals / word_chars", None, 0.4),
    "repeated_lines": ("n_dup_lines / n_lines", None, 0.3),
    "repeated_words": ("n_repeat_words / n_words", None, 0.3),
    "sentences": ("n_words / n_stops", None, 200.0),
}
GOOD, BAD, ABSTAIN = 1, -1, 0
#: Share of good texts that is taken for granted, and the accuracy believed of a rule before its votes are seen.
GOOD_SHARE, BELIEF = 0.7, 0.95
MAX_ROUNDS = 25
#: Rounds end when no estimate moves by more.
TOLERANCE = 1e-3


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id with the word, line and character counts that the rules look at.

    ``docs`` has doc_id and text; other columns are not read.  Null and empty
    texts have zero counts.  Repeated three-word windows are found by their
    64-bit hashes within one text.
    """
    text = F.coalesce("text", F.lit(""))
    has_word = r"[^\x20\x09-\x0D]"
    return (
        docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, SPACES), "").alias("words"))
        .select(
            "doc_id", "text", "words",
            F.size("words").cast("long").alias("n_words"),
            F.filter(F.split("text", "\n"), lambda line: line.rlike(has_word)).alias("lines"),
            F.when(
                F.size("words") > 3,
                F.zip_with(
                    F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
                    F.slice("words", 3, F.size("words")),
                    lambda ab, c: F.when(c.isNotNull(), F.xxhash64(ab["a"], ab["b"], c)),
                ),
            ).alias("windows"),
        )
        .withColumn("windows", F.array_compact("windows"))
        .withColumn(
            "ordered",  # only texts that repeat a window need them side by side
            F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"),
                F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            ),
        )
        .withColumn(
            "starts",
            F.array_sort(
                F.transform(
                    F.filter(
                        F.zip_with(
                            "ordered",
                            F.zip_with(
                                F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), "ordered"),
                                F.slice("ordered", 2, F.size("ordered")),
                                lambda before, after: F.struct(before["h"].alias("before"), after["h"].alias("after")),
                            ),
                            lambda x, near: F.struct(
                                x["i"].alias("i"),
                                (x["h"].eqNullSafe(near["before"]) | x["h"].eqNullSafe(near["after"])).alias("again"),
                            ),
                        ),
                        lambda x: x["again"] & x["i"].isNotNull(),
                    ),
                    lambda x: x["i"],
                )
            ),
        )
        .select(
            "doc_id", "n_words",
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(
                F.aggregate(
                    F.zip_with("starts", F.slice("starts", 2, F.size("starts")), lambda a, b: F.least(F.lit(3), b - a)),
                    F.lit(0),
                    lambda total, new: total + new,
                ),
                F.lit(0),
            ).cast("long").alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.regexp_count("text", F.lit(r"[^\p{L}\x20\x09-\x0D]")).cast("long").alias("n_marks"),
            (F.regexp_count("text", F.lit(r"[.?!](?=\s)")) + 1).cast("long").alias("n_stops"),
        )
    )


def rule_vote(measure: str, good: float | None, bad: float | None) -> Column:
    """A rule's vote; it abstains where the measure has no value, as on texts without words."""
    over, under = measure.split(" / ")
    value = F.try_divide(F.col(over), F.col(under))
    return F.when(value <= F.lit(good), GOOD).when(value >= F.lit(bad), BAD).otherwise(ABSTAIN)


def good_probability(names: list[str], accuracy: dict[str, float]) -> Column:
    """Posterior probability that a text is good, given every rule's vote and accuracy."""
    odds = F.lit(log(GOOD_SHARE / (1 - GOOD_SHARE)))
    for name in names:
        odds += F.col(name) * log(accuracy[name] / (1 - accuracy[name]))
    return 1 / (1 + F.exp(-odds))


def fit_label_model(votes: DataFrame, names: list[str]) -> dict[str, float]:
    """Each rule's accuracy when it votes, by expectation maximisation.

    Works on counts per vote pattern, at most three to the power of the number
    of rules.  The prior belief in a rule weighs as much as all its votes:
    kinds of bad text that only one rule sees would otherwise be outvoted by
    the prior share and turn that rule round.  A rule that never votes keeps
    the belief.
    """
    patterns = stored(votes.groupBy(*names).agg(F.count("*").alias("texts")).coalesce(1), "vote-patterns")
    accuracy = dict.fromkeys(names, BELIEF)
    for _ in range(MAX_ROUNDS):
        judged = patterns.withColumn("good", good_probability(names, accuracy))
        right = {n: F.when(F.col(n) == GOOD, F.col("good")).when(F.col(n) == BAD, 1 - F.col("good")) for n in names}
        sums = {f"{n} voted": F.abs(n) for n in names} | {f"{n} right": right[n] for n in names}
        row = judged.agg(*[F.coalesce(F.sum(F.col("texts") * v), F.lit(0)).alias(k) for k, v in sums.items()]).first()
        before = accuracy
        accuracy = {n: (row[f"{n} right"] / row[f"{n} voted"] + BELIEF) / 2 if row[f"{n} voted"] else BELIEF for n in names}
        if max(abs(accuracy[n] - before[n]) for n in names) < TOLERANCE:
            break
    return accuracy


def judge_quality(docs: DataFrame, rules: dict[str, tuple[str, float | None, float | None]] | None = None) -> DataFrame:
    """The measures of each text with ``quality``, the probability that it is good given all rules' votes."""
    rules = RULES if rules is None else rules
    measured = stored(text_measures(docs), "text-measures")
    names = [f"vote_{name}" for name in rules]
    votes = measured.withColumns({f"vote_{name}": rule_vote(*rule) for name, rule in rules.items()})
    accuracy = fit_label_model(votes, names)
    return votes.withColumn("quality", good_probability(names, accuracy))


def document_quality_rules(spark: SparkSession, data_dir: str, min_words: int = 50, min_quality: float = 0.5) -> DataFrame:
    """Which documents are fit for training by simple rules on their text?

    Returns one row per document: doc_id, the measures n_words, word_chars,
    n_symbols, n_dup_lines and n_repeat_words, base_failed (under ``min_words``
    words, or over half of them in repeated three-word windows), kept, and
    quality.  A base failure is never kept; else the voted quality decides.
    Null and empty texts fail; repeated rows are judged each.
    """
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= min_quality)).alias("kept"),
        "quality",
    )
