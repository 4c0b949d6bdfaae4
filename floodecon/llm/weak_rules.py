"""Quality rules that vote, weighed by accuracies learned without labels.

Every rule looks at a few counts of a text and votes ``GOOD`` or ``BAD`` or abstains.
Expectation-maximisation over all documents estimates how often each rule gives each vote
on good and on bad texts; a document's posterior probability of being good follows from
its votes. The rules have few distinct vote patterns (three to the power of their number
at most), so each round works on a small table of pattern counts.

All of this is DataFrame expressions: texts never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodecon.config import checkpoint

GOOD, BAD, ABSTAIN = 1, -1, 0
KEEP_POSTERIOR = 0.5
ROUNDS = 12  # of expectation-maximisation; estimates settle to three digits well before

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8

SPACE = r"\x20\x09-\x0D"


def counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns the rules read; a null or empty text has zero counts.

    n_words, word_chars (code points in words), n_symbols (any of ``#*$%&|<>``),
    n_lines (lines with a word), n_dup_lines (of these, equal to an earlier one),
    n_repeat_words (words inside an eight-word window that occurs more than once),
    n_capitals (ASCII capitals), n_distinct (different words), n_stops (words that end a sentence).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    windows = F.transform(
        F.sequence(F.lit(1), F.size("_hashes") - (WINDOW_WORDS - 1)),
        lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW_WORDS)),
    )
    longer = F.size("_hashes") > WINDOW_WORDS
    none = F.array().cast("array<bigint>")
    placed = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))

    def at_repeat(x: Column, k: Column) -> Column:
        near = [F.coalesce(F.get("_sorted", k + step)["h"] == x["h"], F.lit(False)) for step in (-1, 1)]
        return near[0] | near[1]

    starts = F.sort_array(F.transform(F.filter("_sorted", at_repeat), lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + WINDOW_WORDS).alias("end"), (a["n"] + i + WINDOW_WORDS - F.greatest(a["end"], i)).alias("n")),
        lambda a: a["n"],
    )
    return (
        documents.withColumns(
            {
                "_words": F.regexp_extract_all(whole, F.lit(f"[^{SPACE}]+"), F.lit(0)),
                "_lines": F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{SPACE}]")),
                "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_capitals": F.regexp_count(whole, F.lit("[A-Z]")).cast("long"),
                "n_stops": F.regexp_count(whole, F.lit(rf"[.!?](?:[{SPACE}]|$)")).cast("long"),
            }
        )
        .withColumns(
            {
                "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            }
        )
        .drop("_words", "_lines")
        .withColumns(
            {
                "n_words": F.size("_hashes").cast("long"),
                "n_distinct": F.size(F.array_distinct("_hashes")).cast("long"),
                "_windows": F.when(longer, windows).otherwise(none),
            }
        )
        .drop("_hashes")
        .withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(placed)))
        .drop("_windows")
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("_sorted")
    )


def base_failed() -> Column:
    """The hard rule: too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def votes() -> dict[str, Column]:
    """Each rule's vote on the counts of :func:`counts`."""
    words, letters = F.col("n_words"), F.col("word_chars")

    def vote(bad: Column, good: Column | None = None) -> Column:
        cast = F.when(bad, BAD)
        return (cast if good is None else cast.when(good, GOOD)).otherwise(ABSTAIN)

    return {
        "symbols": vote(10 * F.col("n_symbols") > words),
        "capitals": vote(5 * F.col("n_capitals") > letters, 15 * F.col("n_capitals") < letters),
        "sentences": vote(3 * F.col("n_stops") > words, (40 * F.col("n_stops") > words) & (4 * F.col("n_stops") < words)),
        "repetition": vote(10 * F.col("n_repeat_words") > words),
        "lines": vote(5 * F.col("n_dup_lines") > F.col("n_lines")),
        "variety": vote((8 * F.col("n_distinct") < words) & (words < 2000), 3 * F.col("n_distinct") > words),
        "word_length": vote((letters < 3 * words) | (letters > 15 * words)),
    }


def learn(voted: DataFrame, rules: list[str]) -> dict[str, dict[int, float]]:
    """Log-likelihood ratio, good to bad, of each vote of each rule, by expectation-maximisation.

    The key ``prior`` holds the log-odds of a good document under vote 0. The first guess
    takes a bad vote for a bad text; one imagined text of each kind smooths every rate.
    """
    patterns = checkpoint(voted.groupBy(*rules).agg(F.count("*").alias("texts")).coalesce(1))
    any_bad = F.least(*rules, F.lit(ABSTAIN)) == BAD
    good = F.when(any_bad, 0.1).otherwise(0.95)
    ratios: dict[str, dict[int, float]] = {}
    for _ in range(ROUNDS):
        weighed = patterns.withColumn("good", good * F.col("texts")).withColumn("bad", F.col("texts") - F.col("good"))
        sums = weighed.agg(
            *[F.coalesce(F.sum(side), F.lit(0.0)).alias(side) for side in ("good", "bad")],
            *[
                F.coalesce(F.sum(F.when(F.col(rule) == v, F.col(side))), F.lit(0.0)).alias(f"{rule} {v} {side}")
                for rule in rules
                for v in (BAD, ABSTAIN, GOOD)
                for side in ("good", "bad")
            ],
        ).first()
        ratios = {
            rule: {
                v: math.log((sums[f"{rule} {v} good"] + 1) / (sums["good"] + 3)) - math.log((sums[f"{rule} {v} bad"] + 1) / (sums["bad"] + 3))
                for v in (BAD, ABSTAIN, GOOD)
            }
            for rule in rules
        }
        ratios["prior"] = {0: math.log(sums["good"] + 1) - math.log(sums["bad"] + 1)}
        good = posterior(ratios)
    return ratios


def posterior(ratios: dict[str, dict[int, float]]) -> Column:
    """Probability that a document is good, from its vote columns."""
    odds = F.lit(ratios["prior"][0])
    for rule, ratio in ratios.items():
        if rule != "prior":
            odds += F.when(F.col(rule) == BAD, ratio[BAD]).when(F.col(rule) == GOOD, ratio[GOOD]).otherwise(ratio[ABSTAIN])
    return 1 / (1 + F.exp(-odds))


def judge(counted: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior) and ``kept`` to rows with the rules' counts.

    Reads ``counted`` twice, so store it first if it is costly. An empty table stays empty.
    """
    rules = votes()
    voted = counted.withColumns(rules)
    ratios = learn(voted.where(~base_failed()), list(rules))
    judged = voted.withColumns({"base_failed": base_failed(), "quality": posterior(ratios)}).drop(*rules)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_POSTERIOR))
