"""Text statistics and a language-likelihood rule that decide which documents enter a corpus.

Everything runs as DataFrame expressions.  A document passes if its plain statistics pass and if its
hashed n-grams are, on average, not much rarer in trusted text than in the corpus: the mean
log-likelihood ratio between two multinomials over hash buckets reaches a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.components import broadcast_if_small
from turnout.session import materialize

#: Separators of words, as a regular expression class.
SPACE = r"\x20\x09-\x0D"
#: Letters and digits form one token, other signs in a row another, so "word!!" is "word" and "!!".
TOKEN = rf"[\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}{SPACE}]+"

BUCKETS = 1 << 16
#: Expected occurrences added to each bucket of both sides.
PRIOR = 5.0
#: Least mean log-likelihood ratio per n-gram.
THRESHOLD = -0.5


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it many times."""
    return F.transform(F.array(value), use)[0]


def _positions(n: Column) -> Column:
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word run which the text holds at least twice."""

    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda s: F.filter(
            s, lambda x, i: ((i > 0) & (F.get(s, i - 1)["h"] == x["h"])) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))))
        places = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, x: a + x))

    runs = F.transform(_positions(F.size(words) - 2), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))


def base_statistics(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text; null has none."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(f"[^{SPACE}]"))
    words = F.array_remove(F.split(text, f"[{SPACE}]+", -1), "")
    return let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeat_words(w).cast("long").alias("n_repeat_words")))


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), 0)


def _bucket(*tokens: Column) -> Column:
    return F.pmod(F.xxhash64(*tokens), F.lit(BUCKETS)).cast("int")


def gram_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio, trusted over corpus, of each hash bucket of one- and two-token grams.

    The corpus side counts every document, the trusted side every one named in ``trusted`` (doc_id).
    Without trusted text all weights are 0.
    """
    chosen = materialize(trusted.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().withColumn("good", F.lit(1)))
    grams = let(_tokens(F.col("text")), lambda t: F.flatten(F.transform(
        t, lambda x, i: F.array(_bucket(x), _bucket(x, F.get(t, i + 1))))))
    counts = (docs.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id", "left")
              .select("good", F.explode(grams).alias("bucket")).groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("corpus"), F.count("good").alias("target")).collect())
    corpus, target = sum(r.corpus for r in counts), sum(r.target for r in counts)
    weights = [0.0] * BUCKETS
    if target:
        from math import log
        for r in counts:
            weights[r.bucket] = log((r.target + PRIOR) / (r.corpus * target / corpus + PRIOR))
    return weights


def likelihood_ratio(text: Column, weights: list[float]) -> Column:
    """Mean weight of the text's grams; 0 for a text without tokens."""
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<float>")
    total = let(_tokens(text), lambda t: F.aggregate(
        F.transform(t, lambda x, i: F.get(table, _bucket(x)) + F.get(table, _bucket(x, F.get(t, i + 1)))),
        F.lit(0.0), lambda a, x: a + x) / (2 * F.greatest(F.size(t), F.lit(1))))
    return total


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Add a struct column ``quality`` to ``docs``: the base statistics, base_failed, likelihood_ratio and kept.

    A text fails at once with fewer than 50 words, or with over half of its words in repeated
    three-word runs; null and empty texts fail therefore.  An existing column ``quality`` is replaced.
    """
    weights = gram_weights(docs, trusted)
    found = let(base_statistics(F.col("text")), lambda s: F.struct(
        *[s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        ((s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])).alias("base_failed")))
    ratio = likelihood_ratio(F.col("text"), weights)
    return docs.withColumn("quality", let(found, lambda s: F.struct(
        s.alias("base"), F.when(~s["base_failed"], ratio).alias("likelihood_ratio")))).withColumn(
        "quality", F.struct("quality.base.*", "quality.likelihood_ratio", F.coalesce(
            F.col("quality.likelihood_ratio") >= THRESHOLD, F.lit(False)).alias("kept")))


def keep_good(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that :func:`judge` keeps, with their own columns."""
    judged = judge(docs.withColumn("__row", F.struct(*docs.columns)).select("__row", "doc_id", "text"), trusted)
    return judged.filter("quality.kept").select("__row.*")
