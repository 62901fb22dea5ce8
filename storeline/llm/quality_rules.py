"""Rule-based text quality: a table of thresholds over length, symbol, stop-word
and line ratios, compiled into Spark columns without user functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.tables import id_and_text

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5

# Frequent function words of English, French, Spanish and German, as written inside sentences.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with", "be", "by", "are", "this", "or",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "dans", "en", "est", "pour", "sur", "au",
    "el", "los", "las", "del", "y", "con", "por", "se", "al", "es", "una", "para",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "sich", "auf", "ein", "eine", "als", "auch", "nicht",
)


@dataclass(frozen=True)
class Rule:
    """A text fails where ``measure`` lies outside [``low``, ``high``]."""

    name: str
    measure: Column
    low: float = float("-inf")
    high: float = float("inf")


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def default_rules() -> tuple[Rule, ...]:
    """The standard thresholds, over the columns of ``text_statistics``."""
    return (
        Rule("word_length", _ratio("word_chars", "n_words"), 2.0, 20.0),
        Rule("symbols", _ratio("n_symbols", "n_words"), high=0.2),
        Rule("capitals", _ratio("n_capitals", "word_chars"), high=0.3),
        Rule("stop_words", (F.col("n_stop_words") + 1) / (F.col("n_words") + 1), low=0.03),
        Rule("duplicate_lines", _ratio("n_dup_lines", "n_lines"), high=0.5),
    )


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: words, their characters, symbols, capitals, stop words, lines
    with a word, lines equal to an earlier one, and words that lie in a window of
    five words found more than once in the text.

    Windows are compared by 64-bit hashes of word hashes. Sorting a text's (hash,
    position) pairs brings equal windows together, so very long texts stay cheap.
    """
    i64 = lambda c: c.cast("long")
    text, words, codes, windows = F.col("text"), F.col("words"), F.col("codes"), F.col("windows")
    df = id_and_text(docs, id_col, text_col).select(
        "doc_id",
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        i64(F.length(F.regexp_replace(text, SPACES, ""))).alias("word_chars"),
        i64(F.length(F.regexp_replace(text, SYMBOLS, ""))).alias("n_symbols"),
        i64(F.length(F.regexp_replace(text, "[^A-Z]+", ""))).alias("n_capitals"))
    sums = ["doc_id", "n_words", "word_chars", "n_symbols", "n_capitals", "n_stop_words", "n_lines", "n_dup_lines"]
    df = df.select(
        "doc_id", i64(F.size(words)).alias("n_words"), "word_chars", "n_symbols", "n_capitals",
        i64(F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS)))).alias("n_stop_words"),
        i64(F.size("lines")).alias("n_lines"),
        i64(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("codes"))
    df = df.select(*sums, F.when(
        F.size(codes) >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size(codes) - WINDOW),
                    lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(WINDOW)])),
    ).otherwise(F.array().cast("array<bigint>")).alias("windows"))
    # Most texts repeat no window and need no sort.
    df = df.select(*sums, F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ).alias("sorted"))
    at = lambda k: F.get(F.col("sorted"), k)["h"]
    df = df.select(*sums, F.sort_array(F.transform(
        F.filter("sorted", lambda x, k: (x["h"] == at(k - 1)) | (x["h"] == at(k + 1))),
        lambda x: x["i"])).alias("starts"))
    covered = F.transform("starts", lambda s, k: F.coalesce(
        F.least(F.lit(WINDOW), F.get(F.col("starts"), k + 1) - s), F.lit(WINDOW)))
    return df.select(*sums, i64(F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)))
                     .alias("n_repeat_words"))


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] | None = None, min_words: int = 10,
                        max_repeat_percent: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text_statistics`` with ``base_failed`` (fewer than ``min_words`` words, or
    more than ``max_repeat_percent`` percent of them in repeated windows),
    ``failed_rules`` (names of the rules broken) and ``kept``.

    A NULL, empty or blank text has no words and fails; repeated rows each keep a
    result; an empty table gives no rows.
    """
    stats = text_statistics(docs, id_col, text_col)
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    broken = [F.when((r.measure < r.low) | (r.measure > r.high), F.lit(r.name))
              for r in (default_rules() if rules is None else rules)]
    return stats.withColumns({"base_failed": base, "failed_rules": F.array_compact(F.array(*broken, F.lit(None)))}) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
