"""Quality rules: a table of thresholds compiled into one projection of built-in expressions.

``text_measures`` counts what the rules look at, and ``apply_rules`` turns a table of thresholds into
flags. Nothing is shuffled: every document is judged on its own text, inside the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from districtlens.llm.expressions import bind, spare_name, words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 3
FEW = 32

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with was on are be at by this have from or an as not you he his but they she her "
    "der die das und ist nicht ein eine mit zu den auf für von dem im sich des als auch es an bei oder aus "
    "le la les de des et est un une que qui dans pour pas sur au avec du en ce par plus il elle ne se "
    "el los las del y una por con para su al lo como más pero sus o si"
).split()


@dataclass(frozen=True)
class Rule:
    """A ratio ``numerator / denominator`` of two measures and the closed range it has to lie in."""

    name: str
    numerator: str
    denominator: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.0, high=12.0),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.1),
    Rule("stop_word_share", "n_stop_words", "n_words", low=0.06),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", high=0.3),
)


def _repeat_words(words: Column) -> Column:
    """Words inside a window of three words that occurs at least twice in the text.

    Windows are compared by 64-bit hash. Texts without a repeated hash, most of them, stop there. Few
    repeated hashes are looked up one by one; many are found by sorting the windows with their places, so
    that equal ones lie side by side. Both give the places of the repeated windows in order, and a covered
    word is counted once however many windows hold it.
    """
    last = F.size(words) - WINDOW
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))

    def repeated(keys: Column) -> Column:
        return bind(
            F.sort_array(keys), lambda s: F.array_distinct(F.filter(s, lambda key, i: (i > 0) & (F.get(s, i - 1) == key)))
        )

    def looked_up(keys: Column, wanted: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), last), lambda i: F.array_contains(wanted, keys[i]))

    def sorted_out(keys: Column) -> Column:
        def beside_equal(windows: Column) -> Column:
            def equal(window: Column, other: Column) -> Column:
                return F.coalesce(F.get(windows, other)["key"] == window["key"], F.lit(False))

            return F.filter(windows, lambda window, i: equal(window, i - 1) | equal(window, i + 1))

        placed = F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at")))
        return F.sort_array(F.transform(bind(F.sort_array(placed), beside_equal), lambda window: window["at"]))

    def covered(places: Column) -> Column:
        new = F.transform(
            places, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(at - F.get(places, i - 1), F.lit(WINDOW)))
        )
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    def places(keys: Column) -> Column:
        return bind(
            repeated(keys), lambda wanted: F.when(F.size(wanted) <= FEW, looked_up(keys, wanted)).otherwise(sorted_out(keys))
        )

    def count(keys: Column) -> Column:
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(bind(places(keys), covered))

    return F.when(last < 0, 0).otherwise(bind(hashes, count))


def text_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that quality rules are made of, as longs.

    ``n_words``, ``word_chars`` (code points inside words), ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (such lines equal to an earlier one), ``n_repeat_words`` and ``n_stop_words``. A null or
    empty text has 0 of each. Input columns with these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def of_words(words: Column) -> Column:
        stops = F.filter(words, lambda word: F.lower(word).isin(STOP_WORDS))
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            _repeat_words(words).alias("n_repeat_words"),
            F.size(stops).alias("n_stop_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_words, by_lines = spare_name(documents, "by_words"), spare_name(documents, "by_lines")
    counted = documents.withColumns(
        {
            by_words: bind(words_of(body), of_words),
            by_lines: bind(lines, of_lines),
            "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, f"[{SYMBOLS}]+", ""))).cast("long"),
        }
    )
    parts = {by_words: ("n_words", "word_chars", "n_repeat_words", "n_stop_words"), by_lines: ("n_lines", "n_dup_lines")}
    return counted.withColumns(
        {name: F.col(part)[name].cast("long") for part, names in parts.items() for name in names}
    ).drop(*parts)


def apply_rules(measured: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``failed_rules``, the names of the rules that a row of measures breaks, in the table's order.

    A ratio with a denominator of 0 (no words, no lines) counts as 0.
    """

    def broken(rule: Rule) -> Column:
        ratio = F.coalesce(F.try_divide(F.col(rule.numerator), F.col(rule.denominator)), F.lit(0.0))
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (ratio < rule.low)
        if rule.high is not None:
            outside = outside | (ratio > rule.high)
        return F.when(outside, F.lit(rule.name))

    return measured.withColumn("failed_rules", F.array_compact(F.array(*map(broken, rules))))


def judge_quality(documents: DataFrame, rules: Sequence[Rule] = RULES, min_words: int = 50) -> DataFrame:
    """Measure every document and decide whether it is kept.

    ``base_failed`` holds for texts under ``min_words`` words and for those with over half of their words in
    repeated windows; ``kept`` needs that test and every rule of the table to pass. Null texts fail.
    """
    judged = apply_rules(text_measures(documents), rules)
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )
