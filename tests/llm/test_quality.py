"""Quality measures and verdicts against plain Python, and input columns with the names of temporary ones."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from districtlens.llm import decontamination, language_id, quality_rules, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_stop_words": sum(word.lower() in quality_rules.STOP_WORDS for word in words),
    }


def sample():
    rng = random.Random(4)
    texts = [None, "", " \n\t\r\n", "one", "a a a a a", "x y z x y z", "a b   c\x0bd", "<<#>> $5\n<<#>> $5\n", "The end.\r\nThe end.\n The end."]
    for size in (3, 49, 50, 51, 60, 200, 3000):
        for vocabulary in (("the", "river", "é", "#1", "of"), tuple(f"w{i}" for i in range(400)) + ("the", "and", "is") * 20):
            texts.append("".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(size)))
    return [*texts, texts[-1], texts[-1]]


def test_measures_and_verdicts_are_those_of_plain_python(spark):
    texts = sample()
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("mine"))
    found = quality_rules.judge_quality(documents).orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for row, text in zip(found, texts, strict=True):
        wanted = by_hand(text)
        assert {name: row[name] for name in wanted} == wanted
        n, failed = wanted["n_words"], []
        for rule in quality_rules.RULES:
            ratio = wanted[rule.numerator] / wanted[rule.denominator] if wanted[rule.denominator] else 0
            if rule.low is not None and ratio < rule.low or rule.high is not None and ratio > rule.high:
                failed.append(rule.name)
        assert row.failed_rules == failed
        assert row.base_failed == (n < 50 or 100 * wanted["n_repeat_words"] > 50 * n)
        assert row.kept == (not row.base_failed and not failed)
    assert {row.kept for row in found} == {True, False}
    assert quality_rules.judge_quality(documents.limit(0)).count() == 0


@pytest.mark.parametrize(
    "names, operator",
    [
        (("by_words", "BY_LINES"), quality_rules.judge_quality),
        (("found", "found_"), lambda rows: language_id.identify_language(rows, labelled=rows.select("doc_id", "text", F.lit(None).cast("string").alias("lang")))),
        (("fit", "Fit_"), lambda rows: url_filter.filter_urls(rows.withColumn("url", F.lit("http://a.org/")))),
        (("hits", "row"), lambda rows: decontamination.decontaminate(rows, rows.select(F.col("doc_id").alias("item_id"), "text"))),
        (("hits", "row"), lambda rows: decontamination.decontaminate(rows, rows.select(F.col("doc_id").alias("item_id"), "text"), max_bytes=4)),
    ],
)
def test_columns_named_like_temporary_ones_stay(spark, names, operator):
    rows = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], "doc_id long, text string")
    found = operator(rows.withColumns({name: F.lit(i) for i, name in enumerate(names)}))
    kept = sorted(found.select("doc_id", *names).collect(), key=lambda row: row.doc_id or 9)
    assert kept == [(1, 0, 1), (1, 0, 1), (None, 0, 1)]
