"""Fuzzy line deduplication against brute force on made-up lines."""

import random

from pyspark.sql import functions as F

from districtlens.llm import line_dedup
from districtlens.llm.line_dedup import deduplicate_lines


def shingles(line):
    return {line[i : i + 5] for i in range(max(1, len(line) - 4))}


def by_hand(texts, threshold=0.8):
    lines = [(doc, at, line.lower().strip(" \t\r")) for doc, text in texts for at, line in enumerate((text or "").split("\n"))]
    lines = [line for line in lines if line[2]]
    group = list(range(len(lines)))
    sets = [shingles(line) for _, _, line in lines]
    for i in range(len(lines)):
        for j in range(i):
            if lines[i][2] == lines[j][2] or len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if x == high else x for x in group]
    gone = {(doc, at) for i, (doc, at, _) in enumerate(lines) if group[i] != i}
    return {
        doc: None if text is None else "\n".join(x for at, x in enumerate(text.split("\n")) if (doc, at) not in gone)
        for doc, text in texts
    }


def test_same_as_brute_force(spark):
    rng = random.Random(2)
    vocabulary = [f"{a}{b}{i}" for a in "kmt" for b in ("ar", "el", "on") for i in range(60)]
    lines = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 12, 40]))) for _ in range(60)]
    texts = []
    for doc in range(80):
        own = []
        for _ in range(rng.randrange(1, 6)):
            words = rng.choice(lines).split()
            if len(words) > 30 and rng.random() < 0.5:
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            own.append(rng.choice(["{}", "  {} ", "{}"]).format(" ".join(words)))
        texts.append((doc, "\n".join(own)))
    texts += [(90, None), (91, ""), (92, "\n\n"), (93, lines[0].upper()), (94, "a line of its own\n\nend.")]
    documents = spark.createDataFrame(texts, "doc_id long, text string").withColumns({"at": F.lit("x"), "gone": F.lit(1)})
    found = {row.doc_id: row for row in deduplicate_lines(documents).collect()}
    assert {doc: row.text for doc, row in found.items()} == by_hand(texts)
    assert found[93].n_removed == found[93].n_lines == 1 and found[90].n_lines == 0
    assert deduplicate_lines(documents.limit(0)).count() == 0


def test_short_lines_and_scripts_without_blanks(spark):
    """Made-up notices that differ by one character."""
    lines = ["All rights reserved 2019", "all rights reserved 2018", "Read more about us", "Read more about us!", "Read on"]
    lines += ["本网站的所有内容均受版权保护未经许可不得转载", "本网站的所有内容均受版权保护未经许可不得转载。", "今天天气很好", "-----", "-------"]
    texts = list(enumerate(lines))
    found = {r.doc_id: r.text for r in deduplicate_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == by_hand(texts)
    assert {doc for doc, text in found.items() if not text} == {1, 3, 6, 9}


def test_signatures_find_similar_lines():
    """At least 97 of 100 made-up pairs just above the threshold share a band."""
    rng = random.Random(4)
    found = pairs = 0
    while pairs < 300:
        line = "".join(rng.choices("abcdefghij é", k=rng.randrange(30, 300)))
        edited = list(line)
        for _ in range(len(line) // 50 + 1):
            edited[rng.randrange(len(line))] = "X"
        edited = "".join(edited)
        one, two = shingles(line), shingles(edited)
        if 0.8 <= len(one & two) / len(one | two) < 0.9:
            pairs += 1
            keys = line_dedup._bands.func(line_dedup.pa.array([line, "x", edited])).to_pylist()
            found += bool(set(keys[0]) & set(keys[2]))
    assert found >= 0.97 * pairs
