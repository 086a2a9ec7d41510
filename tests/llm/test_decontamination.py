"""Benchmark passages in made-up documents, against a word-by-word search."""

import random
import re

from districtlens.llm.decontamination import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, window=13):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        wanted = words(item)
        for i in range(max(1, len(wanted) - window + 1) if wanted else 0):
            run = wanted[i : i + window]
            for at in range(len(own) - len(run) + 1):
                if own[at : at + len(run)] == run:
                    hit |= set(range(at, at + len(run)))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def sample():
    rng = random.Random(5)
    vocabulary = ["Été", "the", "of", "x1", "Ärger", "ñ", "one", "two", "three", "four"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(rng.choice([15, 20, 30]))) for i in range(12)] + [(20, "three of  Été"), (21, None), (22, " ?! ")]
    texts = [None, "", "...", "the", "THREE, of\nÉté!", "three of été"]
    for i in range(60):
        item = rng.choice(items[:12])[1].split()
        cut = rng.randrange(3)
        texts.append(f"{say(rng.choice([0, 40, 400]))}, {'-'.join(item[cut : cut + 14]).upper()}. {say(9)}")
    return list(enumerate(texts)), items


def test_same_as_word_by_word_search(spark):
    texts, items = sample()
    documents = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'mine' AS n_hit", "1 AS extra")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for max_bytes in (1 << 20, 400):
        found = {r.doc_id: r for r in decontaminate(documents, benchmark, max_bytes=max_bytes).collect()}
        assert len(found) == len(texts)
        for doc_id, text in texts:
            row = found[doc_id]
            assert (row.n_words, row.n_hit, row["items"], row.contaminated) == by_hand(text, items)
            if max_bytes > 400:
                covered = [w for p in row.passages for w in words(text[p.start : p.end])]
                assert len(covered) == row.n_hit


def test_empty_tables(spark):
    texts, items = sample()
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert decontaminate(documents.limit(0), benchmark).count() == 0
    assert decontaminate(documents, benchmark.limit(0)).where("contaminated OR n_hit > 0").count() == 0
