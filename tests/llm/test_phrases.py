"""Collocations against plain counting on made-up texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from districtlens.llm import phrases


def by_hand(texts, longest, least, best, share):
    counts, rows = Counter(), []
    for text, lang in texts:
        text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und", ()] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    for (lang, words), a in found.items():
        size = len(words)
        if any(
            other == lang and len(more) > size and 100 * b >= share * a
            and words in {more[i : i + size] for i in range(len(more) - size + 1)}
            for (other, more), b in found.items()
        ):
            continue
        n, cuts = counts[lang, ()], []
        for k in range(1, size):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000 * a * n // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        rows.append((lang, -score, -a, " ".join(words).encode(), left, right, n))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= best:
            ranked.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return ranked


def made_up(rng):
    vocabulary = [f"w{i}" for i in range(25)] + ["Öl", "a-b", " ", "\x00", "\x1c"]
    fixed = [rng.choices(vocabulary, k=k) for k in (2, 3, 5, 7) for _ in range(3)]
    texts = []
    for _ in range(400):
        words = []
        for _ in range(rng.randrange(30)):
            words += rng.choice(fixed) if rng.random() < 0.4 else [rng.choice(vocabulary)]
            words[-1] += rng.choice(["", "", "", ",", ". ", "\n", "?!"])
        texts.append((rng.choice([" ", "  ", "\t"]).join(words).title(), rng.choice(["en", "en", "fr", None])))
    return texts + [(None, "en"), ("", "de"), (" .\n", "de"), ("a b " * 300, "xx")]


def test_same_as_plain_counting(spark):
    texts = made_up(random.Random(1))
    documents = spark.createDataFrame(texts, "text string, lang string").withColumns({"n": F.lit("x"), "phrase": F.lit(1)})
    for longest, least, best, share in ((5, 10, 2000, 100), (4, 3, 20, 60)):
        found = phrases.collocations(documents.repartition(3), longest, least, best, share).orderBy("lang", "rank").collect()
        assert [tuple(row) for row in found] == by_hand(texts, longest, least, best, share)
    assert phrases.collocations(documents.limit(0)).count() == 0


def test_slices_and_shards_change_nothing(monkeypatch):
    rng = random.Random(2)
    batch = phrases.pa.record_batch(
        {"text": [" ".join(rng.choices(["a", "b", "c", "d.", "e"], k=500)) for _ in range(5)], "lang": ["en"] * 5}
    )

    def counted():
        total = Counter()
        for lang, shard in phrases._shards(iter([batch])):
            for columns, _, counts in shard.phrases(lang, 4):
                for words, n in zip(zip(*columns), counts.tolist()):
                    total[words] += n
        return total

    whole = counted()
    monkeypatch.setattr(phrases, "SHARD_WORDS", 300)
    monkeypatch.setattr(phrases, "SLICE_BYTES", 50)
    assert counted() == whole and len(whole) > 100
