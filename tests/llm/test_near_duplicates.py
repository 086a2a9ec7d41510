"""Signatures, components and near-duplicate classes, against brute force on made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from districtlens.llm import dart_minhash, similarity
from districtlens.llm.components import connected_components
from districtlens.llm.hashing import TextHash, mix
from districtlens.llm.tables import BATCH_ROWS


def test_equal_parts_have_equal_hashes():
    text = "Öl und Öl und Essig".encode()
    hashes = TextHash(text)
    assert hashes.parts(np.array([0, 8]), np.array([3, 11]))[0] == hashes.parts(np.array([8]), np.array([11]))[0]
    assert len(np.unique(hashes.windows(4))) == len({text[i : i + 4] for i in range(len(text) - 3)})
    assert len(hashes.windows(100)) == 0


@pytest.mark.parametrize("shared", [0, 20, 100, 190])
def test_agreement_is_the_weighted_similarity(shared):
    names = mix(np.arange(1, 401, dtype=np.uint64))
    rng = np.random.default_rng(shared)
    weights = rng.choice([0.25, 0.5, 1.0, 2.5], 400)
    one, two = np.arange(200), np.arange(200 - shared, 400 - shared)
    both = weights[np.intersect1d(one, two)].sum()
    wanted = both / (weights[one].sum() + weights[two].sum() - both)
    found = [dart_minhash.signature(names[part], weights[part], 2048) for part in (one, two)]
    assert abs(np.mean(found[0] == found[1]) - wanted) < 0.05


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(30)]
    links += [(500, i) for i in range(501, 560)] + [(7, 7), (99, None)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {x: root(x) for x in parent}
    assert len(found) == len(parent)


def test_classes_are_those_of_brute_force(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([30, 200, 900]))
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            edited = list(words)
            for _ in range(rng.randrange(len(words) // 25 + 1)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts.append(" ".join(edited))
    texts += [texts[0].upper()] * 30 + ["too short", "too  short\n", "short", "", None, "  ", texts[1] + " " + texts[5]]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    classes = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and len(one & sets[j]) >= 0.8 * len(one | sets[j]):
                low, high = sorted((classes[i], classes[j]))
                classes = [low if x == high else x for x in classes]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("same", F.lit("x"))
    found = {r.doc_id: r.class_id for r in dart_minhash.near_duplicates(documents).collect()}
    assert [found[i] for i in range(len(texts))] == classes
    assert dart_minhash.near_duplicates(documents.limit(0)).count() == 0


def test_close_pairs_in_a_crowd_with_the_same_passage(spark):
    """Thousands of made-up letters hold one passage; only in a few does it make up nearly the whole text."""
    rng = random.Random(5)
    passage = " ".join(f"p{i}" for i in range(150))
    texts = [f"{passage} " + " ".join(f"w{rng.randrange(10**9)}" for _ in range(80)) for _ in range(3000)]
    close = {700: 700, 1500: 700, 2300: 700}
    for i in close:
        texts[i] = f"{passage} " + " ".join(f"w{rng.randrange(10**9)}" for _ in range(12))
    edited = texts[900].split()
    edited[200] = "other"
    texts[1900] = " ".join(edited)
    close |= {1900: 900}
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in dart_minhash.near_duplicates(documents).collect()}
    assert found == {i: close.get(i, i) for i in range(len(texts))}


def test_few_texts_are_handed_to_python_at_a_time(spark, monkeypatch):
    during = {}

    def watch(module):
        stored = module.stored

        def watched(table, purpose):
            during[purpose] = int(spark.conf.get(BATCH_ROWS))
            return stored(table, purpose)

        monkeypatch.setattr(module, "stored", watched)

    watch(dart_minhash)
    watch(similarity)
    before = spark.conf.get(BATCH_ROWS)
    text = " ".join(f"w{i}" for i in range(100))
    documents = spark.createDataFrame([(1, text), (2, text + " end"), (3, None)], "doc_id long, text string")
    found = dart_minhash.near_duplicates(documents).orderBy("doc_id").collect()
    assert [row.class_id for row in found] == [1, 1, 3]
    assert during["sketches"] <= 500 and during["candidate-sets"] <= 500
    assert spark.conf.get(BATCH_ROWS) == before
