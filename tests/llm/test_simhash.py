"""SimHash fingerprints and groups against brute force on made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from districtlens.llm import simhash


def by_hand(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints, distance=3):
    group = list(range(len(prints)))
    for i, one in enumerate(prints):
        for j in range(i):
            if group[i] != group[j] and (one ^ prints[j]).bit_count() <= distance:
                low, high = sorted((group[i], group[j]))
                group = [low if x == high else x for x in group]
    return group


def test_same_as_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(2000)]
    texts = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 40, 400, 3000]))
        texts.append(" ".join(words))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("  ".join(words).upper())
    texts += [None, "", " \n\t", "Été ÉTÉ été", "été été été", texts[0], texts[0], "a b " * 5, "word " * 70_000]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    documents = documents.withColumns({"fingerprint": F.lit("x"), "component_id": F.lit(None)})
    found = simhash.near_duplicates(documents).orderBy("doc_id").collect()
    prints = [by_hand(text) for text in texts]
    assert [row.fingerprint % 2**64 for row in found] == prints
    assert [row.component_id for row in found] == groups_by_hand(prints)
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_blocks_hold_every_close_pair():
    rng = random.Random(6)
    for free in (simhash.ALL_BITS, rng.getrandbits(64), 0b10110):
        masks = simhash.block_masks(free, 3)
        for _ in range(200):
            bits = [1 << bit for bit in range(64) if free >> bit & 1]
            difference = sum(rng.sample(bits, 3))
            assert any(mask & difference == 0 for mask in masks)


def test_crowded_blocks_are_split_without_losing_links(spark):
    """Hundreds of fingerprints that differ in a few of the same sixteen bits."""
    rng = random.Random(7)
    base = rng.getrandbits(64)
    bits = rng.sample(range(64), 16)
    prints = sorted({base ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(9))) for _ in range(500)})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(one,) for one in signed], "fingerprint long")
    place = {one: at for at, one in enumerate(signed)}
    group = list(range(len(prints)))
    for row in simhash.close_links(table, crowd=20).collect():
        low, high = sorted((group[place[row.low]], group[place[row.high]]))
        group = [low if x == high else x for x in group]
    assert group == groups_by_hand(prints)
