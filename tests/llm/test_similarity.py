"""Classes of similar sets against brute force on made-up sets."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from districtlens.llm import components, similarity


def jaccard(one, two):
    return len(one & two) / len(one | two)


def crowd(size, seed=5):
    """Sets that share more than half of their elements; a few have a close relative."""
    rng = random.Random(seed)
    shared = list(range(70))
    sets = [set(shared) | {rng.randrange(100, 1 << 40) for _ in range(40)} for _ in range(size)]
    for i in range(0, size - 1, 10):
        sets[i + 1] = set(sorted(sets[i])[:-5]) | {rng.randrange(100, 1 << 40) for _ in range(5)}
    return sets


@pytest.mark.parametrize("most", [7, 1024])
def test_pairs_within_a_band_are_those_of_brute_force(spark, most):
    sets = crowd(60)
    rows = [(1, 60, i, i // 3, sorted(own)) for i, own in enumerate(sets)]
    members = spark.createDataFrame(rows, "band long, n long, item long, class_id long, own array<long>")
    found = similarity.pairs_within(members, 0.8, similarity._arrays, most).collect()
    expected = {(i, j) for j in range(60) for i in range(j) if i // 3 != j // 3 and jaccard(sets[i], sets[j]) >= 0.8}
    assert expected
    assert {tuple(sorted(row)) for row in found} == expected


def test_shared_bands_across_batches():
    rows = [(1, 5), (1, 5), (2, 3), (2, 3), (2, 4), (3, 1), (3, 2), (3, 6), (4, 9)]
    for size in (1, 2, 4, 9):
        parts = [rows[at : at + size] for at in range(0, len(rows), size)]
        batches = [pa.record_batch({"band": [x for x, _ in part], "item": [x for _, x in part]}) for part in parts]
        found = pa.Table.from_batches(similarity._beside_others(iter(batches)))
        assert set(zip(*(found[name].to_pylist() for name in ("band", "item")), strict=True)) == {
            (2, 3), (2, 4), (3, 1), (3, 2), (3, 6)
        }


def test_crowded_bands_write_no_row_per_element(spark, monkeypatch):
    sets, written, stored = crowd(120), [], similarity.stored

    def counted(table, purpose):
        table = stored(table, purpose)
        written.append(table.count())
        return table

    monkeypatch.setattr(similarity, "stored", counted)
    rows = spark.createDataFrame([(i, sorted(own)) for i, own in enumerate(sets)], "item long, own array<long>")
    bands = rows.select("item", F.lit(1).cast("long").alias("band")).unionAll(rows.select("item", F.col("item") + 1000))
    classes = similarity.similar_classes(bands, lambda items: rows.join(items, "item", "left_semi"), 0.8)
    found = {row.item: row.class_id for row in classes.collect()}
    assert all(found[i] == found[i + 1] == i for i in range(0, 119, 10))
    assert len(found) == 24
    assert max(written) <= 120


def test_bands_of_common_size_take_one_round_of_leaders(spark, monkeypatch):
    sets, written, stored = crowd(60), [], similarity.stored
    monkeypatch.setattr(similarity, "stored", lambda table, purpose: written.append(purpose) or stored(table, purpose))
    rows = spark.createDataFrame([(i, sorted(own)) for i, own in enumerate(sets)], "item long, own array<long>")
    bands = rows.select("item", F.lit(1).cast("long").alias("band"))
    classes = similarity.similar_classes(bands, lambda items: rows.join(items, "item", "left_semi"), 0.8)
    found = {row.item: row.class_id for row in classes.collect()}
    assert found == {i + k: i for i in range(0, 59, 10) for k in (0, 1)}
    assert written.count("links") == 2


def test_crowded_bands_are_settled_whatever_leaders_find(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CROWD", 8)
    sets = crowd(60) + [set(range(200, 300)) | {1000 + i} for i in range(40)]
    rows = spark.createDataFrame([(i, sorted(own)) for i, own in enumerate(sets)], "item long, own array<long>")
    bands = rows.select("item", F.lit(1).cast("long").alias("band"))
    classes = similarity.similar_classes(bands, lambda items: rows.join(items, "item", "left_semi"), 0.8)
    found = {row.item: row.class_id for row in classes.collect()}
    assert found == {i + k: i for i in range(0, 59, 10) for k in (0, 1)} | {i: 60 for i in range(60, 100)}


def test_few_links_are_shuffled_by_few_tasks(spark, monkeypatch):
    parts, cut = [], components.cut_lineage
    monkeypatch.setattr(components, "cut_lineage", lambda table: parts.append(table.rdd.getNumPartitions()) or cut(table))
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        chain = spark.range(30).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
        assert {tuple(row) for row in components.connected_components(chain).collect()} == {(i, 0) for i in range(31)}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert max(parts[1:]) <= components.FEWEST_PARTS
