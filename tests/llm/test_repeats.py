"""Removal of repeated strings and chunks, against brute force on made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from districtlens.llm import chunk_dedup, spans, suffix_dedup


def sample(seed=3):
    rng = random.Random(seed)
    say = lambda n: "".join(rng.choices("abcdé ñ\n", k=n))
    shared = [say(n) for n in (60, 99, 100, 130, 400, 900)]
    texts = []
    for _ in range(50):
        parts = [say(rng.choice([0, 5, 80, 300]))]
        for _ in range(rng.randrange(3)):
            part = rng.choice(shared)
            cut = rng.choice([0, 0, rng.randrange(len(part))])
            parts += [part[cut:], say(rng.choice([0, 3, 200]))]
        texts.append("".join(parts))
    return [*texts, texts[1], texts[1], "ab" * 300, "a" * 500, "", None, "short"]


def by_hand(texts, length=100):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = True
            seen.add(data[i : i + length])
        runs = int(np.diff(np.concatenate([[0], gone.astype(int)])).clip(0).sum())
        out.append((bytes(np.frombuffer(data, np.uint8)[~gone]), len(data), int(gone.sum()), runs))
    return out


def test_repeats_are_those_of_brute_force(spark):
    texts = sample()
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"n_bytes": F.lit("x"), "start": F.lit(1)})
    found = suffix_dedup.remove_repeats(documents).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found] == by_hand(texts)
    assert suffix_dedup.remove_repeats(documents.limit(0)).count() == 0


def test_small_bitmaps_change_no_removal(spark):
    texts = sample(seed=5)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = suffix_dedup.remove_repeats(documents, most_bits=64).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found] == by_hand(texts)


def test_windows_at_the_edges_of_a_shared_passage_are_compared_in_few_pieces():
    rng = random.Random(2)
    say = lambda n: "".join(rng.choices("abcdefgh ", k=n)).encode()
    shared = say(60)
    slices = [say(60) + shared + say(60) for _ in range(20)]
    core = suffix_dedup._pieces(pa.array(slices), pa.array([80] * 20), 100)[4]
    # The passage is shorter than a core, so none of the 11 pieces of a slice is like one of another slice.
    assert len(core) == 20 * 81 and len(np.unique(core)) == 20 * 11


def test_chunks_cover_texts_and_survive_insertions():
    rng = random.Random(1)
    text = "".join(rng.choices("abcdeé ", k=20_000)).encode()
    ends = chunk_dedup.chunk_ends(text)
    assert ends[-1] == len(text) and 16 <= np.diff(ends[:-1]).min() and np.diff(ends).max() <= 1024
    for a, b in zip([0, *ends[:-1]], ends, strict=True):
        text[a:b].decode()
    cut = lambda data: {data[a:b] for e in [chunk_dedup.chunk_ends(data)] for a, b in zip([0, *e[:-1]], e, strict=True)}
    moved = "inserted ".encode() + text[:9000].decode(errors="ignore").encode() + b" and more " + text[9001:].decode(errors="ignore").encode()
    assert len(cut(text) & cut(moved)) > 0.95 * len(cut(text))
    assert len(chunk_dedup.chunk_ends(b"")) == 0 and chunk_dedup.chunk_ends(b"a" * 5000)[-1] == 5000


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = random.Random(6)
    say = lambda n: " ".join("".join(rng.choices("aeioukmnprst", k=rng.randrange(2, 9))) for _ in range(n))
    passage = say(60)
    texts = [say(200), f"{say(80)} {passage} {say(80)}", f"{say(50)} {passage} {say(10)}", passage, say(90), None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"end": F.lit("x"), "digest": F.lit(1)})
    found = {r.doc_id: r for r in chunk_dedup.deduplicate_chunks(documents).collect()}
    for i in (0, 1, 4, 6):
        assert found[i].text == texts[i] and found[i].n_removed == found[i].n_spans == 0
    assert found[5].text == ""
    for i in (2, 3):
        assert found[i].n_spans == 1 and found[i].n_removed >= 0.6 * len(passage)
        assert len(found[i].text) + found[i].n_removed == len(texts[i])
    assert chunk_dedup.deduplicate_chunks(documents.limit(0)).count() == 0


def chunks_by_hand(texts, least=100):
    """Text left and number of spans when runs of chunks seen before go."""
    seen, out = set(), []
    for text in texts:
        data, last, runs = (text or "").encode(), 0, []
        for end in chunk_dedup.chunk_ends(data).tolist():
            if data[last:end] in seen:
                runs = [*runs[:-1], (runs[-1][0], end)] if runs and runs[-1][1] == last else [*runs, (last, end)]
            seen.add(data[last:end])
            last = end
        runs = [run for run in runs if run[1] - run[0] >= least]
        edges = [0, *[edge for run in runs for edge in run], len(data)]
        out.append((b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode(), len(runs)))
    return out


@pytest.mark.parametrize("most_bits", [64, 1 << 28])
def test_chunks_seen_before_go_whatever_the_size_of_the_bitmap(spark, most_bits):
    texts = sample(seed=8)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns(
        {"values": F.lit("x"), "document": F.lit(1), "spans": F.lit(2), "a.b": F.lit(3)}
    )
    found = chunk_dedup.deduplicate_chunks(documents.repartition(3), most_bits=most_bits)
    assert [(r.text, r.n_spans) for r in found.orderBy("doc_id").collect()] == chunks_by_hand(texts)
    assert found.columns == [*documents.columns, "n_removed", "n_spans", "n_bytes"]
    assert found.where("values = 'x' AND document = 1 AND spans = 2 AND `a.b` = 3").count() == len(texts)


def test_touching_spans_are_one():
    starts, ends = spans.merge_spans(np.array([30, 0, 10, 50]), np.array([40, 10, 20, 51]), least=2)
    assert starts.tolist() == [0, 30] and ends.tolist() == [20, 40]


def test_runs_above_count_ranges_and_what_takes_away():
    start, end = suffix_dedup.runs_above(np.array([0, 5, 20, 8, 6]), np.array([5, 10, 30, 3, 7]))  # 8 to 3 takes away
    assert list(zip(start.tolist(), end.tolist(), strict=True)) == [(0, 3), (6, 7), (8, 10), (20, 30)]
    assert [len(part) for part in suffix_dedup.runs_above(np.zeros(0, int), np.zeros(0, int))] == [0, 0]


def test_documents_that_come_twice_are_no_repeats_of_themselves(spark):
    texts = sample(5)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = suffix_dedup.remove_repeats(documents.unionAll(documents)).orderBy("doc_id").collect()
    rows = [(bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found]
    assert rows == [row for row in by_hand(texts) for _ in range(2)]


def test_an_original_passage_is_known_by_few_numbers(spark, monkeypatch):
    rng, sizes, stored = random.Random(8), [], suffix_dedup.stored
    say = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = say(20_000)
    texts = [say(300) + passage + say(300), say(200) + passage + say(200)]

    def watched(table, purpose):
        table = stored(table, purpose)
        lists = [name for name, kind in table.dtypes if kind.startswith("array")]
        sizes.extend(row[0] for name in lists for row in table.select(F.size(name)).collect())
        return table

    monkeypatch.setattr(suffix_dedup, "stored", watched)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = suffix_dedup.remove_repeats(documents).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found] == by_hand(texts)
    assert sizes and max(sizes) < 20
