"""The permit feed stream and the batch merge: multi-batch runs, restarts, order and replay."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from districtlens.operators.panel import monthly_counts
from districtlens.plans.cleaning import clean_permits
from districtlens.plans.panels import permit_counts
from districtlens.sources.readers import read_permits
from districtlens.streaming import merge, permit_feed


def _land_by_year(spark, data_dir: str, landing: str, years) -> None:
    """Write the filings landed in each given year as its own file, oldest first (test landing files)."""
    raw = read_permits(spark, data_dir)
    for y in years:
        part = raw.where(F.year("landed_at") == y)
        tmp = os.path.join(landing, f"_staging_{y}")
        part.coalesce(1).write.mode("overwrite").parquet(tmp)
        for name in os.listdir(tmp):
            if name.endswith(".parquet"):
                os.rename(os.path.join(tmp, name), os.path.join(landing, f"landed_{y}.parquet"))


def _years(spark, data_dir):
    return sorted(r[0] for r in read_permits(spark, data_dir).select(F.year("landed_at")).distinct().collect())


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feed_in_many_batches_with_restart(spark, sf_small):
    years = _years(spark, sf_small)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="feed-")
    half = len(years) // 2
    _land_by_year(spark, sf_small, landing, years[:half])
    permit_feed.run_feed(spark, landing, out, file_glob="landed_*.parquet", files_per_trigger=1)
    # The job stops; more files land; the restarted job continues from its checkpoint.
    _land_by_year(spark, sf_small, landing, years[half:])
    paths = permit_feed.run_feed(spark, landing, out, file_glob="landed_*.parquet", files_per_trigger=1)
    want = clean_permits(read_permits(spark, sf_small))
    assert _same(permit_feed.clean_table(spark, paths), want)
    panel = permit_feed.panel_counts(spark, paths)
    assert panel.agg(F.sum("total_permits")).first()[0] == want.where(
        "borough is not null and community_board is not null"
    ).count()


def test_records_in_any_order_give_the_same_tables(spark, sf_small, tmp_path):
    """Later years land first, so most repeated filings replace one with a higher record id; one batch is replayed."""
    raw = read_permits(spark, sf_small)
    # Made-up copies under higher ids in another district, which are to be retracted once the originals land.
    moved = raw.where("record_id % 3 = 0").withColumns({"record_id": F.col("record_id") + 10**9, "community_board": F.lit("101")})
    paths = permit_feed.FeedPaths(str(tmp_path))
    batches = [moved, *(raw.where(F.year("landed_at") % 3 == k) for k in (2, 1, 0))]
    for batch_id, batch in enumerate(batches):
        permit_feed.process_batch(spark, batch, batch_id, paths)
    permit_feed.process_batch(spark, batches[3], 3, paths)
    want = clean_permits(raw.unionByName(moved))
    assert _same(permit_feed.clean_table(spark, paths), want)
    counts = permit_counts(want).drop("avg_approval_lag")
    assert _same(permit_feed.panel_counts(spark, paths), counts)
    months = monthly_counts(want, "filing_date", "permit_type", "permits")
    assert _same(permit_feed.monthly_counts(spark, paths), months.select("month_end", "permits"))


def test_merge_order_and_replay(spark, sf_small):
    raw = read_permits(spark, sf_small).withColumn("_y", F.year("landed_at"))
    years = sorted(r[0] for r in raw.select("_y").distinct().collect())
    forward = tempfile.mkdtemp(prefix="merge-")
    backward = tempfile.mkdtemp(prefix="merge-")
    for y in years:
        merge.merge_batch(spark, forward, raw.where(F.col("_y") == y).drop("_y"))
    for y in reversed(years):
        merge.merge_batch(spark, backward, raw.where(F.col("_y") == y).drop("_y"))
    a = merge.current_table(spark, forward)
    b = merge.current_table(spark, backward)
    assert _same(a, b)
    assert _same(a, clean_permits(read_permits(spark, sf_small)))
    again = merge.merge_batch(spark, forward, raw.where(F.col("_y") == years[0]).drop("_y"))
    assert _same(again, a)
