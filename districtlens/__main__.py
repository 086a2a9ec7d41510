"""Command line: run one step of the district pipeline over a folder of raw feeds.

    spark-submit --py-files districtlens.zip -m districtlens features  RAW_DIR OUT_DIR
    python -m districtlens exploration RAW_DIR OUT_DIR
    python -m districtlens modelling   RAW_DIR OUT_DIR
    python -m districtlens feed        LANDING_DIR OUT_DIR

`features` writes every stage and the feature table into a new run folder under
OUT_DIR; `exploration` and `modelling` also write their report tables there; `feed` processes the
permit files landed so far and keeps the clean table and counts current.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from districtlens.plans import modeling
from districtlens.plans.jobs import write_exploration_reports
from districtlens.plans.stages import DistrictPipeline
from districtlens.streaming import permit_feed


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="districtlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("step", choices=["features", "exploration", "modelling", "feed"])
    parser.add_argument("source", help="folder holding the raw feeds (or the landing folder for `feed`)")
    parser.add_argument("out", help="folder for this run's outputs")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"districtlens-{args.step}").getOrCreate()
    if args.step == "feed":
        paths = permit_feed.run_feed(spark, args.source, args.out)
        print(f"clean permits: {permit_feed.clean_table(spark, paths).count()} rows under {paths.clean}")
        return
    pipeline = DistrictPipeline(spark, args.source, stage_root=args.out)
    run_dir = pipeline.stage_dir
    features = pipeline.run()
    if args.step == "exploration":
        write_exploration_reports(pipeline, os.path.join(run_dir, "exploration")).show(100, truncate=False)
    elif args.step == "modelling":
        modeling.model_comparison(spark, features, os.path.join(run_dir, "modelling")).show(truncate=False)
    print(f"feature table: {features.count()} rows under {pipeline.stage_path('feature_table')}")


if __name__ == "__main__":
    main()
