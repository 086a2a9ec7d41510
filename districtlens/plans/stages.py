"""The merge job: raw feeds to the district-year feature table, stage by stage.

`DistrictPipeline` builds each stage once. A stage that later steps read more
than once is written as Parquet under the run's stage folder and read back,
which both cuts the lineage (a lost executor recomputes from the written stage,
not from the raw feeds) and keeps the raw tables from being scanned again by
every downstream report. Each run writes into its own folder; a stage written
twice in one run replaces the earlier copy.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from districtlens.config import DEFAULT_CITY, CityConfig
from districtlens.plans import cleaning, features, panels, transit
from districtlens.session import new_run_dir
from districtlens.sources.readers import read_raw, write_stage
from districtlens.sources.schemas import FEATURE_TABLE


class DistrictPipeline:
    """Stages of the merge job over the raw feeds in `data_dir`."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        city: CityConfig = DEFAULT_CITY,
        stage_root: str | None = None,
    ) -> None:
        """`stage_root` is where this run's own folder is made (default: under `spark.checkpoint.dir`).

        Stages go to a fresh `run-<id>` folder below it, so nothing written by
        earlier runs is replaced.
        """
        self.spark = spark
        self.data_dir = data_dir
        self.city = city
        if stage_root:
            self.stage_dir = os.path.join(stage_root, f"run-{uuid.uuid4().hex[:12]}")
        else:
            self.stage_dir = new_run_dir(spark, "stages")

    # -- helpers

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def stage_path(self, name: str) -> str:
        return os.path.join(self.stage_dir, name)

    def written(self, name: str, df: DataFrame, schema: StructType | None = None) -> DataFrame:
        """Write `df` as stage `name` (replacing this run's earlier copy) and read it back.

        With `schema`, the stage is read back with that declared schema.
        """
        path = self.stage_path(name)
        write_stage(df, path)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(path)

    # -- clean tables

    @cached_property
    def clean_permits(self) -> DataFrame:
        return self.written("clean_permits", cleaning.clean_permits(self.raw("permit_filings"), self.city))

    @cached_property
    def clean_lots(self) -> DataFrame:
        return self.written("clean_lots", cleaning.clean_lots(self.raw("tax_lots"), self.city))

    @cached_property
    def clean_stations(self) -> DataFrame:
        return self.written("clean_stations", cleaning.clean_stations(self.raw("transit_stops")))

    @cached_property
    def clean_sales(self) -> DataFrame:
        return self.written("clean_sales", cleaning.clean_sales(self.raw("property_sales"), self.city))

    @cached_property
    def lots_with_proximity(self) -> DataFrame:
        return self.written(
            "lots_with_proximity", transit.transit_proximity(self.clean_lots, self.clean_stations, city=self.city)
        )

    # -- panels

    @cached_property
    def permit_panel(self) -> DataFrame:
        return self.written("permit_panel", panels.permit_panel(self.clean_permits))

    @cached_property
    def sales_panel(self) -> DataFrame:
        return self.written("sales_panel", panels.sales_panel(self.clean_sales))

    @cached_property
    def district_profile(self) -> DataFrame:
        return panels.district_profile(self.lots_with_proximity)

    @cached_property
    def borough_sales_year(self) -> DataFrame:
        return panels.borough_sales_year(self.sales_panel)

    @cached_property
    def latest_borough_sales(self) -> DataFrame:
        return panels.latest_borough_sales(self.borough_sales_year)

    def build_inputs(self) -> None:
        """Materialise the three independent branches (permits, lots with transit, sales) concurrently.

        The branches share no stage, so their Spark jobs can run side by side
        and keep the executors busy while another branch waits on a shuffle.
        """
        branches = [lambda: self.permit_panel, lambda: self.lots_with_proximity, lambda: self.sales_panel]
        with ThreadPoolExecutor(max_workers=len(branches)) as pool:
            for future in [pool.submit(b) for b in branches]:
                future.result()

    @cached_property
    def feature_table(self) -> DataFrame:
        self.build_inputs()
        table = features.feature_table(
            self.permit_panel,
            self.district_profile,
            self.borough_sales_year,
            self.latest_borough_sales,
            label_quantile=self.city.label_quantile,
            report_nulls=True,
        )
        return self.written("feature_table", table, schema=FEATURE_TABLE)

    # -- the whole job

    def run(self, write_extracts: bool = True) -> DataFrame:
        """Run the merge job end to end, writing every stage; return the feature table."""
        if write_extracts:
            self.written("permits_extract", cleaning.extract_permits(self.raw("permit_filings"), city=self.city))
            self.written("lots_extract", cleaning.extract_lots(self.raw("tax_lots")))
            self.written("stations_extract", cleaning.extract_stations(self.raw("transit_stops")))
            self.written("sales_extract", cleaning.extract_sales(self.raw("property_sales")))
        return self.feature_table
