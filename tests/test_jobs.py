"""Jobs read the tables as they are, whatever ran before in the session."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq

from blazeline import jobs


def test_a_rewritten_file_is_seen_by_the_next_job(spark, sf0001, scratch):
    for name in os.listdir(sf0001):
        if name.startswith(("imsr_", "sit_", "fips_", "feed_records")):
            shutil.copyfile(os.path.join(sf0001, name), os.path.join(scratch, name))
    # The reports as a partitioned table, one file for each year.
    path = os.path.join(scratch, "sit_reports.parquet")
    reports = pq.read_table(path)
    os.remove(path)
    for year in pc.unique(reports["data_year"]).to_pylist():
        os.makedirs(f"{path}/data_year={year}")
        part = reports.filter(pc.equal(reports["data_year"], year)).drop_columns("data_year")
        pq.write_table(part, f"{path}/data_year={year}/part.parquet")
    before = jobs.all_incidents(spark, scratch).count()
    year = max(pc.unique(reports["data_year"]).to_pylist())
    pq.write_table(part.slice(0, 0), f"{path}/data_year={year}/part.parquet")
    spark.catalog.refreshByPath(path)
    assert jobs.all_incidents(spark, scratch).count() < before
