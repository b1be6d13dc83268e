"""The command line drives the same jobs."""

from __future__ import annotations

import glob
import os

from lakeaudit.__main__ import main


def test_compare_and_environments_commands(spark, lake_tiny, work_dir, capsys):
    main(["compare", os.path.join(lake_tiny, "preprod_customers.parquet"),
          os.path.join(lake_tiny, "prod_customers.parquet"), "--sample", "1"])
    out = capsys.readouterr().out
    assert "records_mismatched" in out and "customer_key" in out and "Example keys" in out
    assert "loyalty_tier" in out and "different_definitions" in out
    main(["environments", os.path.join(lake_tiny, "lake_tables.parquet"),
          "--audit", f"{work_dir}/audit", "--report", f"{work_dir}/report"])
    text = open(glob.glob(f"{work_dir}/report/part-*")[0], encoding="utf-8").read()
    assert text.startswith("✅ Tables in both:\n")
    main(["job", "row_counts", lake_tiny, "--out", f"{work_dir}/counts"])
    assert spark.read.parquet(f"{work_dir}/counts").count() == 4
