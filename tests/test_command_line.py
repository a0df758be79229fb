"""The command line lists the jobs and runs one end to end in its own Spark process."""

import os
import subprocess
import sys
import tempfile

import duckdb

from ledgerlens.jobs.catalog import all_jobs

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_catalog_names_every_job():
    jobs = all_jobs()
    assert "inventory.top_demand" in jobs and "streams.global_daily_stream" in jobs
    assert all(callable(fn) for fn in jobs.values())


def test_run_writes_the_result(data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-cli-"), "low_stock")
    env = dict(os.environ, PYTHONPATH=ROOT)
    listed = subprocess.run([sys.executable, "-m", "ledgerlens", "list"], capture_output=True, text=True, env=env,
                            timeout=120, check=True)
    lines = {line.split()[0]: line for line in listed.stdout.splitlines() if line.strip()}
    assert "inventory.low_stock" in lines and "stock" in lines["inventory.low_stock"].split(None, 1)[1]
    subprocess.run(
        [sys.executable, "-m", "ledgerlens", "run", "inventory.low_stock", "--data",
         os.path.join(data_root, "odd"), "--out", out],
        capture_output=True, text=True, env=env, timeout=600, check=True,
    )
    written = duckdb.sql(f"SELECT COUNT(*) FROM read_parquet('{out}/*.parquet')").fetchall()[0][0]
    expected = duckdb.sql(
        f"SELECT COUNT(*) FROM read_parquet('{os.path.join(data_root, 'odd', 'products.parquet')}') "
        "WHERE quantity_in_stock > 0 AND quantity_in_stock < 1000"
    ).fetchall()[0][0]
    assert written == expected
