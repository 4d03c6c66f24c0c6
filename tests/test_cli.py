"""The command line runs a job and prints its first rows."""

import contextlib
import io

from tillroll.__main__ import available_jobs, main


def test_every_job_is_offered():
    jobs = available_jobs()
    assert {"bought_next", "high_value_customers", "top_products_by_location", "export_high_value"} <= set(jobs)


def test_prints_first_rows(spark, sf_small):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["high_value_customers", sf_small, "--rows", "3"])
    text = out.getvalue()
    assert "customer_name" in text and "total_spent" in text
