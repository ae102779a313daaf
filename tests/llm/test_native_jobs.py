"""Check that native jobs use only built-in Spark functions in every step, including model fitting and iteration."""

import pytest

from pitchframe.llm import jobs
from tests.support import plans_that_run, collect_rows


@pytest.mark.parametrize(
    "job", [jobs.quality_verdicts, jobs.chat_perspectives, jobs.url_verdicts]
)
def test_plans_have_no_python_udfs_or_cartesian_products(
    spark, data_root, tmp_path, job
):
    data_dir = data_root / "sf0.001"
    if job is jobs.url_verdicts:
        # The sample data has no links between hosts, so use synthetic pages.
        data_dir = tmp_path
        pages = [
            (1, "http://a.com/", '<a href="http://b.org/">'),
            (2, "http://b.org/", ""),
        ]
        spark.createDataFrame(pages, ["page_id", "url", "html"]).write.parquet(
            str(data_dir / "pages.parquet")
        )
    with plans_that_run(spark) as plans:
        collect_rows(job(spark, str(data_dir)))
    assert len(plans) > 1
    assert not [
        plan
        for plan in plans
        for operator in ("Python", "Pandas", "InArrow", "Cartesian")
        if operator in plan
    ]
