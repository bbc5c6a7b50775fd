"""Guards on the physical plans: what each job reads, decodes and shuffles."""
import re

from conftest import data_dir
from topicflow.plans import updates, users


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(plan: str) -> list[set]:
    return [set(c.strip().split("#")[0] for c in cols.split(","))
            for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]


def test_sums_read_three_columns_and_decode_once(spark):
    plan = plan_of(users.user_sums(spark, data_dir("sf0.001")))
    assert plan.count("MapInArrow") == 1
    assert scanned_columns(plan) == [{"value", "partition", "offset"}]
    # de-duplication, then the partial/final sum: two shuffles
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortAggregate" not in plan


def test_table_jobs_skip_record_deduplication(spark):
    plan = plan_of(users.user_table(spark, data_dir("sf0.001")))
    assert plan.count("MapInArrow") == 1
    assert "Exchange hashpartitioning(partition" not in plan


def test_current_counts_are_one_pass(spark):
    plan = plan_of(updates.favorite_count(spark, data_dir("sf0.001")))
    assert len(scanned_columns(plan)) == 1
    assert plan.count("Exchange hashpartitioning") == 2


def test_changelog_reads_its_staged_input(spark):
    changelog = users.user_sum_changelog(spark, data_dir("sf0.001"))
    assert "MapInArrow" not in plan_of(changelog)
    assert all("/staged/running-total-" in name for name in changelog.inputFiles())
