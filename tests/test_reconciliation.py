"""Tests that reconciliation scans a source table at most once per distinct projection."""

import re

from keelson.plans.quality import layer_reconciliation
from keelson.sources.inputs import read_all_validated
from keelson.sources.schemas import LOGINS
from tests.support import get_physical_plan


def test_warehouse_table_and_its_dimension_share_one_scan(spark, odd_source, warehouse):
    source_tables = read_all_validated(spark, odd_source)
    source_tables[LOGINS] = source_tables[LOGINS].coalesce(7)

    report_df = layer_reconciliation(spark, source_tables, warehouse)

    assert (
        len(
            re.findall(
                r"\(\d+\) Coalesce\n.*\nArguments: 7\n", get_physical_plan(report_df)
            )
        )
        == 2
    )
    assert [row.matches for row in report_df.collect()] == [True] * 21
