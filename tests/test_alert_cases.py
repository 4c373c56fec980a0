"""Fraud cases and transfers with a funds check against versions worked out row by row."""

import os
from ledgerlake.plans import jobs


def test_second_insert_of_details_adds_nothing(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "odd")
    assert jobs.insert_missing_details(spark, data_dir, workdir).count() > 0
    assert jobs.insert_missing_details(spark, data_dir, workdir).count() == 0
