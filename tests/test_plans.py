"""Plan shape: pruned and pushed-down scans, no Python in analyses, no Cartesian products."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from carestar.plans import build
from carestar.plans.staging import staging_duplicate_rows, typed_staging
from carestar.sources.tables import read_records

from .plans_util import plan_text


def test_dimensions_number_only_their_own_members(spark, data_root):
    dims = build.build_dimensions(typed_staging(read_records(spark, f"{data_root}/sf0.001")))
    assert "ReadSchema: struct<provider_name:string>" in plan_text(dims["dim_insurance"])


@pytest.mark.parametrize("report", [staging_duplicate_rows])
def test_lines_are_compared_without_moving_their_texts(spark, data_root, report):
    plan = plan_text(report(read_records(spark, f"{data_root}/sf0.001")))
    moved = " ".join(re.findall(r"\) Exchange\s+Input \[\d+\]: \[(.*)\]", plan))
    assert "digest#" in moved and "doctor#" not in moved
