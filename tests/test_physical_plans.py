"""Tests for physical plan properties that determine whether jobs scale to large tables."""

import re

import pytest

from accessmart.jobs import JOBS
from accessmart.plans import (
    mobile_market,
)
from tests.support import get_physical_plan


def test_filters_and_projections_are_pushed_down(spark, odd_tables):
    plan = get_physical_plan(mobile_market.market_concentration(spark, odd_tables))
    assert "GreaterThan(acessos_total,0)" in plan
    assert (
        "ReadSchema: struct<data_referencia:date,cod_ibge:bigint,acessos_total:int>"
        in plan
    )


@pytest.mark.usefixtures("no_broadcast")
def test_salting_preserves_column_pruning(spark, odd_tables):
    plan = get_physical_plan(JOBS["top_small_providers"](spark, odd_tables))
    assert "_salt" in plan
    assert "tecnologia" not in plan and "grupo_economico" not in plan


@pytest.mark.parametrize(
    "name", ["market_leader_changes", "series_gaps", "access_anomalies"]
)
def test_window_jobs_shuffle_and_sort_once(spark, odd_tables, name):
    plan = get_physical_plan(JOBS[name](spark, odd_tables))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", ["broadband_technology_mix", "broadband_market_share"])
def test_month_filter_is_pushed_down_to_facts_and_dimensions_are_not_replicated(
    spark, settings, odd_tables, name
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        JOBS[name](spark, odd_tables).filter("data_referencia = '2020-02-01'")
    )
    assert "EqualTo(data_referencia,2020-02-01)" in plan and "Generate" not in plan
