"""Physical plans keep their scale properties: no Python evaluation, hash-joined range lookup,
no shuffle of event rows in row-level jobs, filters and column pruning pushed into the scans."""

from __future__ import annotations

import contextlib
import importlib
import io
import pkgutil
import re

import pytest

import beaconlake.plans as plans
from beaconlake.plans import beacons, extract, listings, referrals, search, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Model and graph jobs train or iterate (running Spark actions) while their result is being built.
ACTION_MODULES = {"models", "graphs"}
# These jobs store their output while being built.
WRITING_JOBS = {"rebuild_events_days_job", "validate_log_lines_job", "extract_events_job"}


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)


def batch_jobs():
    for info in pkgutil.iter_modules(plans.__path__):
        if info.name in ACTION_MODULES:
            continue
        module = importlib.import_module(f"beaconlake.plans.{info.name}")
        for name in dir(module):
            if name.endswith("_job") and name not in WRITING_JOBS:
                yield f"{info.name}.{name}", getattr(module, name)


@pytest.mark.parametrize("name,job", list(batch_jobs()))
def test_no_python_in_batch_plans(spark, sf_small, name, job):
    plan = plan_of(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_range_lookup_is_a_hash_join_without_shuffle(spark, sf_small):
    plan = plan_of(extract.extract_events(tables.pixel_log(spark, sf_small), tables.ip_ranges(spark, sf_small)))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert shuffle_keys(plan) == []


@pytest.mark.parametrize("job", [referrals.agent_referrals_job, listings.listing_activity_job,
                                 listings.log_listing_activity_job, referrals.log_agent_referrals_job])
def test_row_level_jobs_do_not_shuffle(spark, sf_small, job):
    assert shuffle_keys(plan_of(job(spark, sf_small))) == []


def test_search_facets_shuffle_only_the_vocabulary(spark, sf_small):
    keys = shuffle_keys(plan_of(search.search_facets_job(spark, sf_small)))
    assert all(k.startswith("_vtok_") for k in keys)


def test_listing_activity_pushes_filter_and_prunes_columns(spark, sf_small):
    plan = plan_of(listings.listing_activity_job(spark, sf_small))
    hub_scan = next(block for block in plan.split("\n\n") if "tracker_events" in block and "Scan parquet" in block)
    assert "EqualTo(event_category,Property)" in hub_scan
    read = re.search(r"ReadSchema: struct<(.*)>", hub_scan).group(1)
    assert sorted(c.split(":")[0] for c in read.split(",")) == ["event_category", "event_label", "event_sessionID"]


def test_geolocation_of_addresses_aggregates_before_lookup(spark, sf_small):
    plan = plan_of(beacons.geolocate_addresses_job(spark, sf_small))
    assert "partial_count" in plan and "BroadcastHashJoin" in plan


def _filters(df) -> list[str]:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]


def test_filters_on_contexts_do_not_decode_again(spark, sf_small):
    log = tables.pixel_log(spark, sf_small)
    for df in (beacons.app_version_share(log), beacons.device_user_links(log), *beacons.split_valid_lines(log)):
        assert not any("from_json" in f or "UrlCodec" in f for f in _filters(df))


def test_line_checks_run_once(spark, sf_small):
    _, failing = beacons.split_valid_lines(tables.pixel_log(spark, sf_small))
    assert failing._jdf.queryExecution().optimizedPlan().toString().count("bad_address") == 1
