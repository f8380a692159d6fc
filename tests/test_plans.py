"""Plan checks over every named report: work stays in the JVM and no step needs one task.

* No Python evaluation appears in a plan, except the per-tile product of the tiled
  matrix product and the tiles of symbols of the many-pair correlations.
* Every window has a partition key, so no window gathers a whole table into one task.
"""

import inspect
import re

import pytest

from tickgrid.plans import (
    correlation_reports,
    deal_reports,
    feed_reports,
    matrix_reports,
    trade_file_reports,
)

MODULES = [deal_reports, correlation_reports, matrix_reports, trade_file_reports, feed_reports]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow",
                "FlatMapCoGroupsInPandas", "PythonUDF")
PAIR_TILES = {"all_pairs_correlation", "lagged_correlations_all_pairs", "requested_pair_correlations", "strongest_pairs", "watchlist_correlations"}
SKIP = {"power_iteration_vector", "mixer_power"}


def _reports():
    out = []
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in SKIP:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            required = [k for k, v in sig.parameters.items() if v.default is inspect.Parameter.empty]
            if params[:2] == ["spark", "tables_dir"] and required == ["spark", "tables_dir"]:
                out.append(pytest.param(fn, id=f"{mod.__name__.rsplit('.', 1)[1]}.{name}"))
    return out


@pytest.mark.parametrize("report", _reports())
def test_plan_stays_in_jvm_and_partitions_windows(spark, odd_dir, report):
    df = report(spark, odd_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    python = [n for n in PYTHON_NODES if n in plan]
    if report.__name__ == "block_matmul":
        assert python == ["FlatMapCoGroupsInPandas"]
    elif report.__name__ in PAIR_TILES:
        assert python == ["MapInArrow"]
    else:
        assert python == []
    for spec in re.findall(r"windowspecdefinition\((.*?), specifiedwindowframe", plan):
        first = spec.split(", ")[0]
        assert " ASC " not in first + " " and " DESC " not in first + " ", f"window without partition key: {spec}"
    assert "windowspecdefinition(specifiedwindowframe" not in plan


@pytest.mark.parametrize("name", ["all_pairs_correlation", "lagged_correlations_all_pairs", "strongest_pairs", "watchlist_correlations"])
def test_many_pairs_never_shuffle_their_aligned_rows(spark, odd_dir, name):
    plan = getattr(correlation_reports, name)(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    shuffled = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert shuffled and not any("sec1" in keys and ("bucket" in keys or "_chunk" in keys) for keys in shuffled)


def test_scans_read_only_needed_columns(spark, odd_dir):
    df = deal_reports.session_candles(spark, odd_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("volume" not in s and "recv_ts" not in s for s in schemas)
