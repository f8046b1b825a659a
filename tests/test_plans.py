"""Plans stay inside the JVM: no Python UDF evaluation in the main jobs."""

import pytest
from conftest import data_dir

from harmonia.plans import analytics, graph, tables

JOBS = [tables.recording_group_recording, tables.link_recording_group_recording_group, graph.graph_triples,
        graph.export_ntriples_lines, graph.surface_form_index, analytics.predicate_stats,
        analytics.recording_group_length_spread]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan
