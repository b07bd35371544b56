import re

import pytest

from tacticmap.llm.queries import corpus_table


@pytest.fixture(scope="session")
def sample_documents(spark, sample_dir):
    """Return (doc_id, text) for every document in the sample corpus."""
    return [(row.doc_id, row.text) for row in corpus_table(spark, sample_dir).collect()]


@pytest.fixture
def python_steps(spark):
    """Return a function that finds the Python operators in plans executed since the test began."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_runs():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        runs = status_store.executionsList()
        return [runs.apply(n) for n in range(max(0, runs.size() - 100), runs.size())]

    last_id = max((run.executionId() for run in get_recent_runs()), default=-1)

    def get_python_operators():
        plans = [
            run.physicalPlanDescription()
            for run in get_recent_runs()
            if run.executionId() > last_id
        ]
        assert plans
        return set(re.findall(r"\w*(?:Python|Pandas|Arrow)\w*", " ".join(plans)))

    return get_python_operators
