"""Fixtures for the corpus operators."""

import pytest


@pytest.fixture
def no_python(spark, monkeypatch):
    """Fail the test if an operator sends a Python function, such as a UDF, to the executors."""

    def fail_on_python_function(*_):
        pytest.fail("a Python function was sent to the executors")

    monkeypatch.setattr(
        "pyspark.core.rdd._prepare_for_python_RDD", fail_on_python_function
    )
