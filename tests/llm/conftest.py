import importlib
import os
import pkgutil

import pytest
from pyspark import cloudpickle

import flightlake.llm


@pytest.fixture(scope="session", autouse=True)
def llm_travels_with_tasks():
    """Workers get the package with each task, whatever their import path."""
    for found in pkgutil.iter_modules(flightlake.llm.__path__, "flightlake.llm."):
        cloudpickle.register_pickle_by_value(importlib.import_module(found.name))


@pytest.fixture
def docs(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def make(rows):
        return spark.createDataFrame([(r + (None, None))[:4] for r in rows],
                                     "doc_id long, text string, lang string, source string")
    return make


@pytest.fixture(scope="session")
def small(spark, data_root):
    """The smallest documents table as a list of (doc_id, text) rows."""
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    return [(r.doc_id, r.text) for r in table.select("doc_id", "text").collect()]
