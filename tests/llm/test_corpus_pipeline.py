import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root


def test_each_stage_on_the_documents_it_gets(spark):
    tables = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, tables).checkpoint()
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        assert 0.5 * before < kept.count() <= before, name
    found = corpus_pipeline.STAGES[-1][1](spark, kept, tables)
    assert found.count() == kept.count() and found.where(F.length("tokens") != 4 * F.col("n_tokens")).count() == 0
