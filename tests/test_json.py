"""Fields of JSON columns: only valid documents have any. The documents are made up for the test."""

import pytest
from pyspark.sql import functions as F

from ciwatch.functions.json import log_excerpt, platform_of

CASES = [
    ('{"platform":"x"}', "x"), (' {"lab":1, "platform" : "x"}\n', "x"), ('{"platform":null}', None), ("{}", None), (None, None), ("", None),
    ("{'platform':'x'}", None), ('{"platform":"x"} more', None), ('{"platform":"x"},{"a":1}', None), ('{"platform":"x"},"w":1', None),
    ('{"platform":"x","lab', None), ('{"platform":"x","a":1,"a":2}', "x"), ('{"platform":"é\\n\\"x"}', 'é\n"x'), ('["platform"]', None),
]


@pytest.mark.parametrize("text, want", CASES)
def test_only_valid_documents_have_fields(spark, text, want):
    df = spark.createDataFrame([(text,)], "text string").select(
        platform_of(F.col("text")).alias("platform"), log_excerpt(F.replace("text", F.lit("platform"), F.lit("logspec"))).alias("excerpt"))
    assert df.first() == (want, None)


def test_excerpts_come_from_valid_documents(spark):
    texts = ['{"logspec":{"error":{"log_excerpt":"a\\nb"}}}', '{"logspec":{"error":{"log_excerpt":"a"}}} x', "{'logspec':{'error':{'log_excerpt':'a'}}}"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in df.select(log_excerpt(F.col("text"))).collect()] == ["a\nb", None, None]
