import pytest
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from {doc_id: text} or (doc_id, text) pairs, with columns whose names clash."""
    def build(texts, lang="en"):
        pairs = texts.items() if isinstance(texts, dict) else texts
        rows = [(i, t, lang, None, None if t is None else len(t)) for i, t in pairs]
        frame = spark.createDataFrame(rows, DOCUMENTS)
        return frame.withColumns({name: F.lit("extra") for name in ("key", "start", "node", "part", "piece")})
    return build
