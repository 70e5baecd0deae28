import os
import random

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])


@pytest.fixture
def docs(spark):
    """Documents from a list of texts, numbered from 0, or from (doc_id, text) pairs."""
    def make(rows, schema=DOCUMENTS):
        return spark.createDataFrame([r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)], schema)
    return make


@pytest.fixture
def tokenizer():
    def path(name):
        folder = os.environ.get("TOKENIZER_DIR")
        if not folder:
            pytest.skip("TOKENIZER_DIR is not set")
        return os.path.join(folder, name)
    return path


@pytest.fixture
def prose():
    """Invented prose of n words from a vocabulary that belongs to the seed's last digit."""
    def make(seed, n=120, letters="abcdefghijklmnoprstuvw"):
        rng = random.Random(seed)
        words = ["".join(random.Random(i * 10 + seed % 10).choices(letters, k=3 + i % 6)) for i in range(900)]
        return " ".join(rng.choice(words) for _ in range(n))
    return make


ODD_TEXTS = [None, "", " ", "\n\n", "a", "12 34", "one two three four", "é ü ß", "x " * 3000, "same same", "same same"]


@pytest.fixture
def odd_texts():
    return list(ODD_TEXTS)
