"""The whole corpus pipeline on small documents with known duplicates, leaks and boilerplate."""

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_lines string, line int"


@pytest.fixture
def stages(spark, tmp_path, tokenizer):
    """The documents after each stage, by name, and the packed pieces."""
    tokenizer("byte_bpe_50k.json")

    def run(rows, items=()):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        docs, found = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
        for name, stage in corpus_pipeline.STAGES:
            docs = spark.createDataFrame(rows := stage(spark, docs, str(tmp_path)).collect(), docs.schema if name != "packing" else None)
            found[name] = rows
        return found
    return run


def test_stages_drop_what_they_should(stages, prose):
    item = prose(77, 40)
    texts = [f"{prose(i * 10, 80)}\nAll rights reserved by us" for i in range(30)]
    texts[20] = texts[3].replace("\n", " \n")  # a copy but for white space
    texts[21] = f"{prose(210, 30)} {item} {prose(220, 30)}\nAll rights reserved by us"
    texts += [None, "", "12 34 56"]
    rows = [(i, t, "en" if i % 5 else None, "s", len(t or ""), "kept", i) for i, t in enumerate(texts)]
    found = stages(rows + [rows[5], rows[5]], [item, None])
    ids = {name: sorted(r["doc_id"] for r in rows) for name, rows in found.items()}
    assert ids["language"] == sorted([*range(30), 5, 5])
    assert ids["lines"] == ids["language"]
    assert all(r["text"].endswith("us") == (r["doc_id"] == 0) and r["n_chars"] == len(r["text"]) for r in found["lines"])
    assert ids["near_duplicates"] == [i for i in range(30) if i != 20]
    assert ids["benchmark"] == [i for i in range(30) if i not in (20, 21)] == sorted(set(ids["packing"]))
    assert all((r["n_lines"], r["line"]) == ("kept", r["doc_id"]) for r in found["benchmark"])


def test_empty_corpus(spark, tmp_path, tokenizer):
    tokenizer("byte_bpe_50k.json")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
