"""Every stage of the corpus pipeline on odd rows and on nothing. All texts are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, _quality string, _language string, _row string"
ITEM = "If a farmer called Anna sells 12 apples and then Anna buys 30 kg of pears, how many fruits does the farmer own after that long day?"


def _sentences(seed, words):
    draw = random.Random(seed)
    return " ".join(" ".join(draw.choice(words.split()) for _ in range(9)).capitalize() + "." for _ in range(6))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(i % 2 == 0), 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _rows():
    good = [(i, _sentences(i, "the river runs past old green hills where birds and small boats rest at noon")) for i in range(0, 80, 2)]
    bad = [(i, "### $$$ " * 40) for i in range(1, 80, 2)]
    odd = [(None, None), (None, ""), (500, "½ ²"), (501, f"Before it. {ITEM} After it."), (None, f"Ahead now. {ITEM} Then on.")]
    return [(i, t, "en", "own", "own", "own") for i, t in good + bad + odd + odd]


def test_stages_keep_columns_and_clean_documents(spark, tables):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, tables)
        assert found.columns == docs.columns
        kept[name] = found.collect()
        assert {r._row for r in kept[name]} <= {"own"}
    assert {r.doc_id for r in kept["quality"]} >= set(range(0, 80, 2))
    assert not {r.text for r in kept["language"]} & {None, "", "½ ²"}
    assert not [r for r in kept["benchmark_leaks"] if ITEM in (r.text or "")]
    assert len(kept["benchmark_leaks"]) == len(_rows()) - 4


def test_an_empty_table_passes_through(spark, tables):
    nothing = spark.createDataFrame([], SCHEMA)
    stages = corpus_pipeline.STAGES if "TOKENIZER_DIR" in os.environ else corpus_pipeline.STAGES[:-1]
    for _, stage in stages:
        assert stage(spark, nothing, tables).count() == 0
