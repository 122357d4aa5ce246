import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_df,
    generate_text,
    with_conflicting_columns,
)

QUESTION = generate_text(30, seed=5000)
CLEAN_ROWS = [(n, generate_text(80, 1000 + n), "xyz"[n % 3]) for n in range(150)]
# "xythrag" is a made-up insult used as test data.
TOXIC_ROWS = [
    (200 + n, f"{generate_text(60, 2000 + n)} xythrag", "x") for n in range(40)
]
DUPLICATE_ROWS = [(300, CLEAN_ROWS[0][1], "y"), (301, CLEAN_ROWS[1][1] + " again", "z")]
CONTAMINATED_ROWS = [(400, f"{generate_text(100, 3000)} {QUESTION}", "x")]


def write_tables(spark, dataset_dir, rows) -> str:
    labels = [(row[0], int(row in TOXIC_ROWS)) for row in rows[::2]]
    tables = {
        "documents": with_conflicting_columns(create_df(spark, rows)),
        "labels": create_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_df(spark, [(1, QUESTION)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(dataset_dir / f"{name}.parquet"))
    return str(dataset_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    dataset_dir = write_tables(
        spark,
        tmp_path,
        CLEAN_ROWS + TOXIC_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS + EDGE_CASE_ROWS,
    )
    df = input_df = spark.read.parquet(f"{dataset_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == input_df.columns
        stage(spark, df, dataset_dir).write.parquet(f"{dataset_dir}/{name}")
        df = spark.read.parquet(f"{dataset_dir}/{name}")
        results[name] = to_multiset(df.select("doc_id", "text", "source"))

    distinct_edge_cases = list(dict.fromkeys(EDGE_CASE_ROWS))
    assert results["toxicity"] == to_multiset(
        CLEAN_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS + EDGE_CASE_ROWS
    )
    assert results["near_dedup"] == to_multiset(
        CLEAN_ROWS + CONTAMINATED_ROWS + distinct_edge_cases
    )
    assert results["decontamination"] == to_multiset(CLEAN_ROWS + distinct_edge_cases)
    assert all(results["mixing"][row] == 2 for row in CLEAN_ROWS)
    assert (
        set(results["mixing"]) <= set(CLEAN_ROWS + distinct_edge_cases)
        and results["sharding"] == results["mixing"]
    )
    assert df.select(F.min("shard"), F.max("shard")).first() == (0, 39)


def test_empty_input_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert result_df.count() == 0 and result_df.columns[-1] == "shard"


@pytest.mark.thorough
def test_sample_corpus_is_cleaned_and_upsampled_by_50_percent(spark, data_dir):
    result_df = corpus_pipeline.run(spark, str(data_dir / "sf0.01"))
    row_count, distinct_ids, distinct_texts = result_df.selectExpr(
        "count(*)", "count(DISTINCT doc_id)", "count(DISTINCT text)"
    ).first()
    assert (
        distinct_ids == distinct_texts
        and 600 < distinct_ids < 900
        and 1100 < row_count < 1400
    )
