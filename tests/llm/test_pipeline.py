"""End-to-end pipeline tests. The corpus, including its insults, is synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    add_conflicting_columns,
)


def write_dataset(spark, folder, rows, labels):
    add_conflicting_columns(create_corpus_df(spark, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    toxic = pa.array(labels.values(), pa.int32())
    columns = {"doc_id": pa.array(labels, pa.int64()), "toxic": toxic}
    pq.write_table(pa.table(columns), f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean = {n: generate_text(rng, 120) for n in range(100, 300)}
    toxic = {
        n: f"{generate_text(rng, 50)} grub {generate_text(rng, 50)} zark"
        for n in range(300, 360)
    }
    duplicates = {400: clean[100].upper(), 401: f"{clean[101]} and a little more"}
    rows = [
        (n, text, "xx", f"s{n % 4}") for n, text in (clean | toxic | duplicates).items()
    ] + EDGE_CASE_ROWS
    labels = {n: int(n in toxic) for n in range(100, 360, 2)}
    data_dir = write_dataset(spark, tmp_path, rows, labels)
    output_dir = f"{tmp_path}/out"
    segments_df = corpus_pipeline.run(spark, data_dir, output_dir)

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    input_ids, non_toxic_ids, exact_deduped_ids, near_deduped_ids, mixed_ids = (
        Counter(row.doc_id for row in df.select("doc_id").collect())
        for df in (docs_df, *stage_dfs)
    )
    assert input_ids - non_toxic_ids == Counter(list(toxic))
    assert non_toxic_ids - exact_deduped_ids == Counter([100, 1, 4, 8, 8, None, None])
    assert exact_deduped_ids - near_deduped_ids == Counter([401])
    assert (
        set(mixed_ids) < set(near_deduped_ids) and max(mixed_ids[n] for n in clean) == 3
    )
    first_segments = segments_df.filter("start = 0").select("doc_id").collect()
    assert Counter(row.doc_id for row in first_segments) == mixed_ids


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_dataset(spark, tmp_path, [], {})).collect()
        == []
    )
