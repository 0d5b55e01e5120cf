import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyloom.sources.scratch import materialize
from tests.builders import collect_by_key, values
from tests.llm.samples import add_conflicting_columns


@pytest.fixture(scope="module")
def clean_texts(spark, corpus) -> list[str]:
    """Return high-quality English texts, with word order reversed to avoid duplicating the corpus."""
    docs_df, labels_df = (
        spark.read.parquet(f"{corpus}/{table}.parquet")
        for table in ("documents", "labels")
    )
    high_quality_df = docs_df.join(labels_df, "doc_id").filter(
        "quality = 1 AND lang = 'en' AND n_chars > 2000"
    )
    texts = values(high_quality_df.dropDuplicates(["n_chars"]), "text", "n_chars")[::20]
    return [" ".join(reversed(text.split(" "))) for text in texts]


def test_applies_each_stage_and_preserves_clean_documents(
    spark, corpus, documents, clean_texts
):
    clean, duplicated, first, second, passage_source = clean_texts[:5]
    shared_passage = " ".join(passage_source.split()[:60])
    # Synthetic test data: corrupted text, text without letters, duplicates and a shared passage.
    injected_texts = {
        -1: clean,
        -2: " ".join(word + "#$%&*"[i % 5] * 3 for i, word in enumerate(clean.split())),
        -3: "12.",
        -5: duplicated,
        -4: f"{duplicated}\n",
        -6: f"{first} {shared_passage}",
        -7: f"{shared_passage} {second}",
        -8: None,
    }
    injected_df = documents(list(injected_texts.values()), doc_id=list(injected_texts))
    injected_df = injected_df.withColumn("n_chars", F.length("text").cast("long"))
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet").unionByName(
        injected_df, True
    )
    docs_df = materialize(
        add_conflicting_columns(docs_df, "score row n_words lang_pred")
    )

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    remaining_by_stage = {}
    for name, stage in filter_stages:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, corpus))
        assert docs_df.dtypes == input_dtypes
        remaining_by_stage[name] = collect_by_key(
            docs_df.filter("doc_id < 0"), "doc_id", "text"
        )
    assert -2 not in remaining_by_stage["quality"]
    assert set(remaining_by_stage["language"]) == {-1, -4, -5, -6, -7}
    assert set(remaining_by_stage["near_duplicates"]) == {-1, -5, -6, -7}
    assert remaining_by_stage["repeated_passages"] == {
        -1: clean,
        -5: duplicated,
        -6: first,
        -7: second,
    }
    assert docs_df.filter(F.length("text") != F.col("n_chars")).isEmpty()
    assert set(values(pack_stage(spark, docs_df, corpus), "doc_id")) == set(
        values(docs_df, "doc_id")
    )


def test_empty_corpus_produces_no_sequences(spark, corpus, tmp_path):
    for table in ("documents", "labels"):
        schema = pq.read_schema(f"{corpus}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
