"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last return documents.

Every stage treats null text as empty, never truncates long text, and returns empty output for
empty input. Rows with null or duplicate ids are processed normally; duplicate rows are
deduplicated in the third stage. Extra columns of any name pass through unchanged up to the last
stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.corpus import repartition_if_small, read_corpus_table
from tallyloom.llm.jobs import MIN_QUALITY, TOKENIZER_FILE
from tallyloom.llm.language import identify_language, train_language_model
from tallyloom.llm.packing import tokenize_and_split, pack_pieces
from tallyloom.llm.quality import score_quality, train_quality_model
from tallyloom.llm.repeats import remove_duplicate_spans
from tallyloom.llm.sampling import held_out
from tallyloom.llm.simhash import drop_near_duplicates
from tallyloom.llm.tokens import resolve_tokenizer_path
from tallyloom.sources.scratch import materialize

# Keep a document if its top language is at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `sf_dir`."""
    labelled_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(labelled_docs, labels.filter(~held_out()))
    return (
        score_quality(_wrap_rows(docs), model)
        .filter(F.col("score") >= MIN_QUALITY)
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score; no-op if no language is trained."""
    model = train_language_model(docs.filter(~held_out()))
    if not model.languages:
        return docs
    scored_docs = identify_language(_wrap_rows(docs), model)
    return scored_docs.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each group."""
    return drop_near_duplicates(
        repartition_if_small(docs, "doc_id"), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate text spans and drop documents whose words were all removed."""
    row_without_text = F.col("row").withField("text", F.lit(""))
    cleaned_docs = remove_duplicate_spans(
        _wrap_rows(docs).withColumn("row", row_without_text), window=35
    )
    is_unchanged = F.col("n_removed") == 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
        updated_row = updated_row.withField("n_chars", n_chars)
    filtered_docs = cleaned_docs.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_docs.select(updated_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split documents, then pack the pieces and token ids into training sequences."""
    pieces = tokenize_and_split(
        repartition_if_small(docs, "doc_id"), resolve_tokenizer_path(TOKENIZER_FILE)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all columns in `row` so outputs cannot overwrite them."""
    return repartition_if_small(docs, "doc_id").select(
        "doc_id", "text", F.struct("*").alias("row")
    )
