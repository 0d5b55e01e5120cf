"""Jobs that run each operator on its corpus table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.bit_slices import top_inner_products
from tallyloom.llm.corpus import repartition_if_small, read_corpus_table
from tallyloom.llm.language import identify_language, train_language_model
from tallyloom.llm.licenses import scan_licenses
from tallyloom.llm.main_text import extract_main_text
from tallyloom.llm.packing import tokenize_and_split, pack_pieces
from tallyloom.llm.piece_lattice import load_piece_model
from tallyloom.llm.prefix_forest import nearest_neighbours
from tallyloom.llm.quality import score_quality, train_quality_model
from tallyloom.llm.repeats import remove_duplicate_spans
from tallyloom.llm.sampling import held_out
from tallyloom.llm.segmentation import encode_n_best
from tallyloom.llm.simhash import find_near_duplicate_groups
from tallyloom.llm.tokens import resolve_tokenizer_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Minimum score for a document to be classified as high quality.
MIN_QUALITY = 0.5


def embedding_neighbours(
    spark: SparkSession, source_dir: str, *, every: int = 50
) -> DataFrame:
    """Find the five nearest neighbours by cosine for each `vec_id` divisible by `every`."""
    vectors = read_corpus_table(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % every == 0), vectors)


def embedding_top_products(
    spark: SparkSession, source_dir: str, *, every: int = 20
) -> DataFrame:
    """Find the top 20 quantised inner products for each `vec_id` divisible by `every`."""
    vectors = read_corpus_table(spark, source_dir, "embeddings")
    return top_inner_products(vectors.filter(F.col("vec_id") % every == 0), vectors)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each web page, with its length in code points."""
    pages = repartition_if_small(
        read_corpus_table(spark, source_dir, "pages"), "page_id"
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)


def file_licenses(
    spark: SparkSession, source_dir: str, *, table: str = "files"
) -> DataFrame:
    """Detect the declared or inherited licence of each row in a table with `path` and `text`."""
    return scan_licenses(read_corpus_table(spark, source_dir, table))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a neural quality classifier, excluding held-out labels, and score every document."""
    docs, labels = (
        read_corpus_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter(~held_out()))
    return score_quality(repartition_if_small(docs, "doc_id"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the held-out documents."""
    docs = read_corpus_table(spark, source_dir, "documents")
    model = train_language_model(docs.filter(~held_out()))
    predictions = identify_language(repartition_if_small(docs, "doc_id"), model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def document_segmentations(
    spark: SparkSession, source_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's three best subword segmentations and whether each round-trips."""
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    docs = _read_documents(spark, source_dir).select("doc_id", "text")
    return encode_n_best(docs, model, verify=True).withColumn("n_pieces", F.size("ids"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    hex_digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicate_groups(_read_documents(spark, source_dir)).withColumn(
        "fingerprint", hex_digits
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words removed per document by span deduplication and hash the remaining text."""
    normalised_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    return remove_duplicate_spans(
        _read_documents(spark, source_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalised_text), 256).alias("kept_sha256"),
    )


def packed_documents(
    spark: SparkSession, source_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    chunks = tokenize_and_split(_read_documents(spark, source_dir), tokenizer_path)
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, source_dir, "documents"), "doc_id"
    )
