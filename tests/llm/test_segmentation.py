import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyloom.llm import jobs, piece_lattice
from tallyloom.llm.piece_lattice import Lattice, PieceModel, PieceTrie, load_piece_model
from tallyloom.llm.segmentation import decode, encode_n_best
from tallyloom.llm.tokens import resolve_tokenizer_path
from tests.builders import create_df, values
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

MODEL_FILE = resolve_tokenizer_path(jobs.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return load_piece_model(MODEL_FILE)


def reference_nbest_scores(
    text: str | None, piece_scores: dict[str, float], n: int
) -> list[float]:
    """Return the n best segmentation scores for the text by keeping the top n for each prefix."""
    text, best_scores = f" {text}" if text else "", [[0.0]]
    for stop in range(1, len(text) + 1):
        fallback_scores = (
            {text[stop - 1]: 0.0} if text[stop - 1] not in piece_scores else {}
        )
        candidate_scores = [
            prefix_score + score_table[text[start:stop]]
            for start in range(max(0, stop - 16), stop)
            for score_table in (piece_scores, fallback_scores)
            if text[start:stop] in score_table
            for prefix_score in best_scores[start]
        ]
        best_scores.append(sorted(candidate_scores, reverse=True)[:n])
    return best_scores[-1]


@pytest.mark.parametrize("n", [1, 3, 20])
def test_n_best_segmentations_are_exact_distinct_and_lossless(documents, model, n):
    rng = random.Random(n)
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        "a" * 3000,
        generate_text(5000),
        *(generate_text(i % 9, i) for i in range(30)),
    ]
    texts += ["".join(rng.choices("ab  .\né確🦩", k=12)) for _ in range(50)]
    docs_df = add_conflicting_columns(documents(texts), "rank score ids")
    encoded_df = encode_n_best(docs_df, model, n=n).withColumn(
        "decoded", decode("ids", model)
    )
    rows = encoded_df.orderBy("rank").collect()

    piece_scores = {
        model.spellings[piece_id].decode(): model.scores[piece_id]
        for piece_id in model.text_ids
    }
    reference_tokenizer = SentencePieceProcessor(model_file=MODEL_FILE)
    for doc_id, text in enumerate(texts):
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        assert [row.score for row in doc_rows] == reference_nbest_scores(
            text, piece_scores, n
        )
        assert (
            len({tuple(row.ids) for row in doc_rows})
            == doc_rows[-1].rank
            == len(doc_rows)
        )
        for row in doc_rows:
            assert row.score == sum(model.scores[piece_id] for piece_id in row.ids)
            assert row.decoded == reference_tokenizer.decode(row.ids) == (text or "")


@pytest.mark.parametrize("section_bytes", [1, 7, 100])
def test_section_boundaries_can_split_pieces_and_characters(
    model, monkeypatch, section_bytes
):
    trie = PieceTrie(model)
    words = pa.array(
        ["-" * 150, "a", "🦩é確" * 20, " internationalisation" * 5, "привет" * 20]
    )

    def compute_paths() -> tuple[list, list]:
        lattice = Lattice(trie, words)
        n_best_paths = [list(lattice.search(i, i + 1, 10)) for i in range(len(words))]
        return lattice.best_paths().to_pylist(), n_best_paths

    expected = compute_paths()
    monkeypatch.setattr(piece_lattice, "SECTION_BYTES", section_bytes)
    assert compute_paths() == expected


def test_peak_memory_per_byte_is_bounded_for_long_word(model, monkeypatch):
    monkeypatch.setattr(piece_lattice, "SECTION_BYTES", 256)
    trie, num_bytes = PieceTrie(model), 30_000
    tracemalloc.start()
    try:
        n_best_paths = list(Lattice(trie, pa.array(["-" * num_bytes])).search(0, 1, 3))
        peak_memory = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    decoded = [
        b"".join(model.spellings[piece_id] for piece_id in ids)
        for _, (ids,) in n_best_paths
    ]
    assert decoded == [b"-" * num_bytes] * 3
    assert peak_memory < 100 * num_bytes


def test_decode_handles_special_null_and_invalid_ids(spark, model):
    reference_tokenizer = SentencePieceProcessor(model_file=MODEL_FILE)
    ids = reference_tokenizer.encode("Grüße 🦩", add_bos=True, add_eos=True)
    id_lists = [ids, None, [], [None, -5, 10**6, model.byte_ids[0xFF]]]
    ids_df = create_df(spark, "place int, ids array<int>", *enumerate(id_lists))
    decoded = values(ids_df.withColumn("text", decode("ids", model)), "text", "place")
    assert decoded == ["Grüße 🦩", None, "", "�" * 4]


def test_encodes_duplicate_rows_identically_and_handles_empty_input(documents, model):
    encoded_df = encode_n_best(documents(["the the"] * 4, doc_id=[None] * 4), model)
    assert (encoded_df.count(), encoded_df.distinct().count()) == (12, 3)
    assert encode_n_best(documents([]), model).isEmpty()


def test_all_documents_round_trip(spark, corpus):
    segmentations_df = jobs.document_segmentations(spark, corpus)
    doc_count = spark.read.parquet(f"{corpus}/documents.parquet").count()
    summary_df = segmentations_df.agg(
        F.count_distinct("doc_id"), F.bool_and("round_trip")
    )
    assert summary_df.first() == (doc_count, True)
