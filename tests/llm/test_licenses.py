import math
from collections import Counter

import pytest

from tallyloom.llm import licenses
from tallyloom.llm.license_templates import TEMPLATES
from tests.builders import collect_by_key, get_executed_plan, create_df, values
from tests.llm.samples import generate_text, add_conflicting_columns

FULL_LICENSE_TEXTS = dict(TEMPLATES)


def test_detects_each_template_in_comment_header(documents):
    # The copyright holder is fictional.
    def add_license_header(notice: str) -> str:
        words = notice.split()
        lines = (" ".join(words[i : i + 12]) for i in range(0, len(words), 12))
        commented = "".join(f"# {line}\n" for line in lines)
        return f"# Copyright 2020 Elm College. All rights reserved.\n#\n{commented}\n{generate_text(300)}"

    files_df = documents(
        [add_license_header(notice) for _, notice in TEMPLATES],
        path=["a.py"] * len(TEMPLATES),
    )
    scanned_df = licenses.scan_licenses(files_df)
    assert values(scanned_df, "license", "doc_id") == [spdx for spdx, _ in TEMPLATES]
    assert not any(
        node in get_executed_plan(scanned_df)
        for node in ("Python", "Arrow", "Cartesian")
    )


def test_files_inherit_from_nearest_license_file(documents):
    file_tree = {
        "LICENSE": (FULL_LICENSE_TEXTS["MIT"], "MIT", "license_file", "LICENSE"),
        "a.py": ("", "MIT", "inherited", "LICENSE"),
        "lib/COPYING.txt": (
            FULL_LICENSE_TEXTS["GPL-3.0"],
            "GPL-3.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        "/lib//x/y/z.c": (None, "GPL-3.0", "inherited", "lib/COPYING.txt"),
        "lib2/license.py": ("They lost their licence.", "MIT", "inherited", "LICENSE"),
        "lib/l.c": (
            f"{generate_text(200_000)}\nSPDX-License-Identifier: ISC",
            "ISC",
            "header",
            "lib/l.c",
        ),
        "own/LICENCE.md": (
            "Ask us first.",
            "NOASSERTION",
            "license_file",
            "own/LICENCE.md",
        ),
        "own/b": ("b", "NOASSERTION", "inherited", "own/LICENCE.md"),
        "two/LICENSE-MIT": (
            FULL_LICENSE_TEXTS["MIT"],
            "MIT",
            "license_file",
            "two/LICENSE-MIT",
        ),
        "two/LICENSE-ISC": (
            FULL_LICENSE_TEXTS["ISC"],
            "ISC",
            "license_file",
            "two/LICENSE-ISC",
        ),
        "two/c": ("c", "ISC", "inherited", "two/LICENSE-ISC"),
        None: ("d", None, "none", None),
    }
    files_df = documents(
        [text for text, *_ in file_tree.values()], path=list(file_tree)
    )
    scanned_df = licenses.scan_licenses(
        add_conflicting_columns(files_df, "license origin directory match row")
    )
    actual = collect_by_key(scanned_df, "path", "license", "origin", "license_path")
    assert actual == {path: expected[1:] for path, expected in file_tree.items()}
    assert set(values(scanned_df, "directory")) == {"clash"}


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {"A": "use it, use it freely", "B": "do not use"}
    passage = "Do use it, Kim"

    def extract_terms(text: str) -> list[str]:
        words = text.lower().replace(",", "").split()
        return words + [f"{a} {b}" for a, b in zip(words, words[1:])]

    def compute_normalized_tf_idf(text: str) -> dict[str, float]:
        weights = {}
        for term, count in Counter(extract_terms(text)).items():
            doc_freq = sum(
                term in extract_terms(template) for template in templates.values()
            )
            weights[term] = (1 + math.log(count)) * (
                1 + math.log(3 / (1 + doc_freq)) if doc_freq else 1
            )
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    similarities_df = licenses.compute_template_similarities(
        create_df(spark, "passage int, text string", (1, passage)),
        create_df(
            spark, "license string, text string", *templates.items(), (None, "use")
        ),
    )
    passage_vector = compute_normalized_tf_idf(passage)
    assert collect_by_key(similarities_df, "license", "similarity") == {
        name: pytest.approx(
            sum(
                w * passage_vector.get(term, 0)
                for term, w in compute_normalized_tf_idf(text).items()
            )
        )
        for name, text in templates.items()
    }


def test_handles_empty_input_and_enforces_template_term_limit(documents, monkeypatch):
    assert licenses.scan_licenses(documents([], path=[])).isEmpty()
    monkeypatch.setattr(licenses, "MAX_TEMPLATE_TERMS", 10)
    with pytest.raises(ValueError, match="at most 10 fit"):
        licenses.scan_licenses(documents([], path=[]))
