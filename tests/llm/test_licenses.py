"""Test license phrase matching and the containment join against all-pairs brute force."""

import random
import re
from fractions import Fraction

import pytest

from hoopmart.llm import licenses, queries
from tests.llm import made_up
from tests.llm.brute_force import tokenize_words, sliding_windows
from tests.llm.tables import assert_rows, read_texts


def test_phrases_match_brute_force(spark, any_corpus):
    expected = []
    for doc_id, text in read_texts(any_corpus):
        words = tokenize_words(text)
        matches = [
            (start, label)
            for label, phrase in licenses.PHRASES
            for start, window in enumerate(sliding_windows(words, len(phrase.split())))
            if " ".join(window) == phrase
        ]
        starts = [start for start, _ in matches] or [None]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (doc_id, len(words), len(matches), min(starts), max(starts), labels)
        )
    assert_rows(
        queries.license_labels(spark, any_corpus).drop("labels", "score"), expected
    )


@pytest.mark.parametrize("threshold", ["0.5", "0.7", "1"])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(threshold)
    vocabulary = list("abcdefghijklmnop")

    def random_line(max_words: int) -> str:
        return " ".join(
            rng.choices(vocabulary, range(1, 17), k=rng.randint(1, max_words))
        )

    notices = [(f"n{i}", random_line(12)) for i in range(12)]
    texts = [(n, ".\n".join(random_line(16) for _ in range(5))) for n in range(60)]
    expected = []
    for doc_id, text in texts:
        for block in re.finditer(r".+", text):
            for label, notice_text in notices:
                notice_words = set(notice_text.split())
                containment = Fraction(
                    len(notice_words & set(tokenize_words(block[0]))), len(notice_words)
                )
                if containment >= Fraction(threshold):
                    word_offset = len(tokenize_words(text[: block.start()]))
                    expected.append((doc_id, word_offset, label, float(containment)))
    result_df = licenses.scan_licenses(
        made_up.documents(spark, texts), notices, [], float(threshold)
    )
    assert_rows(
        result_df.selectExpr("doc_id", "inline(matches)").drop("closest"), expected
    )


def test_distinguishes_similar_licenses(spark):
    # Synthetic headers that reuse wording from public licenses.
    cases = {
        "Licensed under the GNU General Public License, version 3.": ("gpl-3", 1.0),
        "# GNU Lesser General\n# Public License version 3": ("lgpl-3", 1.0),
        "Licensed under CC BY-NC 4.0. All rights reserved.": (
            "all-rights-reserved,cc-by-nc",
            1.0,
        ),
        "This is free and unencumbered software, into the public domain": (
            "unlicense",
            10 / 11,
        ),
        "All is well.\nOur rights.\nSeats reserved.": ("", 0.0),
        "Filed under the": ("", 0.0),
        "MIT license": ("", 0.0),
        None: ("", 0.0),
    }
    texts = [*enumerate(cases), (0, next(iter(cases)))]
    result_df = licenses.scan_licenses(made_up.documents(spark, texts, clashing=True))
    expected = [(doc_id, *cases[text]) for doc_id, text in texts]
    assert_rows(
        result_df.selectExpr("doc_id", "array_join(labels, ',')", "score"), expected
    )
