"""Synthetic test documents, including edge cases."""

import random

from hoopmart.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "doc row repeats spans found size draw copies epoch fingerprint score lang_pred".split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi né su ta ri vo ße 語"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (id, text) pairs with nulls, duplicate texts, IDs and rows, and periodic or huge texts."""
    passage = generate_text(1, 60)
    article = generate_text(2, 900)
    edited_words = article.split()
    edited_words[450] = "changed"
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "Two\u00a0WORDS\u2003here \x00 😀",
        article,
        article,
        " ".join(edited_words),
        article.upper(),
        article.replace(" ", "\n \t"),
        f"{passage} {generate_text(3, 50)} {passage}",
        "a" * 99,
        "a" * 100,
        "a" * 5000,
        "ab " * 3000,
        generate_text(10, 30) + " again" * 19 + generate_text(11, 30),
        "same line\n" * 30 + "\n\n \n \n",
        "é" + generate_text(4, 40) + "é",
        "©" + generate_text(4, 40) + "è",
        "$$$ <cheap> | pills & more ### " * 3,
        generate_text(5, 250_000) + " " + passage,
        *(
            f"{generate_text(100 + n, n)} {passage} {generate_text(200 + n, 40 - n)}"
            for n in range(40)
        ),
        *(" ".join(passage.split()[n : n + 33 + n % 4]) for n in range(20)),
    ]
    duplicate_text = generate_text(6, 80)
    id_edge_cases = [
        (None, generate_text(7, 70)),
        (None, generate_text(8, 70)),
        (None, None),
        (None, passage),
    ]
    id_edge_cases += [
        (7, generate_text(9, 70)),
        (900, duplicate_text),
        (900, duplicate_text),
        (-(2**63), "b" * 101),
    ]
    return [*enumerate(texts), *id_edge_cases, (2**63 - 1, "b" * 100)]


def documents(spark, texts, clashing: bool = False):
    """Build a multi-partition documents DataFrame from the (id, text) pairs in ``texts``."""
    sources = ["web", "books", None, "Wiki"]
    rows = [
        (doc_id, text, None, sources[len(text or "") % 4], len(text) if text else None)
        for doc_id, text in texts
    ]
    df = create_small_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    extra_columns = [f"'{name}' as {name}" for name in CONFLICTING_COLUMN_NAMES] + [
        "map('a', 1) as `odd.name`"
    ]
    return df.selectExpr("*", *extra_columns) if clashing else df
