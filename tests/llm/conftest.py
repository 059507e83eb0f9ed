import pytest

#: Made-up texts: odd rows that every operator must handle.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "Word " * 60, "a b c d e f\na b c d e f\n", "é" * 70_000, "x " * 30_000,
    "Mail joe@example.com or +1 (521) 555-6210.\nAll rights reserved.",
    "Released under the MIT License. Card 4111 1111 1111 1111, host 10.0.0.1.",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with a repeated row, a null id and clashing extra columns."""
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, 5, "extra", "extra") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[-1], (None, "a text without an id", "s1", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, words string, row string")
