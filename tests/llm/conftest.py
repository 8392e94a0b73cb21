import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, source) rows."""

    def build(rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "s", None) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def prose():
    """Made-up text of any length; the same seed gives the same words."""
    import random

    def write(seed, words):
        r = random.Random(seed)
        return " ".join("".join(r.choice("abcdeé") for _ in range(r.randint(2, 9))) for _ in range(words))

    return write


@pytest.fixture(scope="session")
def odd_rows(prose):
    """Null, empty, blank, very short and very long texts, copies, and a repeated row."""
    long = prose(1, 30_000)
    return [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, long), (6, long), (7, prose(2, 300)), (7, prose(2, 300)), (8, "a " * 400), (9, "one")]
