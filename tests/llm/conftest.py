"""Small tables for the corpus operators."""

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a table of documents from texts, numbered from 0, or from (id, text) pairs."""

    def build(*texts):
        rows = [t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCUMENT)

    return build


@pytest.fixture(scope="session")
def prose():
    """Invented prose: `prose(seed, words)` gives the same text for the same arguments."""
    import random

    def make(seed: int, words: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(words))

    return make
