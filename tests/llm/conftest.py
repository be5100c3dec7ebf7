import os

import pytest

#: Made-up texts: nulls, empty and blank texts, ties, repeated rows and ids, and one long text.
SENTENCE = "The quick brown fox of the north jumps over the lazy dog and runs to the river in the morning light"
ROWS = [
    (1, SENTENCE + ".", "en", "n"),
    (2, SENTENCE + ".", "en", "n"),
    (3, SENTENCE.upper() + ".", "en", "n"),
    (4, None, "en", None),
    (5, "", None, "n"),
    (6, " \n\t ", "fr", "n"),
    (7, "La maison de la mer est dans le port et le chat de la rue dort sur un banc avec elle", "fr", "n"),
    (7, "La maison de la mer est dans le port et le chat de la rue dort sur un banc avec elle", "fr", "n"),
    (None, "words without an id", None, "n"),
    (9, " ".join(f"{SENTENCE} {i}" for i in range(600)), "en", "n"),
    (10, "12 34 %% ##", "fr", "n"),
    (11, "é  ü\n\n twice  blank <|endoftext|> it's", "de", "n"),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Documents with extra columns named like those the operators use themselves."""
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    return docs.selectExpr(
        "*", "1L as n_chars", "'x' as length", "'x' as score", "'x' as shard", "'x' as kept", "'x' as gram", "'x' as link", "'x' as fingerprint"
    )


@pytest.fixture
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
