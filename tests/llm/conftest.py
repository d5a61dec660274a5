import os

import pytest

# Made-up documents: copies, a null, an empty text, a long repeat, odd white space, and a clashing extra column.
PASSAGE = " ".join(f"w{i * 7919 % 1000}" for i in range(120))
TEXTS = [
    None, "", "One", f"First {PASSAGE} end.", f"Second, {PASSAGE} and more.", "same text here " * 50, "same text here " * 50,
    "é ñ ​  \n\n x<|endoftext|> y's 12,345", "a\x1cb \t tab \r\n", "Long " + " ".join(f"v{i}" for i in range(20_000)),
]


@pytest.fixture(scope="session")
def texts():
    return TEXTS


@pytest.fixture(scope="session")
def docs(spark):
    rows = [(i, t, 0.5) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], 0.5), (None, "One", 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(3)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.where("doc_id > 1000")


@pytest.fixture(scope="session")
def vocabulary():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            return file.read()

    return read
