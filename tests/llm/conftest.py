import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, slot string, size string, row string"


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: empty, blank, repeated, very long, with odd white space and several scripts."""
    draw = random.Random(5)
    syllables = ["the", "an", "er", "ing", "ouè", "ß", "日本", "x9", "é"]
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 4)))
    texts = [None, "", " ", "\n\n", "a", "The  cat\tsat \n on the   mat ", "zero\x00byte", "á é", "<|endoftext|> x", "x" * 30_000, "w " * 40_000]
    texts += [" ".join(word() for _ in range(draw.randint(1, 120))) for _ in range(60)]
    texts += [" ".join(word() + draw.choice([".", ",", "\n", ""]) for _ in range(3000))]
    return texts + texts[20:25]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as a documents table with repeated rows, null columns and extra columns with clashing names."""
    rows = [(i, t, None, ["b", "a", None, "hot", "hot", "hot"][i % 6], 1, "s", "t", "r") for i, t in enumerate(odd_texts)]
    rows += rows[30:33] + [(None, "no id", "en", "a", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
