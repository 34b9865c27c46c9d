"""Small document tables. All texts are made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, source string, lang string, score double, copies int, size int"


def prose(seed: int, n: int) -> str:
    """Made-up words, different for every seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="session")
def rows():
    """Documents with copies, near copies, shared passages and odd rows."""
    base, passage = prose(1, 120), prose(2, 30)
    near = base.split()
    near[60] = "changed"
    texts = [
        base, base.replace(" ", "\n"), " ".join(near), base, f"{prose(3, 40)} {passage} {prose(4, 40)}",
        f"{prose(5, 90)} {passage}", None, "", " \t\n", "word", "Word", "two words", "中文 été <|endoftext|> 😀  x▁y",
        "12 34 !!", prose(6, 5000), passage, "İstanbul ΣΣ ²½ é don't WE'LL", "aaaa " * 300,
    ]
    return [(i, t, [None, "a", "b"][i % 3], ["x", "y", None][i % 3], 0.5, 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def repeated(spark, rows):
    """The same table with every row twice."""
    return spark.createDataFrame(rows * 2, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
