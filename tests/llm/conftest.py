import random

import pytest


@pytest.fixture(scope="session")
def rows():
    """Invented documents: near copies, a passage in several texts, repeated windows, odd and long ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(3000)]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    out = [" ".join(prose(rng.randint(30, 200))) for _ in range(60)]
    base = prose(120)
    for i in range(25):
        copy = list(base)
        for at in rng.sample(range(120), 1 + i % 3):
            copy[at] = rng.choice(vocabulary)
        out.append(" ".join(copy).upper() if i == 3 else "\n".join([" ".join(copy[:60]), " ".join(copy[60:])]))
    passage = " ".join(prose(40))
    out += [" ".join(prose(rng.randint(5, 60))) + "\n" + passage + "\n" + " ".join(prose(20)) for _ in range(12)]
    out += [None, "", " \n\t", "one", "one two three", "one two three", out[0], out[0], "$$ ## a|b <c>", (" ".join(prose(9)) + " ") * 8,
            "Released under the MIT License. Apache License, general public license", " ".join(prose(30_000))]
    return [(i, t, None if i % 17 == 0 else f"host{i % 3}") for i, t in enumerate(out)]


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The documents with extra columns whose names the operators use inside."""
    plain = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return plain.selectExpr("*", "doc_id AS id", "1 AS words", "'x' AS n", "0 AS component_id", "'y' AS print").repartition(3)
