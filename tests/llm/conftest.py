import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, row string, id long, score double"


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: copies, near copies, shared passages, repeated lines, and odd ones."""
    draw = random.Random(5)
    vocabulary = ["the", "of", "and"] * 20 + ["".join(draw.choices("abcdeéß", k=draw.randint(2, 7))) for _ in range(400)]
    say = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage, lines = say(45), "\n".join(say(6) for _ in range(4))
    found = [say(draw.randint(5, 150)) for _ in range(30)]
    base = say(200).split()
    for _ in range(12):
        copy = list(base)
        for _ in range(draw.randint(0, 5)):
            copy[draw.randrange(len(copy))] = "changed"
        found.append(" ".join(copy))
    found += [f"{say(20)} {passage} {say(9)}" for _ in range(4)] + [f"{say(8)}\n{lines}\n{say(5)}" for _ in range(3)]
    found += [found[0], found[0].upper(), None, "", "  \n\t ", "one", "One", "a b c d e", "x " * 120, "1234 !!", "w" * 5000, say(6000)]
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table whose other columns have names that operators use inside; a row occurs twice, one lacks an id."""
    rows = [(i, t, "en", "web", "row", -i, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def rows(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]
