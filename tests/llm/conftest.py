import pytest

# Made-up texts with nulls, blanks, repeats and near copies, in the shape of a documents table.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    import random

    rng = random.Random(7)
    rows = []
    for i in range(240):
        base = random.Random(i % 30)
        words = [base.choice("abcdefgh") + base.choice("xyz") for _ in range(base.choice([0, 1, 3, 4, 6, 9, 30, 70]))]
        for _ in range(rng.randint(0, 2)):
            if words:
                words[rng.randrange(len(words))] = rng.choice(["Ü", "RS", "tt"])
        text = None if i % 40 == 0 else rng.choice([" ", "\n", "  "]).join(words)
        rows.append((i, text, "en", "s", None if text is None else len(text)))
    rows.append((500, "long " * 30_000, "en", "s", 150_000))
    return spark.createDataFrame(rows, SCHEMA).repartition(4).checkpoint()


@pytest.fixture(scope="session")
def texts(documents):
    return {r.doc_id: r.text or "" for r in documents.collect()}
