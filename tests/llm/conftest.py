"""Made-up documents for the corpus operators, with the odd rows real tables have."""

import random

import pytest

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "se") for b in ("ban", "tor", "vel", "dis") for c in ("", "en", "ist")]
SCHEMA = "doc_id long, text string, lang string, source string, id string, size int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict:
    """Ids to texts, invented for the tests: copies, near-copies, short and empty ones."""
    base = prose(1, 60)
    out = {k: prose(100 + k, 30 + k) for k in range(10, 30)}
    out |= {1: base, 2: base + " ende", 3: base.upper(), 4: None, 5: "", 6: "  \n ", 7: "ka lo", 8: "KA  lo",
            9: prose(2, 20) + "\n" + base, 40: prose(3, 20_000), 41: "ß é 漢字 " * 40}
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with a repeated row, a row without an id, nulls and extra columns
    whose names operators also use."""
    rows = [(k, t, None if k % 5 == 0 else "xx", None if k % 7 == 0 else f"s{k % 3}", "extra", k)
            for k, t in texts.items()]
    rows += [rows[0], (None, texts[12], "xx", "s1", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
