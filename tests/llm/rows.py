"""Small document tables that hold the odd cases every corpus operator must bear."""

import random

ODD_TEXTS = [None, "", " \t\n", "one", "one  two", "one two", "one\ttwo", "Straße ΣΑΣ 日本語 🙂", "x" * 30_000, "a b " * 9_000]


def documents(spark, texts, first_id=0):
    """Rows with ids from ``first_id``, a null source and columns whose names clash with results."""
    rows = [(i, t, None, i, "extra") for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, name long, spans string")


def random_texts(seed, n, parts):
    pick = random.Random(seed)
    return ["".join(pick.choice(parts) for _ in range(pick.randint(0, 40))) for _ in range(n)]
