"""Small made-up corpora with the odd rows that every operator must stand."""

import random

SCHEMA = "doc_id long, text string, lang string, bucket string, id long"


def made_up_words(rng, n, start=0):
    return [f"w{start + rng.randrange(400)}" for _ in range(n)]


def odd_documents(spark, texts=()):
    """The given texts from id 10 on, after odd ones: null, empty, blank, one word, very long, and a repeated row."""
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "word"), (5, "long " * 50_000), (6, "é ñ 漢字 \u0000x"), (6, "é ñ 漢字 \u0000x")]
    rows += [(10 + i, text) for i, text in enumerate(texts)]
    return spark.createDataFrame([(i, text, None, "x", None) for i, text in rows], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def near_copies(seed=3, families=4, copies=8, length=120):
    """Families of texts that differ from each other in a few words."""
    rng, texts = random.Random(seed), []
    for _ in range(families):
        base = made_up_words(rng, length)
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(6)):
                words[rng.randrange(length)] = rng.choice(["new", "other", f"n{rng.randrange(99)}"])
            texts.append(" ".join(words))
    return texts
