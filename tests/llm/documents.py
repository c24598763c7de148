"""Small document tables for the tests, with odd rows and clashing extra columns."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, shard int, size long, score int"


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(count))


def table(spark, texts: list[str | None], sources: list[str | None] | None = None):
    """One row per text, with columns whose names the operators use themselves."""
    rows = [(i, t, "en", (sources or ["a", "b", None])[i % len(sources or [0, 0, 0])], len(t or ""), "x", 9, -1, 5)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
