"""Documents with odd values, made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, score double, item int"


def prose(seed: int, n_words: int, letters: str = "aeioudnrst") -> str:
    """Repeatable text without meaning."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Texts with ids from 0, and further columns that clash with names inside the operators."""
    rows = [(i, t, None if i % 3 else "en", f"s{i % 2}" if i % 5 else None, None if t is None else len(t),
             "x", None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, copies, one word, other white space, one very long text."""
    long = prose(1, 30_000)
    return [None, "", " \n\t ", "one", "One", "a b c", prose(2, 60), prose(2, 60), long, long[:90_000],
            "no break space é日本🙂", "x" * 50_000, None, "<|endoftext|> \x00 ▁", "tab\tand\x0bmore\x1cwords here"]
