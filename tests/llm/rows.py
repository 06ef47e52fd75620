"""Small tables with odd rows, made up for the tests."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, print string, hash string"

ODD_TEXTS = [None, "", " ", "\n\n", "one", "One  two\tthree\nfour five", "one two three four five", "one two three four five", "é ß 🙂 日本", "x" * 5000, "a b " * 3000, "'s don't 'Re we'll", "\x00\x07 tab\t"]


def odd_documents(spark):
    """Documents with NULLs in every column, repeated texts and rows, long texts, and columns that clash with results."""
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, len(text or ""), "k", "z", "p", None) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5], rows[5]], COLUMNS)


def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


def random_texts(n, alphabet, longest=14, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, longest))) for _ in range(n)]
