"""Small test corpora. All texts are synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "ONE two",
    "  padded\twith \r\n white space  ",
    "12345 67890",
    "Ünïcödé ÉÉ 漢字かな 🚲🚲 a b c d \x00 \x1c",
    "x" * 5000,
    "again " * 3000,
]


def make_documents(spark, rows, partitions=3):
    """Build a DataFrame of (doc_id, text) rows with at most `partitions` partitions."""
    return spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA).coalesce(partitions)


def with_clashing_columns(docs, *names):
    """Add columns to `docs` whose names collide with an operator's internal columns."""
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def random_words(seed, num_words, vocabulary=5000):
    """Generate a seeded list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def collect_by_id(result):
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = result.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
