"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Names that the operators use for their intermediate and output columns.
_CONFLICTING_COLUMNS = """label content metadata score kept digest file row variant size block columns length
    start end ids bucket offset item_id edits key part kind entity mentions sections tokens count
    features main_blocks _salt _slice""".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate sentences of random pseudo-words. Different seeds share no long passage."""
    rng = Random(seed)
    syllables = "ka lo mi ne su ta ri vo be da fu gi".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("unrelated") for name in _CONFLICTING_COLUMNS})


def documents(spark, rows) -> DataFrame:
    """Build documents from ``(doc_id, text)`` pairs, with null metadata and conflicting columns."""
    padded_rows = [(doc_id, text, None, None, None) for doc_id, text in rows]
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, padded_rows))


def query_corpus(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages", "benchmark", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(sql).fetchall()
