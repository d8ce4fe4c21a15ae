"""Helpers for building small test corpora with edge cases. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import create_df
from tiecast.sources.tables import table_path

_SYLLABLES = (
    "an ble do en fi go hu in jo ké lu mä no or pi qua re st tion ur vi wh".split()
)

# Column names that the operators use internally.
_CLASHING_COLUMNS = (
    """blank block cohort content count first kept label leader line line_no lines marks
    n_lines n_words node original pack payload row_key row_no shard size spans staying their_id
    token_ids words x""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n",
    "one",
    "two words",
    "é😀\x00   x",
    "\n\nend\n",
]


class TextGenerator:
    """Seeded generator of random text and near-duplicates of it."""

    def __init__(self, seed: int, vocabulary_size: int = 3_000):
        self.random = random.Random(seed)
        self._vocabulary = [
            "".join(self.random.choices(_SYLLABLES, k=self.random.randint(1, 4)))
            for _ in range(vocabulary_size)
        ]

    def words(self, count: int) -> str:
        return " ".join(self.random.choices(self._vocabulary, k=count))

    def prose(self, n_lines: int) -> str:
        def generate_line() -> str:
            lengths = [
                self.random.randint(6, 18) for _ in range(self.random.randint(2, 4))
            ]
            return " ".join(f"{self.words(length).capitalize()}." for length in lengths)

        return "\n".join(generate_line() for _ in range(n_lines))

    def edited(self, text: str, n_edits: int) -> str:
        """Return a copy of the text with random word insertions, substitutions and deletions."""
        words = text.split(" ")
        for _ in range(n_edits):
            pos = self.random.randrange(len(words) + 1)
            n_deleted, n_inserted = self.random.choice([(0, 1), (1, 1), (1, 0)])
            words[pos : pos + n_deleted] = self.words(n_inserted).split()
        return " ".join(words)


def assign_random_ids(
    texts: list[str | None], seed: int = 0
) -> list[tuple[int, str | None]]:
    """Pair texts with unique shuffled ids, including negative ids and ids beyond 32 bits."""
    ids = [(i - 5) * 2**28 for i in range(len(texts))]
    random.Random(seed).shuffle(ids)
    return list(zip(ids, texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Repartition and add columns whose names collide with the operators' internal columns."""
    return df.repartition(3).withColumns(
        {name: lit("extra") for name in _CLASHING_COLUMNS}
    )


def create_documents_df(spark, id_text_pairs) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, plus extra columns with clashing names."""
    return with_clashing_columns(
        create_df(spark, "doc_id long, text string", id_text_pairs)
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in a data directory as tuples."""
    table = pq.read_table(table_path(data_dir, table_name))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def sort_rows(records) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of `helpers.rows`."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
