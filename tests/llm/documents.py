"""Small test corpora. All texts are synthetic, including the edge cases and corrupted ones."""

import re
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

_SYLLABLES = "ka lo mi ne ru ta the an er ö ñe ši".split()

# Column names that operators use internally and that may collide with input columns.
CONFLICTING_COLUMN_NAMES = """
    score kept lines ids shard slot path row rows size run first end target document fingerprint
    words hash weight version training chunk length piece start segment number index label fold
    count copy _metadata
""".split()


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(rng: Random, n_words: int) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    sentences = []
    while n_words > 0:
        length = min(n_words, rng.randint(4, 14))
        words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        n_words -= length
    return "".join(sentences).strip()


def edge_case_texts() -> list[str | None]:
    """Return null, blank, short, repetitive, very long, non-ASCII and duplicate texts."""
    rng = Random(1)
    typical_text = generate_prose(rng, 80)
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "two WORDS",
        "a b c",
        "a b c a b c d",
        "x " * 200,
        "line\nline\n\n \n \nline\r\nother\nline",
        "no break here\x85or\x1chere \x00 nul",
        "İ ǅ ß ΣΟΦΟΣ é ́ 漢字かな \U0001f600\U0001f600 ﬁ",
        "#*$%&|<> it's IT'S 12345 e-mail <|endoftext|> !!! \\",
        typical_text,
        typical_text,
        "z" * 30_000,
        generate_prose(rng, 30_000),
    ]


def edge_case_rows() -> list[tuple]:
    """Return `edge_case_texts` with ids, plus a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate(edge_case_texts(), -3))
    return [
        *rows,
        rows[6],
        (rows[5][0], "another text under this id"),
        (None, "no id at all"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition (doc_id, text) DataFrame with extra columns to test name collisions."""
    docs = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
