"""Small test corpora with synthetic words and languages."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import make_df

SYLLABLES = {
    "aa": ["ka", "ri", "to", "mu", "sen", "na", "shi", "yo"],
    "bb": ["sch", "ung", "ei", "ber", "ach", "tz", "ö", "en"],
    "cc": ["ло", "ва", "ски", "при", "ен", "ть", "жи", "до"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "123 456 !!!",
    "x",
    "  two  spaces \t tab\r\nreturn \x0b\x0c end ",
    "no  break   and wide　  spaces  \u0085 here",
    "it's they'll 'S 12 34 café été à la",
    "a marker ▁ and ▁more, a nul \x00 and \x1c a separator",
    "日本語の文 with 🙂🦜 and \U0010ffff",
    "before <|endoftext|> after <s> <0x41>",
    "a" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *"row all original rank offset shard slot lines repeats class_id text_hash".split(),
    *"count label digest first guess score _doc_id _word _bits _maybe _lot".split(),
]


def random_words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, language: str = "aa") -> str:
    return " ".join(random_words(rng, count, language))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows, plus columns that collide with internal names."""
    return with_conflicting_columns(make_df(spark, rows, "doc_id bigint, text string"))


def write_documents(path: Path, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "file": pa.string()})
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
