"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id size score target copies band lot document row fingerprint first label measures kept shard place payload "
    "digest original ids block sections name task rank position expected before source_key in_target home probes "
    "list cell window part component_id n_links is_anchor"
).split()

_SYLLABLES = "ba ke li mo nu ra se ti vo zu an er".split()


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a small DataFrame through Arrow so that no Python worker is needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(f"own {name}")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, words: int) -> str:
    """Generate sentences and lines of random pseudo-words, varied enough that 5-grams do not repeat."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "two Words",
    "  spaces   before, between and after  ",
    "ends with a space ",
    "\n\nlines\n\n\n and\r\nbreaks\n",
    "no break em space unit\x1fseparator next\x85line zero\x00byte",
    "ÀÉÎ İstanbul ΣΊΣΥΦΟΣ straße ﬁ é ́e",
    "𠀋𠀋 日本語のテキスト 👩‍👩‍👧 �",
    "literal ▁marker▁ ▁▁ and <s> </s> <unk> <0x41> <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "it's 12,345.67 #*$%&|<> they'll've",
    " " * 40 + "deep indent" + " " * 17,
    "x" * 3000,
    "again " * 300,
]

# All edge-case texts, generated prose, a very long text, duplicate rows, an ID with two texts, and null IDs.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((100 + seed, prose(seed, 20 + 15 * seed)) for seed in range(12)),
    (2**62 + 1, prose(50, 60_000)),
    *[(-7, prose(51, 30))] * 3,
    (200, prose(52, 30)),
    (200, prose(53, 30)),
    (None, prose(54, 30)),
    (None, None),
]
