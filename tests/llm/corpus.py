"""Small test corpora. All texts, including the malformed and low-quality ones, are synthetic."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from airshed.llm.tables import SCHEMAS
from airshed.session import create_small_df

SYLLABLES = {
    "en": "th er on an re he in ed ing tion wh sh".split(),
    "de": "en ch ei sch ung keit ge ver ü ö ß tz".split(),
    "fr": "é è le ou ai que ment eau eux ç oi ier".split(),
    "ru": "ст но то на ен ов ни ра во ко ая ый".split(),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "12345 678",
    "É É\u00a0É \u2003É İ K",
    "a\x00b \x1c c\x85d",
    "日本語のテキストです。",
    "🙂 🙂🙂 x",
    "line\r\nline\r\n\nline\n",
    "x" * 5_000,
)

# Column names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "Size",
    "lot",
    "block",
    "position",
    "positions",
    "epoch",
    "target",
    "key",
    "document",
    "lines",
    "dropped",
    "fingerprint",
    "least",
    "count",
    "label",
    "draw",
    "score",
    "kept",
    "n_words",
    "clean_text",
    "n_tokens",
    "token_ids",
    "host",
    "path",
    "rule",
    "bins",
    "entries",
    "_salt",
    "pos",
    "col",
    "a.b",
    "with `tick",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def generate_prose(seed: int, n_words: int = 60, lang: str = "en") -> str:
    """Generate sentences of synthetic words, two sentences per line."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 2]) for start in range(0, len(sentences), 2)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples. The last two fields are optional."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_small_df(
        spark, [(*row, len(row[1] or "")) for row in padded_rows], SCHEMAS["documents"]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMN_NAMES`` as map columns, which cannot be compared or hashed."""
    sentinel_map = create_map(lit("own"), lit(1))
    return df.select(
        "*",
        *(
            sentinel_map.alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns into a multiset of rows for order-independent comparison."""
    return Counter(tuple(row) for row in df.select(*columns).collect())
