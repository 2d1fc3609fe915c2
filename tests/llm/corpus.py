"""Small test corpora. All texts are synthetic."""

import os
import re
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chattally.llm.bpe import DEFAULT_FILE
from chattally.sources.dataset import table_path
from tests.support import create_df, write_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, source string",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row line lines cuts site words size start score length piece item count a.b".split()

_SYLLABLES = "th er on an ré he in ed nd ha at çen es of or nt ea ti ßo it".split()


def prose(seed: int, num_words: int) -> str:
    """Generate text from random pseudo-words; different seeds share almost no word bigrams."""
    rng = Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def replace_words(text: str, positions) -> str:
    """Replace the words at the given positions with new words."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ``A-Z``."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


EDGE_CASE_ROWS = [
    (1, prose(1, 40), "a"),
    (2, None, "a"),
    (3, "", None),
    (4, " \t\r\n\x0b\f", "b"),
    (5, "One", "b"),
    (6, "It's  <|endoftext|>日本語 \U0001f600 x\x00y \x85 Éa\r\n\nWE'LL see ", "c"),
    (7, prose(7, 30_000), "c"),
    (8, prose(8, 12), "d"),
    (8, prose(8, 12), "d"),
    (None, prose(9, 20), None),
    (-(2**63), prose(1, 40), "e"),
    (2**63 - 1, f"{prose(1, 20)} {prose(10, 20)}", "e"),
]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build documents from ``(id, text[, source])`` rows, adding columns to test name collisions."""
    docs = create_df(spark, SCHEMAS["documents"], [(*row, None)[:3] for row in rows])
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write a corpus folder; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(table_path(str(folder), name), schema, tables.get(name, []))
    return str(folder)


def get_tokenizer_path(name: str = DEFAULT_FILE) -> str:
    """Return the path of a public tokenizer file."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


REFERENCE_TOKENIZER = Tokenizer.from_file(get_tokenizer_path())


def reference_token_ids(text: str | None) -> list[int]:
    """Return the token ids produced by the ``tokenizers`` library."""
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids
