"""Small synthetic corpora and reference implementations for the operator tests."""

from __future__ import annotations

import random
import shutil
from collections.abc import Hashable, Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shopwright.llm.corpus import held_out
from shopwright.runtime import inline_table

# Column names the operators create, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """fingerprint text_hash key row label votes score matches start token_ids count kept
    content body original length shard first component_id place bag terms n form cuts output
    encoded decoded code coded error part entry totals"""

_SYLLABLES = {
    "aa": "ta ka ma na ra sa li mi ko to",
    "bb": "sch ung ber ein ach zu gen lich ür ße",
    "cc": "ция ов на ка ро ли те мы да же",
}


def generate_text(seed: int, n_words: int = 80, language: str = "aa") -> str:
    """Generate reproducible random text in a synthetic language."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[language].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "12 345 ?!"),
    (5, "one"),
    (6, generate_text(6)),
    (6, generate_text(6)),
    (7, generate_text(7)),
    (7, generate_text(8)),
    (None, generate_text(9)),
    (-(2**62), "Ünï\0cödé \x01 🙂 ΑΣ İ é 漢字 <|endoftext|>it's\x1c "),
    (2**62, generate_text(10, 400_000)),
    (11, "ab" * 20_000),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS.split(), "a.b")}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with operator columns."""
    return with_conflicting_columns(
        inline_table(spark, rows, "doc_id long, text string")
    ).coalesce(3)


def flip_held_out_labels(
    spark: SparkSession, source_dir: str, output_dir: Path
) -> Path:
    """Copy the documents and labels to output_dir, flipping every held-out label."""
    shutil.copy(f"{source_dir}/documents.parquet", output_dir)
    flipped = {
        name: F.abs(col(name) - held_out().cast("int")) for name in ("quality", "toxic")
    }
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    labels.withColumns(flipped).write.parquet(str(output_dir / "labels.parquet"))
    return output_dir


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
