"""Fill-in-the-middle (FIM) transformation for training autoregressive models to infill text.

The transformation is from Bavarian et al., "Efficient Training of Language Models to Fill in the
Middle" (2022). A text is split at two token boundaries, and the middle span is moved to the end.

The ``regex`` library captures every repetition of a group, so one full match of ``(unit)*`` gives
the end offset of every token, and from those the token count and both split points. The Python UDF
returns only these three numbers; Spark generates the random values and concatenates the spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, conv, lit, sha2, substr, when

from shopwright.llm.tasks import ship_library, sanitize_text

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
# Matches a word with its leading ASCII whitespace, or the trailing whitespace of a text.
WORD_UNIT_PATTERN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"

_SPLIT_POINTS_SCHEMA = "struct<n: long, first: long, second: long>"
_SPLIT_POINTS_TYPE = pa.struct(
    {"n": pa.int64(), "first": pa.int64(), "second": pa.int64()}
)


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the three spans. None may overlap another or itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        for (i, sentinel), (j, other) in product(enumerate(self), repeat=2):
            overlaps = any(
                other.startswith(sentinel[start:]) for start in range(1, len(sentinel))
            )
            if overlaps or (i != j and sentinel in other):
                raise ValueError(
                    f"the sentinels {sentinel!r} and {other!r} could be confused"
                )

    def __iter__(self) -> Iterator[str]:
        return iter((self.prefix, self.suffix, self.middle))


def fill_in_middle(
    docs: DataFrame,
    seed: int = 42,
    percent: int = 50,
    suffix_first_percent: int = 80,
    sentinels: Sentinels = Sentinels(),
    unit: str = WORD_UNIT_PATTERN,
) -> DataFrame:
    """Apply the FIM transformation to ``percent`` percent of the documents.

    Returns ``doc_id``, the token count ``n``, ``form``, ``output`` and the span lengths
    ``prefix_chars`` and ``middle_chars`` (in code points) for every input row.

    ``suffix_first_percent`` of the transformed texts start with the suffix. Split points and form
    are derived from the SHA-256 of the seed and id, so they are deterministic across reruns, task
    retries and duplicate rows. The split points may coincide, leaving the middle empty. Matches of
    the ``unit`` regex must cover every text completely.

    A text stays plain, with null lengths, if it is null or empty, contains a sentinel or has a null
    id. Long texts are not truncated and need about 200 bytes of memory per token. Other columns are
    ignored, empty input produces empty output, and there is no shuffle.
    """
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    draws = [conv(digest.substr(1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    text = col("text")

    use_fim = (text != "") & (draws[2] % 100 < percent)
    for sentinel in sentinels:
        use_fim &= ~text.contains(sentinel)
    fim_form = when(draws[3] % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(
        PREFIX_FIRST
    )
    with_splits = texts.withColumns(
        {
            "form": when(use_fim, fim_form).otherwise(PLAIN),
            "cuts": _cuts(text, draws[:2], unit),
        }
    )

    form = col("form")
    mid_start = col("cuts.first")
    mid_end = col("cuts.second")
    prefix = concat(lit(sentinels.prefix), substr(text, lit(1), mid_start))
    middle = concat(
        lit(sentinels.middle), substr(text, mid_start + 1, mid_end - mid_start)
    )
    suffix = concat(lit(sentinels.suffix), substr(text, mid_end + 1))
    output = (
        when(form == PREFIX_FIRST, concat(prefix, suffix, middle))
        .when(form == SUFFIX_FIRST, concat(suffix, prefix, middle))
        .otherwise(text)
    )
    return with_splits.select(
        "doc_id",
        "cuts.n",
        "form",
        when(form != PLAIN, mid_start).alias("prefix_chars"),
        when(form != PLAIN, mid_end - mid_start).alias("middle_chars"),
        output.alias("output"),
    )


def restore(output: Column, form: Column, sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the original text from the ``output`` of :func:`fill_in_middle`."""

    def split_part(text: Column, delimiter: str, part_num: int) -> Column:
        return F.split_part(text, lit(delimiter), lit(part_num))

    def extract_between(start: str, end: str) -> Column:
        return split_part(
            split_part(split_part(output, sentinels.middle, 1), start, 2), end, 1
        )

    prefix = extract_between(sentinels.prefix, sentinels.suffix)
    suffix = extract_between(sentinels.suffix, sentinels.prefix)
    restored = concat(prefix, split_part(output, sentinels.middle, 2), suffix)
    return when(form == PLAIN, output).otherwise(restored)


def _cuts(text: Column, draws: list[Column], unit: str) -> Column:
    """Return the token count and two split offsets (in code points) chosen by the random draws."""
    ship_library(SparkSession.active())
    # The atomic group and possessive quantifier prevent backtracking, as in a left-to-right scan.
    token_pattern = regex.compile(f"((?>{unit}))*+")

    def find_splits(
        document: pa.Scalar, *row_draws: int | None
    ) -> tuple[int, int, int]:
        if not (match := token_pattern.fullmatch(document.as_py())):
            raise ValueError(f"the unit {unit} does not cover every text")
        ends = [0, *match.ends(1)]
        return len(ends) - 1, *sorted(
            ends[(draw or 0) % len(ends)] for draw in row_draws
        )

    def find_splits_batch(
        texts: pa.Array, draws_a: pa.Array, draws_b: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(find_splits, texts, draws_a.to_pylist(), draws_b.to_pylist()),
            _SPLIT_POINTS_TYPE,
        )

    return arrow_udf(find_splits_batch, _SPLIT_POINTS_SCHEMA)(text, *draws)
