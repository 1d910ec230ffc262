"""Overlaps of numeric columns, from exact histograms that hold neighbouring values in one row.

Ids and amounts tend to lie close together, so counting them where they are read leaves far fewer
rows to shuffle than there are cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType, IntegralType

from shopwright.functions.sql import named
from shopwright.operators.partitioning import partitions_for
from shopwright.operators.stacking import ColumnSet, Tables, session_of, stack

_BLOCK_BITS = 4
_PLACES = range(1 << _BLOCK_BITS)
_MIN_CELLS_PER_BLOCK = 8
_BIGINT_DIGITS = 18


def paired_numbers(
    tables: Tables, own: Sequence[ColumnSet], others: Sequence[ColumnSet]
) -> dict[tuple[ColumnSet, ColumnSet], int] | None:
    """The rows that each own column can pair off with each other one that it shares a value with.

    All columns have one type. The result is None if that is no exact number, or if the values are
    too scattered for histograms to pay off. A sketch judges that, and affects no count.
    """
    if (
        number := _as_integer(tables[own[0].table].schema[own[0].name].dataType)
    ) is None:
        return None
    position = named(
        block=f"shiftright({number}, {_BLOCK_BITS})", at=f"{number} & {_PLACES[-1]}"
    )

    def placed(columns: Sequence[ColumnSet]) -> DataFrame:
        return stack(tables, columns).select("set_id", *position)

    sizes = "count(*)", "approx_count_distinct(xxhash64(set_id, block))"
    cells, blocks = placed([*own, *others]).selectExpr(*sizes).first()
    if cells < _MIN_CELLS_PER_BLOCK * blocks:
        return None
    partitions = partitions_for(session_of(tables), blocks)

    def histogram(columns: Sequence[ColumnSet]) -> DataFrame:
        counts = named(**{f"rows_{at}": f"count_if(at = {at})" for at in _PLACES})
        counted = placed(columns).groupBy("set_id", "block").agg(*counts)
        return counted.repartition(partitions, "block") if partitions else counted

    paired = " + ".join(f"least(own.rows_{at}, other.rows_{at})" for at in _PLACES)
    measured = (
        histogram(own)
        .alias("own")
        .join(histogram(others).alias("other").hint("merge"), "block")
        .groupBy("own.set_id", "other.set_id")
        .agg(*named(paired=f"sum({paired})"))
    )
    return {(own[a], others[b]): rows for a, b, rows in measured.collect() if rows}


def _as_integer(kind: DataType) -> str | None:
    """A stacked value of the type as a bigint that stands for no other value, if there is one."""
    if isinstance(kind, IntegralType):
        return "integer_0"
    if isinstance(kind, DecimalType) and kind.precision <= _BIGINT_DIGITS:
        return f"bigint(decimal_0 * {10**kind.scale}BD)"
    return None
