"""Row-level change detection between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from shopwright.functions.sql import matching_labels, aliased_columns, quote
from shopwright.operators.frames import union_all

INSERTED = "inserted"
CHANGED = "changed"
DELETED = "deleted"
UNCHANGED = "unchanged"

_IDS_PER_BLOCK = 8


def compare_rows(
    old_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the ``old`` and ``new`` row, ``changed_columns`` and ``change`` type for each key.

    Comparison is exact and null-safe. The key is assumed unique on both sides, so the single join
    has no skew, and tables bucketed by the key need no shuffle.
    """
    quoted_keys = list(map(quote, key_columns))
    row_struct = f"struct({', '.join(map(quote, old_df.columns))})"
    changed_columns = matching_labels(
        {c: f"NOT old.{quote(c)} <=> new.{quote(c)}" for c in old_df.columns}
    )
    return (
        old_df.selectExpr(*quoted_keys, f"{row_struct} AS old")
        .join(
            new_df.selectExpr(*quoted_keys, f"{row_struct} AS new"),
            list(key_columns),
            "full",
        )
        .selectExpr(
            "*",
            f"IF(old != new, {changed_columns}, NULL) AS changed_columns",
            f"""CASE WHEN old IS NULL THEN '{INSERTED}'
                     WHEN new IS NULL THEN '{DELETED}'
                     WHEN old != new THEN '{CHANGED}'
                     ELSE '{UNCHANGED}' END AS change""",
        )
    )


def find_changed_keys(
    old_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the keys whose values or row counts differ. Only keys and hashes are shuffled."""
    quoted_keys = list(map(quote, key_columns))
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent column.
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in map(quote, old_df.columns)
    )
    hashed_dfs = [
        df.selectExpr(
            *quoted_keys, f"xxhash64({hash_inputs}) AS _hash", f"{sign} AS _sign"
        )
        for df, sign in ((old_df, -1), (new_df, 1))
    ]
    hashes_df = union_all(hashed_dfs)
    if len(quoted_keys) == 1 and isinstance(hashes_df.schema[0].dataType, IntegralType):
        return _find_checksum_mismatches(hashes_df, quoted_keys[0])
    net_counts_df = hashes_df.groupBy(*quoted_keys, "_hash").agg(
        *aliased_columns(_balance="sum(_sign)")
    )
    return net_counts_df.filter("_balance != 0").select(*quoted_keys).distinct()


def _find_checksum_mismatches(hashes_df: DataFrame, key_column: str) -> DataFrame:
    """Return the IDs, including null, whose signed hashes do not sum to zero.

    Adjacent IDs share one row of checksums, so sequential IDs produce few groups to store and
    shuffle. Hashes are summed as two 32-bit halves, which allows two billion rows per ID without
    overflow.
    """
    hash_halves = {
        "high": "shiftright(_hash, 32) * _sign",
        "low": "(_hash & 4294967295) * _sign",
    }
    offsets = range(_IDS_PER_BLOCK)
    position_columns = aliased_columns(
        block=f"bigint({key_column}) & -{_IDS_PER_BLOCK}",
        place=f"coalesce({key_column} & {_IDS_PER_BLOCK - 1}, 0)",
    )
    checksums = {
        f"{half}_{offset}": f"sum(IF(place = {offset}, {half}, 0))"
        for offset in offsets
        for half in hash_halves
    }
    mismatch_flags = ", ".join(
        f"high_{offset} != 0 OR low_{offset} != 0" for offset in offsets
    )
    return (
        hashes_df.select(*position_columns, *aliased_columns(**hash_halves))
        .groupBy("block")
        .agg(*aliased_columns(**checksums))
        .selectExpr("block", f"posexplode(array({mismatch_flags})) AS (place, differs)")
        .filter("differs")
        .selectExpr(f"CAST(block + place AS {hashes_df.dtypes[0][1]}) AS {key_column}")
    )
