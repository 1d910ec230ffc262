"""Compress embeddings to a few bytes each, using product quantization in exact integer arithmetic.

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest
centroid in its codebook (Jégou et al., "Product Quantization for Nearest Neighbor Search", 2011).
Codebooks are trained on all vectors. Tasks find nearest centroids with a tree index and return only
partial sums, so vectors are never shuffled. Integer sums are exact regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import sha256
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    col,
    forall,
    lit,
    when,
)

from shopwright.functions.sql import aliased_columns
from shopwright.llm.arrays import lengths_to_offsets
from shopwright.llm.gnat import Gnat
from shopwright.llm.tasks import Batches, map_batches, ship_library

_ENCODED_SCHEMA = "struct<code: binary, error: long>"
_MAX_CODEBOOK_SIZE = 256
_TOTALS_SCHEMA = "part long, entry long, totals array<long>"


@dataclass(frozen=True)
class Codebooks:
    """``entries[p, e]`` is centroid ``e`` for subvector ``p``, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    @property
    def sha256(self) -> str:
        """The digest of all components in order, as comma-separated decimal numbers."""
        return sha256(",".join(map(str, self.entries.flat)).encode()).hexdigest()

    def encode(self, embedding: Column | str) -> Column:
        """Encode a vector as a struct of ``code`` (one byte per subvector) and squared ``error``.

        The result is null for vectors that :func:`filter_finite_vectors` would drop, and for every
        row if the codebooks are empty.
        """
        if not self.entries.size:
            return lit(None).cast(_ENCODED_SCHEMA)
        ship_library(SparkSession.active())

        def encode_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for _, centroid_ids, sq_distances in self._assignments(arrays):
                codes = pa.array(
                    map(bytes, centroid_ids.T.astype(np.uint8)), pa.binary()
                )
                yield pa.record_batch(
                    {"code": codes, "error": sq_distances.sum(0)}
                ).to_struct_array()

        vector = col(embedding) if isinstance(embedding, str) else embedding
        # Spark evaluates a Python UDF on every row, even inside F.when, so replace invalid input.
        safe_vector = when(_is_finite(vector), vector).otherwise(array())
        return when(
            _is_finite(vector), arrow_udf(encode_batches, _ENCODED_SCHEMA)(safe_vector)
        )

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the approximate vector from a code, or return null for a null code."""
        ship_library(SparkSession.active())
        n_subvectors, _, subvector_dim = self.entries.shape

        def decode_batch(codes: pa.Array) -> pa.Array:
            non_null_codes = codes.drop_null().to_pylist()
            null_mask = codes.is_null()
            if any(len(code_bytes) != n_subvectors for code_bytes in non_null_codes):
                raise ValueError(
                    f"the codes of these codebooks have {n_subvectors} bytes"
                )
            centroid_ids = np.frombuffer(b"".join(non_null_codes), np.uint8).reshape(
                -1, n_subvectors
            )
            values = (
                self.entries[np.arange(n_subvectors), centroid_ids].ravel() / self.scale
            )
            offsets = lengths_to_offsets(
                np.where(null_mask, 0, n_subvectors * subvector_dim)
            )
            return pa.ListArray.from_arrays(offsets, values, mask=null_mask)

        return arrow_udf(decode_batch, "array<double>")(code)

    def refined(self, vectors: DataFrame) -> Codebooks:
        """Run one k-means step, updating each non-empty cluster's centroid to its floored mean."""
        partial_totals = map_batches(
            vectors.select("embedding"), self._totals, _TOTALS_SCHEMA
        )
        exploded_df = partial_totals.selectExpr(
            "part", "entry", "posexplode(totals) AS (place, total)"
        )
        exact_sum = aliased_columns(total="sum(CAST(total AS decimal(38, 0)))")
        totals_df = exploded_df.groupBy("part", "entry", "place").agg(*exact_sum)
        n_subvectors, n_centroids, subvector_dim = self.entries.shape
        totals = np.zeros((n_subvectors, n_centroids, subvector_dim + 1), object)
        for *index, total in totals_df.collect():
            totals[*index] = int(total)
        sums, counts = totals[..., :-1], totals[..., -1:]
        means = np.where(counts > 0, sums // np.maximum(counts, 1), self.entries)
        return replace(self, entries=means.astype(np.int64))

    def _totals(self, batches: Batches) -> Batches:
        """Yield the component sums, then the count, for each non-empty cluster in a partition."""
        n_subvectors, n_centroids, subvector_dim = self.entries.shape
        totals = np.zeros((n_subvectors, n_centroids, subvector_dim + 1), np.int64)
        for subvectors, centroid_ids, _ in self._assignments(
            batch["embedding"] for batch in batches
        ):
            with_counts = np.pad(
                subvectors, ((0, 0), (0, 0), (0, 1)), constant_values=1
            )
            np.add.at(
                totals, (np.arange(n_subvectors)[:, None], centroid_ids), with_counts
            )
        part, entry = np.nonzero(totals[..., -1])
        non_empty_totals = pa.array(list(totals[part, entry]), pa.list_(pa.int64()))
        yield pa.record_batch(
            {"part": part, "entry": entry, "totals": non_empty_totals}
        )

    def _assignments(
        self, arrays: Iterator[pa.Array]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield subvectors, nearest centroid ids and squared distances, by subspace and vector."""
        trees: list[Gnat] = []
        for vectors in arrays:
            trees = trees or [Gnat(codebook) for codebook in self.entries]
            subvectors = _cut(
                vectors, len(self.entries), self.entries.shape[2], self.scale
            )
            centroid_ids, sq_distances = zip(
                *(tree.nearest(queries) for tree, queries in zip(trees, subvectors))
            )
            yield subvectors, np.array(centroid_ids), np.array(sq_distances)


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return rows whose ``embedding`` is non-null and has no null, infinite or NaN components."""
    return embeddings.filter(_is_finite(col("embedding")))


def train_codebooks(
    embeddings: DataFrame,
    parts: int = 4,
    n_centroids: int = 256,
    passes: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Train codebooks by running k-means on all rows kept by :func:`filter_finite_vectors`.

    Each component ``x`` is quantized to ``floor(scale * x)``. Centroids are initialized from the
    vectors with the lowest ``vec_id`` (nulls last), with ties broken by vector. Distance ties go to
    the first centroid, and the centroid of an empty cluster is left unchanged.

    Duplicate rows are all counted, and other columns are ignored. Fewer than ``n_centroids`` vectors
    produce smaller codebooks, and empty input produces empty ones. Vectors are zero-padded to the
    maximum length, rounded up to a multiple of ``parts``. The job fails if components are large
    enough for the squared error to overflow 64 bits; use a lower ``scale`` in that case.
    """
    if parts < 1 or not 1 <= n_centroids <= _MAX_CODEBOOK_SIZE:
        raise ValueError(
            f"there must be a part, and 1 to {_MAX_CODEBOOK_SIZE} entries for each"
        )
    vectors = filter_finite_vectors(embeddings).select("vec_id", "embedding")
    (max_dim,) = vectors.agg(
        *aliased_columns(longest="coalesce(max(size(embedding)), 0)")
    ).first()
    seeds = (
        vectors.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(n_centroids)
        .toArrow()
    )
    subvector_dim = max(ceil(max_dim / parts), 1)
    codebooks = Codebooks(
        _cut(seeds["embedding"].combine_chunks(), parts, subvector_dim, scale), scale
    )
    for _ in range(passes if len(seeds) else 0):
        codebooks = codebooks.refined(vectors)
    return codebooks


def _is_finite(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x) < inf)


def _cut(
    vectors: pa.ListArray, n_subvectors: int, subvector_dim: int, scale: int
) -> np.ndarray:
    """Quantize vectors to integers and split them into shape (subspace, vector, component)."""
    dim = n_subvectors * subvector_dim
    values = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    if abs(values).max(initial=0) >= (2**61 / dim) ** 0.5:
        raise OverflowError(f"some components are too large for a scale of {scale}")
    lengths = pc.list_value_length(vectors).to_numpy()
    if lengths.max(initial=0) > dim:
        raise ValueError(f"the codebooks are for vectors of at most {dim} components")
    padded = np.zeros((len(vectors), dim), np.int64)
    padded[np.arange(dim) < lengths[:, None]] = values
    return (
        padded.reshape(len(vectors), n_subvectors, subvector_dim)
        .transpose(1, 0, 2)
        .copy()
    )
