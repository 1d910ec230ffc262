"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

One task builds each shard's graph, audits its recall and writes it to shared storage. Search tasks
then load a graph and stream query shards through it. Links are symmetric, so the shards form a ring
and each is queried only by the half that follows it, which covers every vector pair once. Tasks
emit link counts and local components instead of pairs, and the components are merged globally.
"""

from __future__ import annotations

from functools import partial
from math import ceil, sqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopwright.functions.sql import aliased_columns
from shopwright.llm.embedding_shards import ShardLinks, SearchSettings, Shard
from shopwright.llm.files import create_file, open_file, create_scratch_folder
from shopwright.llm.tasks import Batches, map_batches, iter_rows, ship_library
from shopwright.operators.components import find_component_roots
from shopwright.runtime import materialize

_SEARCH_RESULT_SCHEMA = """left string, right string, beam long, recall double,
    linked array<struct<vec_id: long, n_links: long, anchor: long>>"""
_MAX_SHARDS_PER_TASK = 16
_VALID_VECTOR_FILTER = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> abs(x) < double('inf'))"""


class NearDuplicates(NamedTuple):
    """Near-duplicate ``groups``, plus ``audits`` with the beam width and recall per shard pair."""

    groups: DataFrame
    audits: DataFrame


def group_by_embedding(
    embeddings: DataFrame,
    settings: SearchSettings = SearchSettings(),
    shard_values: int = 1 << 22,
) -> NearDuplicates:
    """Group near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Two vectors are linked if the search finds them and their double-precision cosine similarity
    meets the threshold. ``component_id`` is the minimum id in the connected component, and that
    vector is kept.

    Null, empty and zero vectors, and those containing a null or non-finite value, have no links.
    Vectors of different dimensions never link to each other. Duplicate ids are deduplicated by
    taking the maximum embedding. Rows with a null id collapse into one row with no links and no
    component. Other columns are ignored, and empty input produces empty output.

    Each shard holds up to roughly ``shard_values`` floats, and each task holds two shards. The
    number of searches is quadratic in the shard count, so make shards as large as memory allows.
    """
    vectors = embeddings.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        *aliased_columns(embedding="CAST(max(embedding) AS array<double>)")
    )
    n_rows, n_values = embeddings.selectExpr(
        "count(*)", "sum(greatest(size(embedding), 0))"
    ).first()
    n_cores = embeddings.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        ceil((n_values or 0) / shard_values), min(ceil(sqrt(2 * n_cores)), n_rows), 1
    )
    shards = _build_shards(vectors.filter(_VALID_VECTOR_FILTER), n_shards, settings)
    tasks = _plan_search_tasks(shards, n_shards, n_cores)
    results = materialize(
        map_batches(tasks, partial(_search_shards, settings), _SEARCH_RESULT_SCHEMA),
        "searches",
    )

    linked = results.selectExpr("inline(linked)")
    counts = linked.groupBy("vec_id").agg(*aliased_columns(n_links="sum(n_links)"))
    roots = find_component_roots(linked.select("vec_id", "anchor")).toDF(
        "vec_id", "root"
    )
    groups = (
        vectors.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(roots, "vec_id", "left")
    )
    groups = groups.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "root IS NULL AS kept",
    )
    return NearDuplicates(groups, results.drop("linked"))


def _build_shards(
    vectors: DataFrame, n_shards: int, settings: SearchSettings
) -> DataFrame:
    """Hash-partition the vectors by id and write an index file for each shard.

    Returns one row per shard with ``length`` (the vector dimension), ``shard`` and ``file``.
    """
    uri = create_scratch_folder(vectors.sparkSession, "graphs").uri
    ship_library(vectors.sparkSession)

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        dim, shard_id = (scalar.as_py() for scalar in key)
        values = table["embedding"].combine_chunks().flatten().to_numpy()
        shard = Shard.build(
            table["vec_id"].to_numpy(), values.reshape(-1, dim), settings
        )
        file = f"{uri}/{dim}-{shard_id}.npz"
        with create_file(file) as stream:
            stream.write(shard.to_bytes())
        return pa.table({"length": [dim], "shard": [shard_id], "file": [file]})

    shard_expr = f"pmod(xxhash64(vec_id), {n_shards}) AS shard"
    sharded = vectors.selectExpr("*", "size(embedding) AS length", shard_expr)
    # Use more partitions than shards so that a task rarely has to build more than one.
    grouped = sharded.repartition(4 * n_shards, "length", "shard").groupBy(
        "length", "shard"
    )
    return materialize(
        grouped.applyInArrow(build_shard, "length long, shard long, file string"),
        "shards",
    )


def _plan_search_tasks(shards: DataFrame, n_shards: int, n_cores: int) -> DataFrame:
    """Return one row per task: the index shard file (``right``) and query files (``lefts``)."""
    n_pairs = n_shards * (n_shards + 1) // 2
    pairs_per_task = min(ceil(n_pairs / (4 * n_cores)), _MAX_SHARDS_PER_TASK)
    shard_pairs = (
        shards.selectExpr("*", f"explode(sequence(0, {n_shards // 2})) AS step")
        .filter(f"2 * step < {n_shards} OR shard < step")
        .selectExpr(
            "length", f"(shard + step) % {n_shards} AS shard", "file AS right", "step"
        )
    )
    return (
        shard_pairs.join(shards, ["length", "shard"])
        .groupBy("right", *aliased_columns(turn=f"step div {pairs_per_task}"))
        .agg(*aliased_columns(lefts="sort_array(collect_list(file))"))
        .repartition(n_pairs // pairs_per_task)
    )


def _search_shards(settings: SearchSettings, batches: Batches) -> Batches:
    for task in iter_rows(batches):
        index = _load_shard(task["right"])
        for file in task["lefts"]:
            links = ShardLinks(
                index if file == task["right"] else _load_shard(file), index, settings
            )
            field_names = ["vec_id", "n_links", "anchor"]
            linked = pa.StructArray.from_arrays(links.linked_vectors(), field_names)
            audit = dict(
                left=file, right=task["right"], beam=links.beam, recall=links.recall
            )
            linked_column = pa.ListArray.from_arrays([0, len(linked)], linked)
            yield pa.RecordBatch.from_pylist([audit]).append_column(
                "linked", linked_column
            )


def _load_shard(file: str) -> Shard:
    with open_file(file) as stream:
        return Shard.from_bytes(stream.read())
