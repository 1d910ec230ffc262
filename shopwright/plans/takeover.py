"""The whole takeover of the legacy database, from export to published reports."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopwright.plans.discovery import extract_catalog
from shopwright.plans.loading.batches import load_batches, read_post_load_row_counts
from shopwright.plans.migration import create_normalized_schema, migrate_model
from shopwright.plans.reports import publish_reports
from shopwright.plans.storage import create_legacy_store
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import Source

log = logging.getLogger(__name__)


def full_cycle(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Store the export, load the feed, extract the catalog, migrate, and publish the reports.

    The target gets the folders ``legacy``, ``catalog``, ``normalized`` and ``reports``. A stage is
    finished once its result is in ``stages``. Started again, the job resumes at the first one that
    isn't; every stage can safely be repeated. Returns each legacy table's rows as exported, as
    added by the load, and as migrated.
    """
    out = prepare_output_folder(spark, target, "takeover", source)
    legacy = (out / "legacy").path
    normalized = (out / "normalized").path
    finished = out / "stages"

    def run(
        job: Callable[..., DataFrame], reads: Source, writes: str, **options: object
    ) -> None:
        if finished.has(job.__name__):
            log.info("%s has already finished", job.__name__)
        else:
            finished.write(job.__name__, job(spark, reads, writes, **options))

    loaded_earlier = finished.has(load_batches.__name__)
    run(create_legacy_store, source, legacy)
    run(load_batches, source, legacy)
    # A load ends by counting its tables. After a stop the store may have changed since.
    row_counts = None if loaded_earlier else read_post_load_row_counts(out / "legacy")
    run(extract_catalog, legacy, (out / "catalog").path)
    run(create_normalized_schema, legacy, normalized)
    run(migrate_model, legacy, normalized, row_counts=row_counts)
    run(publish_reports, legacy, (out / "reports").path)

    # Both counts are of written tables: the first before the load, the second after it.
    exported = finished.read(create_legacy_store.__name__)
    migrated = finished.read(migrate_model.__name__)
    return exported.join(migrated, "table_name").selectExpr(
        "table_name",
        "row_count AS exported_rows",
        "input_rows - row_count AS appended_rows",
        "written AS normalized_rows",
    )
