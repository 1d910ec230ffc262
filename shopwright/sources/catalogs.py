"""Read and write models as human-editable catalog files."""

from __future__ import annotations

import json
import logging
import os

from pyspark.sql import SparkSession

from shopwright.schema.documents import (
    model_to_catalog,
    catalog_to_model,
    render_er_diagram,
)
from shopwright.schema.spec import Model
from shopwright.sources.folder import Folder, Location

log = logging.getLogger(__name__)


def write_catalog(output: Folder, model: Model) -> str:
    """Write ``catalog.json`` and ``diagram.mmd``, and return the path of the former."""
    catalog = model_to_catalog(model)
    log.info(
        "found %d relationships among %d tables",
        catalog["relationship_count"],
        len(model),
    )
    output.write_text("catalog.json", json.dumps(catalog, indent=2, ensure_ascii=False))
    output.write_text("diagram.mmd", render_er_diagram(model))
    return (output / "catalog.json").path


def read_catalog(spark: SparkSession, path: Location) -> Model:
    return catalog_to_model(json.loads(Folder(spark, os.fspath(path)).read_text()))
