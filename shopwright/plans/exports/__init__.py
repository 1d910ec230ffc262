"""Track changes to the legacy database across later exports until cutover.

``later`` is the folder of the later export. If it is omitted, that export's tables are read from
the source as ``<table>_v2``.
"""

from shopwright.plans.exports.comparison import (
    compare_exports,
    validate_recovered_model,
)
from shopwright.plans.exports.mapping import recover_column_mapping
from shopwright.plans.exports.refresh import refresh_migrated_model

__all__ = [
    "recover_column_mapping",
    "compare_exports",
    "validate_recovered_model",
    "refresh_migrated_model",
]
