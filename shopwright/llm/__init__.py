"""Operators that turn raw documents into training data for language models.

Operators work on DataFrames, and :mod:`shopwright.llm.jobs` applies them to a directory of tables.
Nothing else in the library depends on this package.

=================  ==========================================
Operator           Dependencies
=================  ==========================================
warc               files
language           calibration
quality            random_indexing, calibration, descent
toxicity           voters, label_model, terms, descent
licenses           license_templates
simhash            operators.components
embeddings         embedding_shards, hnsw, operators.components
decontamination    edit_distance
bpe                tokenizing
byte_bpe           perfect_hash, byte_merges
token_records      tokenizing, files
fill_in_middle
vector_codes       gnat
=================  ==========================================

``tasks``, ``words`` and ``arrays`` provide shared utilities.

Unless documented otherwise, document operators read only ``doc_id`` and ``text``, so other columns
can have any name. They treat null text as empty, never truncate text, apply no special handling to
a null or duplicate ``doc_id``, and return empty output for empty input.
"""
