"""The declared constraints that drive the audits and table declarations."""

from __future__ import annotations

from playmart import schemas


def test_constraint_tables_have_their_declared_sizes():
    assert len(schemas.PRIMARY_KEYS) == 5
    assert sum(len(cols) for cols in schemas.NOT_NULL.values()) == 14
    assert len(schemas.FOREIGN_KEYS) == 5
    assert len(schemas.MAX_LENGTHS) == 16
    assert len(schemas.INT32_COLUMNS) == 2


def test_constraints_name_real_columns():
    for table, key in schemas.PRIMARY_KEYS.items():
        assert key in schemas.WAREHOUSE[table].names
    for table, cols in schemas.NOT_NULL.items():
        assert set(cols) <= set(schemas.WAREHOUSE[table].names)
    for table, col, ref_table, ref_col in schemas.FOREIGN_KEYS:
        assert col in schemas.WAREHOUSE[table].names
        assert ref_col == schemas.PRIMARY_KEYS[ref_table]
    for table, col, _ in schemas.MAX_LENGTHS:
        types = {f.name: f.dataType.simpleString() for f in schemas.WAREHOUSE[table]}
        assert types[col] == "string"
    for table, col in schemas.INT32_COLUMNS:
        assert col in schemas.WAREHOUSE[table].names


def test_feed_schemas_keep_text_fields_as_text():
    types = {f.name: f.dataType.simpleString() for f in schemas.ACTIVITY_LOG}
    assert types["length"] == "string" and types["userId"] == "string" and types["ts"] == "bigint"
    assert len(schemas.SONG_CATALOG.names) == 10 and len(schemas.ACTIVITY_LOG.names) == 18
