"""Schema definitions for the input tables and the six model release tables."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from txscore.layout import CODE_COLUMNS

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_LINES_SCHEMA = _build_schema(
    line_id=LONG, folder=TEXT, file_name=TEXT, line_no=LONG, line_text=TEXT
)

SCHEMAS = {
    "card_transactions": _build_schema(
        app_id=LONG,
        transaction_number=LONG,
        **dict.fromkeys(CODE_COLUMNS, INT),
        amnt=DOUBLE,
        days_before=INT,
        hour_diff=LONG,
        file_no=INT,
    ),
    "applications": _build_schema(app_id=LONG, product=INT, flag=INT, dataset=TEXT),
    "application_lines": _LINES_SCHEMA,
    "model_scores": _build_schema(app_id=LONG, model_name=TEXT, score=DOUBLE),
    "score_lines": _LINES_SCHEMA,
    "bin_edges": _build_schema(feature=TEXT, edges=ArrayType(DOUBLE)),
    "length_buckets": _build_schema(sequence_length=LONG, padded_length=INT),
    "embedding_sizes": _build_schema(
        feature=TEXT, feature_no=INT, cardinality=INT, width=INT
    ),
    "column_lists": _build_schema(list_name=TEXT, column_names=ArrayType(TEXT)),
    "tree_models": _build_schema(
        model_name=TEXT,
        tree_no=LONG,
        splits=ArrayType(_build_schema(feature=TEXT, op=TEXT, threshold=DOUBLE)),
        leaves=ArrayType(DOUBLE),
    ),
    "network_weights": _build_schema(
        model_name=TEXT,
        tensor_name=TEXT,
        shape=ArrayType(INT),
        weights=ArrayType(FloatType()),
    ),
}


def validate_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise `SchemaError` unless `actual` has every `expected` column with the same type. Extra columns are allowed."""
    actual_types = {column.name: column.dataType.simpleString() for column in actual}
    mismatches = [
        f"{column.name} should be {column.dataType.simpleString()} but is {actual_types.get(column.name, 'missing')}"
        for column in expected
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{source}: {'; '.join(mismatches)}")


def extend_schema(
    schema: StructType, keep_cols: Sequence[str], extra_ddl: str
) -> StructType:
    """Return a schema with `keep_cols` from `schema`, followed by the columns defined in `extra_ddl`."""
    return StructType(
        [*(schema[name] for name in keep_cols), *StructType.fromDDL(extra_ddl)]
    )
