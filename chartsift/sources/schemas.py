"""Explicit schema definitions. This package never infers schemas from data."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE = DateType()
INSTANT = TimestampType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns, raising ``ValueError`` on a missing column or type mismatch."""
    require_columns(df, schema)
    return df.select(schema.names)


def require_columns(df: DataFrame, schema: StructType) -> None:
    """Raise ``ValueError`` if any schema column is missing from ``df`` or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {expected} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != (expected := field.dataType.simpleString())
    ]
    if errors:
        raise ValueError("rows do not fit the table: " + "; ".join(errors))


NOTE_LEDGER = build_schema(
    note_id=LONG, patient_id=TEXT, chart_id=LONG, station=LONG, etl_date=INSTANT
)
NOTES = build_schema(NOTE_LEDGER, note_text=TEXT)
KEYWORD_LINES = build_schema(line_no=LONG, line_text=TEXT)
RULE_LINES = build_schema(rule_file=TEXT, line_no=LONG, line_text=TEXT)
TERM_CATEGORIES = build_schema(
    norm_term=TEXT, category1=TEXT, category2=TEXT, is_partial=TEXT
)
LABEL_CODES = build_schema(code_list=TEXT, code_value=TEXT, class_no=INT)
ADJUDICATIONS = build_schema(
    example_id=LONG, example_text=TEXT, adjudication=TEXT, example_set=TEXT
)
MENTIONS = build_schema(
    instance_id=TEXT,
    patient_id=TEXT,
    norm_term=TEXT,
    category1=TEXT,
    prediction=TEXT,
    probability=DOUBLE,
    snippet=TEXT,
)
PATIENTS = build_schema(
    patient_id=TEXT,
    location_city=TEXT,
    location_state=TEXT,
    location_country=TEXT,
    birth_city=TEXT,
    birth_state=TEXT,
    patient_name=TEXT,
    father_name=TEXT,
    mother_maiden_name=TEXT,
    institution_name=TEXT,
    facility_city=TEXT,
    facility_state=TEXT,
)
STRUCTURED_ORIGINS = build_schema(
    patient_id=TEXT,
    strc_broad=INT,
    strc_northreach=INT,
    strc_eastreach=INT,
    strc_islander=INT,
    strc_other=INT,
)
INSTANCE_SAVES = build_schema(
    save_id=LONG,
    instance_id=TEXT,
    annotator=TEXT,
    annotated_prediction=TEXT,
    affirmed=INT,
    annotator_comment=TEXT,
    saved_at=INSTANT,
)
PATIENT_SAVES = build_schema(
    save_id=LONG,
    patient_id=TEXT,
    instance_id=TEXT,
    assessment=TEXT,
    assessed_origin=TEXT,
    assessor_comment=TEXT,
    saved_at=INSTANT,
)
MODEL_FILES = build_schema(file_name=TEXT, content=BinaryType())

WAREHOUSE_TABLES = {
    "notes": NOTES,
    "note_ledger": NOTE_LEDGER,
    "keyword_lines": KEYWORD_LINES,
    "rule_lines": RULE_LINES,
    "term_categories": TERM_CATEGORIES,
    "label_codes": LABEL_CODES,
    "adjudications": ADJUDICATIONS,
    "mentions": MENTIONS,
    "patients": PATIENTS,
    "structured_origins": STRUCTURED_ORIGINS,
    "instance_saves": INSTANCE_SAVES,
    "patient_saves": PATIENT_SAVES,
    "model_files": MODEL_FILES,
}

TERM_MATCHES = build_schema(
    instance_id=TEXT,
    note_id=LONG,
    sent_num=INT,
    span_start=INT,
    span_end=INT,
    line_no=LONG,
    identifier=TEXT,
    matched_term=TEXT,
    norm_term=TEXT,
)
INSTANCES = build_schema(
    instance_id=TEXT,
    note_id=LONG,
    matched_term=TEXT,
    norm_term=TEXT,
    span_start=INT,
    span_end=INT,
    excluded_term=TEXT,
    excluded_category=TEXT,
    marker_context=TEXT,
    category1=TEXT,
    category2=TEXT,
    is_partial=TEXT,
)
SCORED_INSTANCES = build_schema(INSTANCES, prediction=TEXT, probability=DOUBLE)
SCORED_SNIPPETS = build_schema(
    instance_id=TEXT,
    patient_id=TEXT,
    norm_term=TEXT,
    snippet=TEXT,
    prediction=TEXT,
    probability=DOUBLE,
)
