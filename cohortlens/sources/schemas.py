"""Schema definitions for the source tables.

Columns named ``date_*`` are day offsets from the start of the course and may be negative.
Timestamps are timezone-naive and represent UTC.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

_COURSE_KEY_FIELDS = {"code_module": "string", "code_presentation": "string"}
_ENROLMENT_KEY_FIELDS = {**_COURSE_KEY_FIELDS, "id_student": "bigint"}
_EXPORT_LINES_SCHEMA = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

# Fields of a raw click record, before the ingestion timestamp is added.
CLICK_FILE_FIELDS = {
    **_ENROLMENT_KEY_FIELDS,
    "id_site": "bigint",
    "date_clicked": "int",
    "sum_click": "int",
}

SCHEMAS: Mapping[str, Schema] = {
    "courses": {
        **_COURSE_KEY_FIELDS,
        "module_presentation_length": "int",
        "start_date": "date",
    },
    "assessments": {
        "id_assessment": "bigint",
        **_COURSE_KEY_FIELDS,
        "assessment_type": "string",
        "date_due": "int",
        "weight": "double",
    },
    "vle": {
        "id_site": "bigint",
        **_COURSE_KEY_FIELDS,
        "activity_type": "string",
        "week_from": "int",
        "week_to": "int",
        "site_title": "string",
    },
    "student_info": {
        **_ENROLMENT_KEY_FIELDS,
        "gender": "string",
        "region": "string",
        "highest_education": "string",
        "imd_band": "string",
        "age_band": "string",
        "num_of_prev_attempts": "int",
        "studied_credits": "int",
        "disability": "string",
        "final_result": "string",
    },
    "student_registration": {
        **_ENROLMENT_KEY_FIELDS,
        "date_registration": "int",
        "date_unregistration": "int",
    },
    "student_assessment": {
        "id_assessment": "bigint",
        "id_student": "bigint",
        "date_submitted": "int",
        "is_banked": "int",
        "score": "double",
        "received_at": "timestamp_ntz",
    },
    "student_vle": {**CLICK_FILE_FIELDS, "received_at": "timestamp_ntz"},
    "recommendation_requests": {
        "request_id": "bigint",
        "id_student": "bigint",
        "list_size": "int",
        "exclude_modules": "array<string>",
        "known_modules": "array<string>",
        "requested_at": "timestamp_ntz",
    },
    "vle_export_lines": _EXPORT_LINES_SCHEMA,
    "info_export_lines": _EXPORT_LINES_SCHEMA,
}

# Columns that must be non-null in every record of a flat-file extract.
NON_NULL_COLUMNS: Mapping[str, tuple[str, ...]] = {
    "courses": tuple(_COURSE_KEY_FIELDS),
    "assessments": ("id_assessment", *_COURSE_KEY_FIELDS),
    "vle": ("id_site",),
    "student_info": tuple(_ENROLMENT_KEY_FIELDS),
    "student_registration": tuple(_ENROLMENT_KEY_FIELDS),
    "student_assessment": ("id_assessment", "id_student"),
    "student_vle": tuple(CLICK_FILE_FIELDS),
}

# The seven tables that the three batch jobs read.
CORE_TABLES = (
    "courses",
    "assessments",
    "vle",
    "student_info",
    "student_registration",
    "student_assessment",
    "student_vle",
)

# A flat-file extract from the student record system has one CSV file per table. These constants
# list the file names and headers that differ from the declared names, and the optional columns.
EXTRACT_FILE_NAMES = {
    "student_info": "studentInfo",
    "student_registration": "studentRegistration",
    "student_assessment": "studentAssessment",
    "student_vle": "studentVle",
}
EXTRACT_HEADERS = {"date_due": "date", "date_clicked": "date"}
EXTRACT_OPTIONAL_COLUMNS = ("start_date", "site_title", "received_at")
# The large tables contain only codes and numbers, so their records never span multiple lines.
SINGLE_LINE_TABLES = ("student_vle", "student_assessment", "student_registration")


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
