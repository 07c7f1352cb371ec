"""Readers for the contact-centre exports, each with a declared schema.

Every table is read with an explicit schema rather than inference: inference
costs a full pass over the files, and a dirty export (a dash in a number column,
a date written three ways) would otherwise change the inferred types from one
delivery to the next. Columnar files get the schema as a read-time projection,
so Spark only reads the declared columns; text files (CSV) are read as text and
typed by the callers' parsing functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "TIMESTAMP": TimestampType(),
}


def schema_of(spec: str) -> StructType:
    """StructType from ``"name TYPE, ..."`` text, parsed without a Spark session."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name.strip("`"), _TYPES[kind.upper()], True))
    return StructType(fields)

MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
KPIS = ["aht", "attendance", "quality", "csat", "dsat"]
STAFF_TEXT_COLUMNS = ["gender", "doj", "contract_type", "reporting_line", *KPIS, *MONTHS]

STAFF_SCHEMA = schema_of(
    "emp_no BIGINT, " + ", ".join(f"{c} STRING" for c in STAFF_TEXT_COLUMNS)
)

SKILLS_SCHEMA = schema_of(
    "skill_id INT, skill_name STRING, site STRING, language STRING"
)

CALLS_SCHEMA = schema_of(
    "call_id BIGINT, ucid STRING, cli STRING, subscriber_id BIGINT, skill_id INT, vdn INT, "
    "agent_id BIGINT, acd INT, call_start TIMESTAMP, call_end TIMESTAMP, "
    "duration_queue DOUBLE, duration_tot DOUBLE, disposition STRING, wrap_note STRING, "
    "file_name STRING, upload_date TIMESTAMP"
)

SUBSCRIBERS_SCHEMA = schema_of(
    "subscriber_id BIGINT, gender STRING, age DOUBLE, resident_city STRING, "
    "last_call_duration DOUBLE, last_connected_channel STRING, last_touch_point STRING, "
    "outstanding_bill DOUBLE, current_bill DOUBLE, average_bill DOUBLE, connectivity STRING, "
    "payments_done DOUBLE, bill_cycle_date INT, network_stay DOUBLE, loan_balance DOUBLE, "
    "called INT"
)

FEEDBACK_SCHEMA = schema_of(
    "feedback_id BIGINT, call_id BIGINT, duration_queue DOUBLE, duration_tot DOUBLE, "
    "network_stay DOUBLE, age DOUBLE, gender STRING, survey_name STRING, "
    "positive_negative INT"
)

# Survey export layout: identifiers, answer, contact features, customer features,
# categories, interest flags, 60 monthly usage columns, line-state codes.
SURVEY_CONTACT = [
    "call_count_6", "duration_queue_sum_6", "duration_tot_sum_6", "visit_count",
    "totaldurwait_sum_6", "totaldurserve_sum_6", "break_count", "complete_duration_sum_6",
]
SURVEY_TEXT_NUMBERS = ["arpu", "network_stay", "age", "star_point_bal"]
SURVEY_REVENUE = ["total_idd_rev", "total_gprs_volume", "voice_rev", "sms_rev"]
SURVEY_CATEGORIES = [
    "credit_category", "credit_type", "customer_priority_type", "gender", "device_brand",
    "device_type", "account_type", "lte_flag", "cem_news", "cem_netflix", "ez_customer",
]
SURVEY_FLAGS = [
    "ced_selfcare_app_user", "ced_online_shopper", "ced_overseas_travellers",
    "ced_cricket_lover", "ced_social_media", "ced_movie_lover", "ced_music_lover",
]
USAGE_MONTHS = ["nov", "dec", "jan", "feb", "mar", "apr"]
USAGE_MEASURES = [
    "d", "nd", "od_dur", "ond_dur", "id_dur", "ind_dur",
    "od_count", "ond_count", "id_count", "ind_count",
]
SURVEY_USAGE = [f"{m}_{u}" for m in USAGE_MONTHS for u in USAGE_MEASURES]
SURVEY_STATES = ["lastatlstate", "avgatlstate", "lastadlstate", "avgadlstate"]

SURVEY_SCHEMA = schema_of(
    ", ".join(
        [
            "response_id BIGINT", "subscriber_id BIGINT", "call_id BIGINT",
            "survey_ts TIMESTAMP", "survey_name STRING", "short_answer STRING",
            "sentiment STRING",
        ]
        + [f"{c} DOUBLE" for c in SURVEY_CONTACT]
        + [f"{c} STRING" for c in SURVEY_TEXT_NUMBERS]
        + [f"{c} DOUBLE" for c in SURVEY_REVENUE]
        + [f"{c} STRING" for c in SURVEY_CATEGORIES + SURVEY_FLAGS]
        + [f"{c} DOUBLE" for c in SURVEY_USAGE + SURVEY_STATES]
    )
)

SCHEMAS = {
    "skills": SKILLS_SCHEMA,
    "staff_current": STAFF_SCHEMA,
    "staff_past": STAFF_SCHEMA,
    "subscribers": SUBSCRIBERS_SCHEMA,
    "calls": CALLS_SCHEMA,
    "survey_responses": SURVEY_SCHEMA,
    "call_feedback": FEEDBACK_SCHEMA,
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``root`` (``root/name.parquet``)."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


# Text that spreadsheet exports write for a missing value.
DEFAULT_NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan")

# Headers of the exports that are not the column's name in another spelling.
HEADER_NAMES = {
    "contract/permanent": "contract_type",
    "current_loan_status_or_balance": "loan_balance",
}

NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def column_of_header(header: str) -> str:
    """The column that a header such as ``EMP No`` stands for: any case, with ``_`` or a space between words."""
    name = "_".join(header.strip().lower().split())
    return HEADER_NAMES.get(name, name)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               null_tokens: tuple[str, ...] | None = None) -> DataFrame:
    """Read one export with its declared schema.

    ``fmt`` is ``parquet`` (the default) or ``csv``. A CSV export is read as
    ISO-8859-1 text (the survey tool writes Latin-1), its columns are found by
    header in any order, and a missing header is an error. Quoted fields may hold
    line breaks, so one task reads one file: deliver large exports as several files.
    Unreadable numbers and times become NULL instead of failing the job.
    ``null_tokens`` (for example ``DEFAULT_NULL_TOKENS``) are read as NULL in every column.
    """
    schema = SCHEMAS[name]
    path = table_path(root, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported format {fmt!r}")
    raw = spark.read.options(header=True, encoding="ISO-8859-1", multiLine=True, escape='"').csv(path)
    raw = raw.toDF(*[column_of_header(header) for header in raw.columns])
    missing = sorted(set(schema.names) - set(raw.columns))
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")

    def typed(field: StructField) -> Column:
        text = F.col(f"`{field.name}`")
        if null_tokens:
            text = F.when(~text.isin(*null_tokens), text)
        if isinstance(field.dataType, (DoubleType, IntegerType, LongType)):
            text = F.when(text.rlike(NUMBER_PATTERN), text)
        return text.try_cast(field.dataType).alias(field.name)

    return raw.select(*map(typed, schema.fields))


def read_staff_export(spark: SparkSession, root: str, which: str, fmt: str = "parquet") -> DataFrame:
    """One of the two HR exports: ``which`` is ``current`` or ``past``."""
    if which not in ("current", "past"):
        raise ValueError("which must be 'current' or 'past'")
    return read_table(spark, root, f"staff_{which}", fmt)


def read_calls(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The call distributor's log, one row per delivered call record."""
    return read_table(spark, root, "calls", fmt)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Result sink: write a result table as Parquet (default) or CSV with a header.

    By default an existing folder is an error, never replaced: pass a new folder
    per run (``mode="append"`` adds files to an existing table).
    """
    writer = df.write.mode(mode)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        (writer.option("header", True)
         .option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False)
         .csv(path))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
