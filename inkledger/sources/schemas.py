"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(18, 2)
BINARY = BinaryType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType | tuple[DataType, str]) -> StructType:
    """Build a schema of nullable columns, each specified as a type or a ``(type, comment)`` tuple."""
    return StructType(
        [
            (
                StructField(name, spec[0], metadata={"comment": spec[1]})
                if isinstance(spec, tuple)
                else StructField(name, spec)
            )
            for name, spec in columns.items()
        ]
    )


# Columns of a raw settlement record, in source field order.
SETTLEMENT_COLUMNS = {
    "user_id": LONG,
    "user_name": TEXT,
    "passport": TEXT,
    "level": INT,
    "mp_channel_id_desc": TEXT,
    "home_page": TEXT,
    "fc_level": TEXT,
    "amount": AMOUNT,
    "pv": LONG,
    "pc_pv": LONG,
    "wap_pv": LONG,
    "app_pv": LONG,
    "dt": TEXT,
}


def _build_daily_schema(**columns: DataType) -> StructType:
    return build_schema(user_id=LONG, **columns, dt=TEXT, loaded_at=TIMESTAMP)


DAILY_SCHEMAS = {
    "earnings": build_schema(**SETTLEMENT_COLUMNS, loaded_at=TIMESTAMP),
    "user_stat": _build_daily_schema(
        if_apply=INT, if_noaudit=INT, if_access=INT, if_quit=INT, if_punish=INT
    ),
    "penalties": _build_daily_schema(amount=AMOUNT),
    "activity": _build_daily_schema(
        audit_status=TEXT,
        user_active_state=TEXT,
        level=INT,
        mobile=TEXT,
        published_paper_num=LONG,
    ),
    "tiered_activity": _build_daily_schema(
        user_active_state=TEXT,
        audit_status=TEXT,
        level=INT,
        fc_level=TEXT,
        pv=LONG,
        published_paper_num=LONG,
    ),
    "qualified_activity": _build_daily_schema(
        level=INT, audit_status=TEXT, fc_level=TEXT, pv=LONG, published_paper_num=LONG
    ),
}

INPUT_SCHEMAS = DAILY_SCHEMAS | {
    "earning_lines": build_schema(line_id=LONG, file_name=TEXT, line=TEXT),
    "work_calendar": build_schema(dt=TEXT, is_workday=INT),
}
