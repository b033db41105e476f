"""Declared schemas for the raw extracts. Extracts may contain additional columns."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "crm_accounts": _schema(
        account_id=TEXT,
        account_name=TEXT,
        industry=TEXT,
        segment=TEXT,
        parent_account_id=TEXT,
        annual_revenue=DecimalType(14, 2),
        synced_at=TIME,
    ),
    "crm_contacts": _schema(
        contact_id=TEXT, account_id=TEXT, contact_name=TEXT, email=TEXT, synced_at=TIME
    ),
    "crm_cases": _schema(
        case_id=TEXT,
        account_id=TEXT,
        contact_id=TEXT,
        subject=TEXT,
        priority=TEXT,
        status=TEXT,
        created_date=TEXT,
        synced_at=TIME,
    ),
    "crm_case_comments": _schema(
        comment_id=TEXT,
        case_id=TEXT,
        comment_body=TEXT,
        created_date=TEXT,
        synced_at=TIME,
    ),
    "crm_users": _schema(
        user_id=BIGINT,
        customer_id=BIGINT,
        name=TEXT,
        email=TEXT,
        created_at=TIME,
        synced_at=TIME,
    ),
    "account_plans": _schema(
        plan_id=BIGINT,
        account_id=TEXT,
        plan_name=TEXT,
        valid_from=DateType(),
        valid_to=DateType(),
    ),
    "contact_reviews": _schema(
        review_id=BIGINT,
        contact_id_a=TEXT,
        contact_id_b=TEXT,
        same_person=BooleanType(),
        reviewed_at=TIME,
    ),
    "check_bindings": _schema(
        binding_id=BIGINT,
        model_name=TEXT,
        check_name=TEXT,
        key_columns=ArrayType(TEXT),
        base_model=TEXT,
        max_ratio=DOUBLE,
    ),
    "customer": _schema(c_custkey=BIGINT),
    "orders": _schema(o_orderkey=BIGINT, o_custkey=BIGINT, o_totalprice=DOUBLE),
    "lineitem": _schema(
        l_orderkey=BIGINT,
        l_partkey=BIGINT,
        l_suppkey=BIGINT,
        l_linenumber=IntegerType(),
        l_returnflag=TEXT,
        l_linestatus=TEXT,
        l_shipdate=TIME,
    ),
}
