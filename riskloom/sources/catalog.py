"""Schemas and keys of the eight raw input tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.conventions import APPLICANT_ID_COL, TARGET_COL
from riskloom.operators.actions import map_concurrently
from riskloom.sources import files

BUREAU_CREDIT_ID = "sk_id_bureau"
PREVIOUS_LOAN_ID = "sk_id_prev"


@dataclass(frozen=True)
class RawTable:
    """A table's schema and keys. ``unique_key`` should identify a row; each of ``repeating_keys`` is non-unique."""

    columns: dict[str, str]
    unique_key: tuple[str, ...] = ()
    repeating_keys: tuple[str, ...] = ()

    @property
    def id_columns(self) -> list[str]:
        return [name for name in self.columns if name.startswith("sk_id_")]

    @property
    def key_rules(self) -> dict[tuple[str, ...], bool]:
        """The keys to profile, each mapped to whether it is expected to be unique."""
        unique_rules = {self.unique_key: True} if self.unique_key else {}
        return unique_rules | {(name,): False for name in self.repeating_keys}


def _parse_schema(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


_APPLICATION_COLUMNS = _parse_schema("""
    name_contract_type string, code_gender string, flag_own_car string, flag_own_realty string,
    occupation_type string, organization_type string, cnt_children int, cnt_fam_members double,
    amt_income_total double, amt_credit double, amt_annuity double, amt_goods_price double,
    days_birth int, days_employed int, days_registration int, days_id_publish int, days_last_phone_change int,
    own_car_age double, region_rating int, hour_applied int, cnt_enquiries_year double,
    ext_source_1 double, ext_source_2 double, ext_source_3 double,
    obs_30_cnt_social_circle double, def_30_cnt_social_circle double,
    obs_60_cnt_social_circle double, def_60_cnt_social_circle double, flag_mobil int, amt_guarantee double
""")

RAW_TABLES = {
    "application_train": RawTable(
        {APPLICANT_ID_COL: "bigint", TARGET_COL: "int"} | _APPLICATION_COLUMNS,
        unique_key=(APPLICANT_ID_COL,),
    ),
    "application_test": RawTable(
        {APPLICANT_ID_COL: "bigint"} | _APPLICATION_COLUMNS,
        unique_key=(APPLICANT_ID_COL,),
    ),
    "bureau": RawTable(
        _parse_schema("""
            sk_id_bureau bigint, sk_id_curr bigint, credit_active string, days_credit int,
            days_credit_enddate int, credit_day_overdue int, amt_credit_sum double,
            amt_credit_sum_debt double, amt_credit_max_overdue double
        """),
        unique_key=(BUREAU_CREDIT_ID,),
        repeating_keys=(APPLICANT_ID_COL,),
    ),
    "bureau_balance": RawTable(
        _parse_schema("sk_id_bureau bigint, months_balance int, status string"),
        unique_key=(BUREAU_CREDIT_ID, "months_balance"),
        repeating_keys=(BUREAU_CREDIT_ID,),
    ),
    "previous_application": RawTable(
        _parse_schema("""
            sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, name_contract_status string,
            amt_application double, amt_credit double, amt_annuity double, amt_down_payment double,
            rate_down_payment double, cnt_payment int, days_decision int, days_first_drawing int,
            days_first_due int, days_last_due_1st_version int, days_last_due int, days_termination int
        """),
        unique_key=(PREVIOUS_LOAN_ID,),
        repeating_keys=(APPLICANT_ID_COL,),
    ),
    "pos_cash_balance": RawTable(
        _parse_schema("""
            sk_id_prev bigint, sk_id_curr bigint, months_balance int, cnt_instalment int,
            cnt_instalment_future int, name_contract_status string, sk_dpd int, sk_dpd_def int
        """),
        unique_key=(PREVIOUS_LOAN_ID, "months_balance"),
        repeating_keys=(APPLICANT_ID_COL,),
    ),
    "credit_card_balance": RawTable(
        _parse_schema("""
            sk_id_prev bigint, sk_id_curr bigint, months_balance int, amt_balance double,
            amt_credit_limit_actual double, amt_drawings_current double, amt_payment_current double,
            amt_total_receivable double, sk_dpd int, sk_dpd_def int
        """),
        unique_key=(PREVIOUS_LOAN_ID, "months_balance"),
        repeating_keys=(APPLICANT_ID_COL,),
    ),
    "installments_payments": RawTable(
        _parse_schema("""
            sk_id_prev bigint, sk_id_curr bigint, num_instalment_version int, num_instalment_number int,
            days_instalment int, days_entry_payment int, amt_instalment double, amt_payment double
        """),
        repeating_keys=(APPLICANT_ID_COL, PREVIOUS_LOAN_ID),
    ),
}


def raw_table(name: str) -> RawTable:
    if name not in RAW_TABLES:
        raise ValueError(
            f"Unknown raw table {name!r}; expected one of {list(RAW_TABLES)}"
        )
    return RAW_TABLES[name]


def table_path(directory: str, name: str) -> str:
    return f"{directory}/{name}.parquet"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the Parquet table ``<directory>/<name>.parquet``, which may be a file or a directory."""
    path = table_path(directory, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"Table {name} is absent: {path}")
    return spark.read.parquet(path)


def read_tables(
    spark: SparkSession, directory: str, names: Iterable[str] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Read Parquet tables into a dict keyed by name. Defaults to the eight raw tables."""
    names = list(names)
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_table(spark, directory, name), names
            ),
        )
    )
