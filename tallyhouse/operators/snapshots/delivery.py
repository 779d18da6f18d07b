"""Validate and preview a raw fact delivery: numbered rows whose values are unparsed strings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.functions.text import is_unparseable
from tallyhouse.operators.conform import BAD_COLUMNS, conform_table
from tallyhouse.operators.screening import ValidationResult, validate_and_deduplicate
from tallyhouse.operators.snapshots.comparison import DELETED, snapshot_status
from tallyhouse.sources.schemas import FACT_DDL, FACT_KEYS, FACT_TEXT_LENGTH


def validate_delivery(raw_df: DataFrame) -> ValidationResult:
    """Validate and deduplicate a delivery.

    The first valid row of each fact is accepted and cast to the fact schema. All other rows are
    rejected and keep their raw values.
    """
    schema = StructType.fromDDL(FACT_DDL)
    rejection_rules = {
        "missing_id": "id_fact IS NULL",
        "text_too_long": f"length(col_v1) > {FACT_TEXT_LENGTH}",
        "invalid_number": is_unparseable("col_n1", schema["col_n1"].dataType),
        "invalid_time": is_unparseable("col_d1", schema["col_d1"].dataType),
    }
    accepted_df, rejected_df = validate_and_deduplicate(
        raw_df, rejection_rules, key="id_fact"
    )
    return ValidationResult(
        conform_table(accepted_df, schema).drop(BAD_COLUMNS), rejected_df
    )


def preview_delivery(stored_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the changes that loading ``raw_df`` would make to the snapshot ``stored_df``.

    The columns are ``id_fact, status, rejected``. ``rejected`` flags facts that would be deleted
    only because all their delivered rows are invalid.
    """
    changes_df = snapshot_status(
        stored_df, validate_delivery(raw_df).accepted, FACT_KEYS
    )
    delivered_ids_df = (
        raw_df.select("id_fact").distinct().withColumn("delivered", lit(True))
    )
    return changes_df.join(delivered_ids_df, "id_fact", "left").selectExpr(
        "id_fact", "status", f"status = {DELETED} AND delivered IS NOT NULL AS rejected"
    )
