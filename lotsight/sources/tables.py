"""Readers for the project's tables.

Every table is read with an explicit schema: on a large cluster this avoids opening
file footers to infer one, and a file whose types drift fails loudly instead of
silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MEASURES = (
    "avgdailyvisit double, avgdailyvisittime double, ratioofvisitwith3page double, "
    "avgdailyvisitsatworktime double, avgdailyvisitsatofftime double, avgdailymoney double, "
    "avgweekvisitsatofftime double, maxdailymoney double, avgbetmultiple double, "
    "maxbetmultiple double, avgweekbuycount double"
)
_AMOUNTS = ", ".join(f"amount{i} double" for i in range(1, 11))
_AREA = "provincename string, provinceid string, cityname string, cityid string, gamename string, gameid string"

SCHEMA_DDL = {
    "draw_sales": (
        "sale_id bigint, provinceid string, provincename string, cityid string, cityname string, "
        "terminal_id bigint, gameid string, gamename string, saledrawnumber string, saletime date, "
        "drawsaleamount decimal(18,2), loadtime timestamp_ntz"
    ),
    "draw_calendar": "gameid string, drawnumber string, drawbegintime timestamp_ntz, drawendtime timestamp_ntz",
    "history_state": f"uuid string, period string, lotterynum int, preds_time string, {_AREA}, {_AMOUNTS}",
    "forecast_log": (
        f"uuid string, period string, lotterynum int, preds_time string, {_AREA}, method string, "
        "forecast_amount double, true_amount double"
    ),
    "user_info": (
        "uuid string, account string, tel string, userid string, source string, gender string, "
        "citytype string, provinceid string, provincename string, cityname string"
    ),
    "user_index": f"account string, gender string, citytype string, age int, {_MEASURES}",
    "risk_train": (
        "account string, age int, gender string, provinceid string, provincename string, "
        f"cityname string, citytype string, {_MEASURES}, label int"
    ),
    "score_log": (
        "result_uuid string, model_uuid string, algorithm string, account string, user_uuid string, "
        "tel string, userid string, provinceid string, provincename string, prediction string, "
        "prediction_label double, preds_time string, source string"
    ),
    "model_runs": (
        "model_record_uuid string, model_type string, algorithm string, num_trees int, max_depth int, "
        "runtype string, runuser string, start_time timestamp_ntz, end_time timestamp_ntz, "
        "model_file_path string"
    ),
    "user_feed": "file_name string, line_no bigint, line string",
    "sync_marks": "ts_type string, max_timestamp bigint",
}



def schema_of(name: str) -> StructType:
    """The declared schema of a project table (needs an active session to parse)."""
    return StructType.fromDDL(SCHEMA_DDL[name])


MEASURES = [part.split()[0] for part in _MEASURES.split(", ")]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMA_DDL:
        reader = reader.schema(SCHEMA_DDL[name])
    return reader.parquet(table_path(root, name))
