"""Small panels built by the tests: one or more series of (cityid, gameid, pos, value)."""

from __future__ import annotations


def panel(spark, values, value: str = "value", key: str = "c1"):
    rows = [(key, "g", i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"cityid string, gameid string, pos int, {value} double")


def column(df, name: str):
    return [r[name] for r in df.orderBy("pos" if "pos" in df.columns else "new_pos").collect()]
