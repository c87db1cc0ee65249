"""Recovering quarantined readings that only known client faults spoiled.

Two faults are known: clients that write a Python dict literal instead of JSON, and
clients that send a temperature or humidity in quotes. Payloads are rewritten as
text, never run, and must then pass the same checks as any other message.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorline.functions.kernels import ship_by_value
from sensorline.operators import ingest

TOKEN = re.compile(r"""\s+|[{}\[\]:,]|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[^\s{}\[\]:,'"]+""", re.S)
CONSTANTS = {"None": "null", "True": "true", "False": "false"}
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
NUMBER = re.compile(JSON_NUMBER)
ESCAPE = re.compile(r"\\(\n|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|[0-7]{1,3}|.)", re.S)
ESCAPES = {"\n": "", "\\": "\\", "'": "'", '"': '"', "a": "\a", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}
QUOTED_NUMBER = rf'("(?:temperature|humidity)"\s*:\s*)"({JSON_NUMBER})"'


def _plain(found: re.Match) -> str:
    code = found[1]
    if code in ESCAPES:
        return ESCAPES[code]
    if code[0] in "xuU" and len(code) > 1:
        return chr(int(code[1:], 16))
    return chr(int(code, 8)) if code[0] in "01234567" else found[0]


def dict_literal_json(text: str) -> str | None:
    """The JSON object that a dict literal at the start of text stands for; null if there is none.

    Strings are single-quoted; double quotes are allowed where a literal needs them, around an
    apostrophe. Text after the closing brace is left out. Anything but strings, JSON numbers,
    None, True, False, lists and dicts makes it no literal.
    """
    out, depth, at = [], 0, 0
    while found := TOKEN.match(text, at):
        token, at = found[0], found.end()
        if token[0] in "'\"":
            if token[0] == '"' and "'" not in token:
                return None
            try:
                out.append(json.dumps(ESCAPE.sub(_plain, token[1:-1])))
            except ValueError:  # no such character
                return None
        elif token in CONSTANTS or NUMBER.fullmatch(token):
            out.append(CONSTANTS.get(token, token))
        elif token.isspace() or token in "{}[]:,":
            out.append(token)
            depth += (token in "{[") - (token in "}]")
            if token == "}" and not depth:
                return "".join(out)
        else:
            return None
        if not depth and not token.isspace():
            return None
    return None


def repaired(quarantined: DataFrame) -> DataFrame:
    """Readings recovered from quarantined messages: the columns of the typed readings, broker_time and repair.

    quarantined has partition, offset, key, value, reason and broker_time. repair says which fault
    was mended: dict_literal, quoted_number or both.
    """
    literal = F.pandas_udf(lambda texts: pd.Series([dict_literal_json(t) for t in texts], dtype=object), "string")
    spoiled = quarantined.where(F.col("reason").isin("not_json", "bad_field_type")).withColumn("_text", F.col("value").cast("string"))
    foreign = spoiled.where(F.col("reason") == "not_json").withColumn("_text", literal("_text")).where(F.col("_text").isNotNull()) \
        .unionByName(spoiled.where(F.col("reason") == "bad_field_type"))
    unquoted = F.regexp_replace("_text", QUOTED_NUMBER, "$1$2")
    position = F.struct("partition", "offset", "broker_time", (F.col("reason") == "not_json").alias("literal"))
    tries = foreign.select(position.alias("_from"), F.explode(F.array(
        F.struct(F.lit(False).alias("unquoted"), F.col("_text").alias("text")),
        F.struct(F.lit(True).alias("unquoted"), unquoted.alias("text")))).alias("_try"))
    checked = ingest.classify_device_messages(tries.select(
        "_from", F.col("_try.unquoted").alias("unquoted"), F.encode("_try.text", "UTF-8").alias("value")))
    good = checked.where(F.col("reason").isNull()).select(
        "_from", F.struct("unquoted", "deviceId", "temperature", "humidity", "reading_ms").alias("_reading"))
    best = good.groupBy("_from").agg(F.min("_reading").alias("_r"))  # numbers stay as they are where that suffices
    repair = F.when(~F.col("_r.unquoted"), "dict_literal").when(F.col("_from.literal"), "both").otherwise("quoted_number")
    return best.select(
        "_from.partition", "_from.offset", "_r.deviceId", "_r.temperature", "_r.humidity", F.col("_r.reading_ms").alias("timestamp"),
        "_from.broker_time", repair.alias("repair"))


ship_by_value(__name__)
