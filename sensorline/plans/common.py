"""Table access shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorline.operators import ingest
from sensorline.session import load


def raw(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "raw_messages")


def readings(spark: SparkSession, base: str) -> DataFrame:
    """Valid device readings with their envelope (one per message position)."""
    return ingest.device_readings(raw(spark, base))


def tx(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, base, "tx_messages"), load(spark, base, "tx_markers")


def devices(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "devices", rebalance=False)


def sites(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "sites", rebalance=False)


def tickets(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "maintenance_log", rebalance=False)


def send_log(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "send_log")
