"""Writers of the maintained tables: layout, contents and refusal to overwrite."""

from __future__ import annotations

import os

import pytest

from sensorline.operators import analytics, sequences, tables
from sensorline.plans.common import readings


def test_side_tables_and_downsample_layout(spark, sf_small, tmp_path):
    r = readings(spark, sf_small)
    split = sequences.late_reading_split(r)
    late = str(tmp_path / "late")
    tables.write_late_readings(split, late)
    assert spark.read.parquet(late).count() == split.where("late").count()
    down = str(tmp_path / "down")
    analytics.write_minute_downsample(analytics.minute_downsample(r), down)
    assert any(n.startswith("day=") for n in os.listdir(down))
    assert spark.read.parquet(down).count() == analytics.minute_downsample(r).count()


def test_publish_to_folder_appends(spark, sf_small, tmp_path):
    from sensorline.operators.alerts import keyed_messages

    msgs = keyed_messages(readings(spark, sf_small))
    out = str(tmp_path / "topic")
    tables.publish_messages(msgs, path=out)
    tables.publish_messages(msgs, path=out)
    assert spark.read.parquet(out).count() == 2 * msgs.count()
    with pytest.raises(ValueError):
        tables.publish_messages(msgs)
