"""Jobs that write to the lake must not broadcast a table just because it is small on disk."""

import pytest

from reelgap.operators.skew import estimate_input_bytes
from reelgap.plans.study import Study, Table
from reelgap.sources.lake import SILVER, Lake

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def uses_broadcast_join(df) -> bool:
    return "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("times_its_files", "expected"), [(2, False), (100, True)])
def test_stage_broadcasts_based_on_in_memory_size(
    spark, configure, tmp_path, times_its_files, expected
):
    lake = Lake(spark, str(tmp_path))
    broadcast_flags = []
    ids_df = lake.table(SILVER, "ids").read(
        lake.table(SILVER, "ids").replace(spark.range(50_000))
    )
    threshold = str(times_its_files * estimate_input_bytes(ids_df))
    configure({BROADCAST_THRESHOLD_KEY: threshold})

    def build_self_join(study: Study):
        broadcast_flags.append(
            uses_broadcast_join(joined_df := ids_df.join(ids_df, "id"))
        )
        return joined_df

    matched_table = Table("matched", SILVER, build_self_join)
    assert Study(lake).store(matched_table)[matched_table].count() == 50_000
    assert broadcast_flags == [expected]
    assert spark.conf.get(BROADCAST_THRESHOLD_KEY) == threshold


def test_failed_stage_restores_broadcast_threshold(spark, tmp_path):
    original_threshold = spark.conf.get(BROADCAST_THRESHOLD_KEY)
    with pytest.raises(ZeroDivisionError):
        Study(Lake(spark, str(tmp_path))).store(
            Table("broken", SILVER, lambda study: 1 / 0)
        )
    assert spark.conf.get(BROADCAST_THRESHOLD_KEY) == original_threshold
