import datetime as dt
import tempfile

import pytest
from shoplens.sources.tables import read_table
from tests import sequential_folds


def split_files(df, parts: int) -> str:
    """Write a table as several Parquet files in a fresh folder, to be streamed in several batches."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    df.repartition(parts).write.mode("overwrite").parquet(folder)
    return folder


class Runner:
    def __init__(self, spark, start):
        self.spark, self.start = spark, start

    def __call__(self, stream, out, ckpt):
        return self.start(stream, out, ckpt)


ONCE = {"availableNow": True}


@pytest.fixture(scope="module")
def events(spark, sf001):
    return read_table(spark, sf001, "shop_events")


def test_funnel_fold_matches_window_definition():
    w = 1_800_000
    assert sequential_folds.funnel_level([(0, 1), (10_000, 2), (20_000, 3), (1_800_000, 4)], w) == 4
    assert sequential_folds.funnel_level([(0, 1), (10_000, 2), (20_000, 3), (1_800_001, 4)], w) == 3
    assert sequential_folds.funnel_level([(0, 4), (0, 3), (0, 2), (0, 1)], w) == 4
    assert sequential_folds.funnel_level([(0, 1), (5_000_000, 1), (5_010_000, 2)], w) == 2
    assert sequential_folds.funnel_level([(0, 4)], w) == 0
