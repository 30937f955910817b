import random

from venuetally import schemas
from venuetally.operators import metrics as M
from venuetally.plans import newest_sums
from venuetally.sources import history_store

from tests.test_history_store import SOURCE_ROWS


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_kept_sums_equal_a_recount(spark, tmp_dir):
    """Batches arrive late, share times, repeat and are written again."""
    rng = random.Random(1)
    history, sums = f"{tmp_dir}/history", f"{tmp_dir}/sums"
    for source in ("a", "b", "c", "b", "a", "d", "d"):
        batch = [(rng.randint(1, 4), rng.choice(["X", "Y", "Z", None]), rng.choice(["cafe", "bar"]),
                  rng.choice([None, 4.5, 4.0]), rng.choice([None, 0, 7, 20]), source) for _ in range(rng.randint(1, 9))]
        written = history_store.append(spark.createDataFrame(batch, SOURCE_ROWS), history)
        stored = history_store.read(spark, history)
        kept = newest_sums.update(spark, sums, written, stored)
        want = M.dashboard_metrics(stored.select(*schemas.HISTORY_COLUMNS))
        assert rows(newest_sums.dashboard_metrics(kept)) == rows(want), source


def test_history_is_not_read_for_a_new_file(spark, tmp_dir):
    batch = lambda time, source: spark.createDataFrame([(time, "X", "cafe", None, time, source)], SOURCE_ROWS)
    newest_sums.update(spark, f"{tmp_dir}/sums", batch(1, "a"), batch(1, "a"))
    missing = batch(9, "z").limit(0)  # what the update would count if it read the history
    assert [r.total_count for r in newest_sums.update(spark, f"{tmp_dir}/sums", batch(2, "b"), missing).collect()] == [2]
    assert newest_sums.update(spark, f"{tmp_dir}/sums", batch(1, "c"), missing).count() == 1
