"""Session helpers: settings, the shared working folder, lineage cuts."""

from venuetally import session
from venuetally.sources import landing


def test_configure_sets_utc_and_repeated_keys(spark):
    session.configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"


def test_materialize_writes_under_the_checkpoint_root(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    root = session.checkpoint_root(spark)
    out = session.materialize(df, "probe")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, None)]
    assert out.inputFiles() and all(root in f for f in out.inputFiles())
    assert session.work_dir(spark, "x") != session.work_dir(spark, "x")


def test_small_landed_files_share_tasks(spark, tmp_dir):
    docs = spark.range(400).selectExpr("concat('maps_data/', id, '.json') as path", "'{}' as value")
    assert landing.land_documents(docs, f"{tmp_dir}/landing").count() == 400
    landed = landing.read_landing(spark, f"{tmp_dir}/landing")
    assert landed.count() == 400
    assert landed.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
