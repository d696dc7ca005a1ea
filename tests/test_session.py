from stratum.session import checkpoint_root, fresh_location


def test_working_folders_live_below_the_shared_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    root = checkpoint_root(spark)
    assert configured.rstrip("/").split(":")[-1] in root
    a, b = fresh_location(spark, "x"), fresh_location(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
