"""The shared work area: an existing checkpoint folder is kept, and every run
gets a fresh folder below it."""

from depotlens.session import ensure_checkpoint_dir, new_work_dir


def test_existing_checkpoint_folder_is_respected(spark):
    before = spark.sparkContext.getCheckpointDir()
    assert ensure_checkpoint_dir(spark) == before


def test_every_run_gets_its_own_work_folder(spark):
    first, second = new_work_dir(spark, "load"), new_work_dir(spark, "load")
    assert first != second
    assert first.startswith(ensure_checkpoint_dir(spark).replace("file:", ""))
