import re
from types import SimpleNamespace

import pytest

from pedalcast.session import get_checkpoint_dir, materialize
from pedalcast.sources.folders import Folder, scratch_scope, store


class FakeSparkContext:
    """Minimal SparkContext stub for testing checkpoint directory resolution."""

    def __init__(self, master: str, checkpoint_dir: str | None = None):
        self.master, self.folder = master, checkpoint_dir

    def getCheckpointDir(self) -> str | None:
        return self.folder

    def setCheckpointDir(self, parent_dir: str) -> None:
        self.folder = f"{parent_dir}/new"


def resolve_checkpoint_folder(
    context: FakeSparkContext, configured_dir: str | None
) -> str:
    return get_checkpoint_dir(
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
        )
    )


def test_checkpoint_dir_is_resolved_from_config():
    assert (
        resolve_checkpoint_folder(FakeSparkContext("yarn"), "hdfs:///shared")
        == "hdfs:///shared/new"
    )
    assert (
        resolve_checkpoint_folder(
            FakeSparkContext("yarn", "file:/elsewhere/old"), "hdfs:///shared"
        )
        == "hdfs:///shared/new"
    )
    assert (
        resolve_checkpoint_folder(
            FakeSparkContext("yarn", "hdfs://main/shared/old"), "hdfs:///shared/"
        )
        == "hdfs://main/shared/old"
    )


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert "pedalcast-" in resolve_checkpoint_folder(FakeSparkContext("local[2]"), None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_checkpoint_folder(FakeSparkContext("yarn"), None)


def test_materialized_dataframe_is_unaffected_by_source_changes(spark, tmp_path):
    source_path = tmp_path / "lines.txt"
    source_path.write_text("before\n")
    materialized_df = materialize(spark.read.text(str(source_path)))
    source_path.write_text("after\n")
    assert [row.value for row in materialized_df.collect()] == ["before"]


def test_size_estimates_do_not_inflate_across_iterative_joins(spark, capsys):
    df = spark.range(10)
    for _ in range(4):
        df = store(df.join(df.distinct(), "id"))
    df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)


def test_scratch_scope_deletes_only_its_own_temp_dirs(spark, tmp_path):
    preexisting_dir = Folder.scratch(spark)
    output_dir = Folder(spark, str(tmp_path / "given"))
    with pytest.raises(InterruptedError), scratch_scope():
        scoped_dir = Folder.scratch(spark)
        persistent_dir = Folder.scratch(spark, lasting=True)
        result = store(store(spark.range(3)), output_dir)
        raise InterruptedError
    assert [
        folder.exists() for folder in (preexisting_dir, scoped_dir, persistent_dir)
    ] == [True, False, True]
    assert result.count() == 3
