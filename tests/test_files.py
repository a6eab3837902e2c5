from pathlib import Path
from types import SimpleNamespace

import pytest

from trajkit.sources.files import HadoopFileSystem
from trajkit.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    clear_scratch,
    materialize,
    new_scratch_path,
)
from trajkit.sources.tables import save_table


def test_save_table_backs_up_existing_output(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "precious.txt").write_text("keep me")
    assert save_table(spark.range(3), f"{tmp_path}/table/").count() == 3
    assert [path.read_text() for path in tmp_path.glob("_replaced/*/precious.txt")] == [
        "keep me"
    ]


def test_filesystem_only_deletes_directories_it_created(spark, tmp_path):
    fs = HadoopFileSystem(spark)
    with pytest.raises(FileExistsError):
        fs.claim(str(tmp_path))
    with pytest.raises(PermissionError):
        fs.release(str(tmp_path))
    with fs.staging(str(tmp_path)) as staging_dir:
        assert Path(staging_dir).is_dir()
    assert list(tmp_path.iterdir()) == []


def test_scratch_tables_use_checkpoint_dir_and_cleanup_ignores_other_processes(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    (checkpoint_dir / "trajkit-of-another-process").mkdir()
    assert all(
        str(checkpoint_dir) in path for path in materialize(spark.range(3)).inputFiles()
    )
    clear_scratch()
    assert [path.name for path in checkpoint_dir.glob("trajkit-*")] == [
        "trajkit-of-another-process"
    ]
    assert materialize(spark.range(3)).count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(cluster_session, "table")
