"""Tests that a run cleans up only the scratch directories it created."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle

from strandwise.session import run_concurrently
from strandwise.sources.workspace import (
    materialize,
    output_folder,
    scratch_scope,
    scratch_table,
    write_table,
)
from tests.support import Stopped, get_scratch_file_sizes

SHORT_RUN_SCRIPT = """
import sys
from strandwise.session import build_session
from strandwise.sources.workspace import output_folder, scratch_table, write_table

spark = build_session("local[1]", {"spark.checkpoint.dir": sys.argv[1]})
write_table(scratch_table(spark.range(3)), output_folder(spark, None, "result"))
spark.stop()
"""


def test_scratch_scope_removes_only_its_own_files_on_failure(spark):
    existing_df = scratch_table(spark.range(3))
    scratch_before = get_scratch_file_sizes(spark)
    with pytest.raises(Stopped), scratch_scope(spark):
        run_concurrently(
            spark, lambda: scratch_table(existing_df), lambda: materialize(existing_df)
        )
        output_df = write_table(existing_df, output_folder(spark, None, "kept"))
        raise Stopped
    assert all(
        path.parent.name.startswith("kept")
        for path in get_scratch_file_sizes(spark).keys() - scratch_before.keys()
    )
    assert existing_df.count() == output_df.count() == 3


def test_materialize_is_picklable_for_task_closures():
    assert cloudpickle.loads(cloudpickle.dumps(materialize)).__name__ == "materialize"


def test_unscoped_scratch_tables_are_removed_on_process_exit(tmp_path):
    (tmp_path / "scratch-of-another-run").mkdir()
    subprocess.run(
        [sys.executable, "-c", SHORT_RUN_SCRIPT, tmp_path],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=300,
    )
    assert [path.name for path in tmp_path.glob("scratch-*")] == [
        "scratch-of-another-run"
    ]
    assert list(tmp_path.glob("result-*/part-*"))
