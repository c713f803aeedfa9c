"""The command-line runner finds every job and runs one."""

import json
import os
import subprocess
import sys
from candela.plans.serving import read_partitioned_index
from tests.compare import data_dir


def test_cli_writes_a_result(tmp_path):
    out = tmp_path / "out"
    subprocess.run(
        [sys.executable, "-m", "candela", "basic_stats", data_dir("sf0.001"), "--output", str(out)],
        check=True, capture_output=True, timeout=600,
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
    )
    assert any(p.suffix == ".parquet" for p in out.iterdir())
