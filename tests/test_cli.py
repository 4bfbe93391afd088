"""The command-line runner prints a job's result."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_single_month_report_from_the_shell(sf0001, tmp_path):
    env = dict(os.environ, PYTHONPATH=ROOT)
    out = tmp_path / "result"
    done = subprocess.run(
        [sys.executable, "-m", "ledgerwarden", "single_month_report", sf0001, "period=202502", "--master", "local[2]", "--out", str(out)],
        env=env,
        cwd=str(tmp_path),
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert (out / "_SUCCESS").exists()


def test_unknown_job_is_refused(sf0001):
    env = dict(os.environ, PYTHONPATH=ROOT)
    done = subprocess.run(
        [sys.executable, "-m", "ledgerwarden", "no_such_job", sf0001], env=env, capture_output=True, text=True, timeout=120
    )
    assert done.returncode != 0 and "invalid choice" in done.stderr
