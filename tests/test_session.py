"""Sessions started in a process of their own, without inherited settings."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap


def run_python(code: str, conf_dir) -> subprocess.CompletedProcess:
    """Run code with the Spark defaults in ``conf_dir`` instead of the machine's."""
    return subprocess.run([sys.executable, "-c", textwrap.dedent(code)], capture_output=True,
                          text=True, timeout=300, env=os.environ | {"SPARK_CONF_DIR": str(conf_dir)})


def test_storing_job_runs_with_a_work_dir_and_explains_a_missing_one(tmp_path, sf0001):
    job = f"""
        from auditlake.plans import legacy
        from auditlake.session import build_session
        spark = build_session("plain", "local[2]", {{"spark.sql.warehouse.dir": {str(tmp_path)!r}}},
                              work_dir=WORK_DIR)
        print("rows", legacy.sorted_audit_rows_job(spark, {sf0001!r}).count())
    """
    given = run_python(f"WORK_DIR = {str(tmp_path / 'work')!r}\n" + textwrap.dedent(job), tmp_path)
    assert given.returncode == 0, given.stderr[-2000:]
    assert int(given.stdout.split("rows")[-1]) > 0
    missing = run_python("WORK_DIR = None\n" + textwrap.dedent(job), tmp_path)
    assert missing.returncode != 0
    assert "spark.checkpoint.dir" in missing.stderr
