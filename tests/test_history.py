"""The compacted history of word-emoji totals, over runs that stop and resume on it; the feed is made up."""

import datetime as dt
import os
import subprocess
import sys

from postlens.streaming import history


def test_session_without_a_shared_folder(workdir):
    """A new local session needs no settings to write intermediate tables."""
    code = (
        "from pyspark.sql import functions as F\n"
        "from postlens.session import local_session, scratch_dir\n"
        "from postlens.operators.quality import user_window_activity\n"
        "spark = local_session(2)\n"
        "posts = spark.range(3).select(F.timestamp_seconds('id').alias('created_at'), F.lit(1).alias('user_id'), F.lit(True).alias('is_emoji'))\n"
        "assert user_window_activity(posts).count() == 1\n"
        "assert scratch_dir(spark, 'a').rsplit('/', 2)[0] == scratch_dir(spark, 'b').rsplit('/', 2)[0]\n"
    )
    # An empty configuration folder, so that no preset option hides what the session lacks.
    subprocess.run([sys.executable, "-c", code], check=True, env=os.environ | {"SPARK_CONF_DIR": workdir}, timeout=200)
