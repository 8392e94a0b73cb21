"""How long issues stood over the runs of an audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ISSUE = ["site", "subject", "severity", "issue"]


def issue_spells(runs: DataFrame, issues: DataFrame) -> DataFrame:
    """One row per spell: an unbroken series of a site's runs that show an issue.

    ``runs`` has ``path``, ``site`` and ``run_ts`` of each report; ``issues`` has ``path``, ``item``, ``severity`` and
    ``message``. Of reports with equal site and time the greatest path counts. Issues whose texts
    differ only in numbers are one issue. Runs without issues count, so an issue that returns starts
    a new spell. ``fixed_at`` is the time of the site's next run, NULL while the issue stands.

    A site's runs are numbered by a window over one small row per report; issues never share a
    window with those of other subjects.
    """
    counted = runs.groupBy("site", "run_ts").agg(F.max("path").alias("path"))
    order = Window.partitionBy("site").orderBy("run_ts")
    numbered = counted.withColumns({"run": F.row_number().over(order), "next_ts": F.lead("run_ts").over(order)})
    text = F.regexp_replace("message", "[0-9]+", "#")
    seen = issues.select("path", F.col("item").alias("subject"), "severity", text.alias("issue")).distinct().join(numbered, "path")
    place = F.row_number().over(Window.partitionBy(*ISSUE).orderBy("run"))
    return seen.withColumn("spell", F.col("run") - place).groupBy(*ISSUE, "spell").agg(
        F.min("run_ts").alias("first_seen"), F.max("run_ts").alias("last_seen"), F.count(F.lit(1)).alias("runs"),
        F.max_by("next_ts", "run").alias("fixed_at"),
    ).drop("spell")
