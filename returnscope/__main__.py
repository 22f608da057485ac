"""Command line: ``python -m returnscope <job> <feeds folder> [rows]``.

Runs one job from ``returnscope.plans.jobs`` and prints its first rows.
Under ``spark-submit`` the cluster's master and settings apply.
"""

from __future__ import annotations

import sys

from returnscope.plans import jobs
from returnscope.session import get_session


def main(argv: list[str]) -> int:
    if len(argv) < 2 or not hasattr(jobs, argv[0]) or argv[0].startswith("_"):
        names = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                       and n not in {"DataFrame", "SparkSession", "Feeds", "PublishedTable",
                                    "fact_from_feeds"})
        print("usage: python -m returnscope <job> <feeds folder> [rows]")
        print("jobs: " + ", ".join(names))
        return 2
    spark = get_session()
    rows = int(argv[2]) if len(argv) > 2 else 20
    getattr(jobs, argv[0])(spark, argv[1]).show(rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
