"""Command line: ``python -m zipcontours build --tables DIR --stage-dir DIR``.

Runs (or resumes) the boundary build over staged Parquet inputs and prints the number of
postal codes per tier. The exports are written under the stage folder; ``--stop-after``
runs the build up to one stage, as a step of a longer run.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="zipcontours")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="build one boundary per postal code")
    b.add_argument("--tables", required=True, help="folder with the staged Parquet inputs")
    b.add_argument("--stage-dir", required=True, help="shared folder for stages and exports")
    b.add_argument("--stop-after", default=None, help="stop once this stage is committed")
    b.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    from zipcontours.plans.boundary_jobs import new_build
    from zipcontours.plans.build import STAGES, BuildStopped
    from zipcontours.session import build_session

    if args.stop_after and args.stop_after not in STAGES:
        parser.error(f"--stop-after must be one of {', '.join(STAGES)}")
    spark = build_session("zipcontours-build", args.master)
    build = new_build(spark, args.tables, args.stage_dir, stop_after=args.stop_after)
    try:
        result = build.run()
    except BuildStopped as stopped:
        print(f"stopped after stage {stopped}")
        return 0
    for row in result.groupBy("tier").agg(F.count(F.lit(1)).alias("n")).orderBy("tier").collect():
        print(f"{row['tier']}\t{row['n']}")
    print(f"csv\t{build.output_path('export_csv')}")
    print(f"geojson\t{build.output_path('export_geojson')}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
