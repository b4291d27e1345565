"""Run one job from the command line, e.g. under spark-submit.

    spark-submit tarmac/cli.py state_delay_rate s3a://bucket/flights --show 20
    python -m tarmac.cli flight_report_batch /data/flights --out /data/reports

The job's result is written as Parquet to ``--save`` when given, the first
rows are printed with ``--show`` and its physical plan with ``--explain``.
Jobs that publish files take ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tarmac.plans import batch, models, network, preparation, reports, stored, upkeep
from tarmac.session import build_session
from tarmac.streaming import flights as streaming


def available_jobs() -> dict:
    """Every job function of the plans and streaming modules, by name."""
    jobs = {}
    for module in (preparation, reports, stored, upkeep, batch, network, models, streaming):
        for name, fn in vars(module).items():
            if (name.startswith("_") or not inspect.isfunction(fn)
                    or fn.__module__ != module.__name__):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name.removesuffix("_job")] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(description="Run one airline analytics job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the input Parquet tables")
    parser.add_argument("--out", help="output folder for jobs that publish files")
    parser.add_argument("--save", help="write the job's result as Parquet here")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan of the job's result")
    parser.add_argument("--cluster", action="store_true", help="apply large-cluster settings")
    args = parser.parse_args(argv)

    spark = build_session(cluster=args.cluster)
    fn = jobs[args.job]
    kwargs = {}
    if args.out:
        for key in ("out_dir", "location"):
            if key in inspect.signature(fn).parameters:
                kwargs[key] = args.out
    result = fn(spark, args.data_dir, **kwargs)
    if args.explain:
        result.explain("formatted")
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
