"""Command line: ``python -m murmuration JOB ...``.

Jobs on a folder of tables take ``DATA_DIR OUT``: the names in
``murmuration.plans.jobs.JOBS``, ``kmeans`` (a k-means run folder from
``points`` and ``centers``), ``kmeans-resume`` and ``quarantine`` (valid and
quarantined activity lines in the folders ``valid`` and ``quarantine``).

``load-activity ACTIVITY FILES OUT`` adds the actions in delivered text files to
the activity table and writes the new table to ``OUT``.

Two jobs take text files: ``tasks PROFILES FOLLOWS ACTIVITY OUT`` runs the
standard reports, and ``kmeans-files POINTS CENTERS OUT`` clusters points.
"""

from __future__ import annotations

import argparse
import json

from murmuration.operators.loading import load_activity
from murmuration.plans import clustering, jobs, tasks
from murmuration.session import create_session
from murmuration.sources import tables
from murmuration.sources.text import read_lines


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="murmuration")
    parser.add_argument("--master", default=None)
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    arguments = {name: ("data_dir", "out") for name in [*sorted(jobs.JOBS), "kmeans", "kmeans-resume", "quarantine"]}
    arguments |= {"tasks": ("profiles", "follows", "activity", "out"), "kmeans-files": ("points", "centers", "out"),
                  "load-activity": ("activity", "files", "out")}
    for name, positional in arguments.items():
        command = commands.add_parser(name)
        command.add_argument("--master", default=argparse.SUPPRESS)
        for argument in positional:
            command.add_argument(argument)
        if name in ("kmeans", "kmeans-files"):
            command.add_argument("--max-rounds", type=int, default=clustering.MAX_ROUNDS)
            command.add_argument("--threshold", type=float, default=clustering.THRESHOLD)
            command.add_argument("--output-mode", default="centers")
        if name == "tasks":
            command.add_argument("--only", choices=sorted(tasks.TASKS), nargs="+", default=sorted(tasks.TASKS))
    return parser


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = create_session(master=args.master)
    if args.job == "tasks":
        tasks.run_tasks(spark, args.profiles, args.follows, args.activity, args.out, args.only)
    elif args.job == "load-activity":
        print(json.dumps(load_activity(spark.read.parquet(args.activity), read_lines(spark, args.files), args.out)))
    elif args.job == "kmeans-files":
        fit = clustering.run_kmeans_files(spark, args.points, args.centers, args.out, args.max_rounds,
                                          args.threshold, args.output_mode)
        print(json.dumps({"rounds_run": fit.rounds_run, "converged": fit.converged}))
    elif args.job == "kmeans":
        fit = clustering.run_kmeans(tables.points(spark, args.data_dir), tables.centers(spark, args.data_dir),
                                    args.out, args.max_rounds, args.threshold, args.output_mode)
        print(json.dumps({"rounds_run": fit.rounds_run, "converged": fit.converged}))
    elif args.job == "kmeans-resume":
        fit = clustering.resume_kmeans(tables.points(spark, args.data_dir), args.out)
        print(json.dumps({"rounds_run": fit.rounds_run, "converged": fit.converged}))
    elif args.job == "quarantine":
        out = args.out.rstrip("/")
        print(json.dumps(jobs.run_quarantine(spark, args.data_dir, f"{out}/valid", f"{out}/quarantine")))
    else:
        jobs.run_job(spark, args.job, args.data_dir, args.out)


if __name__ == "__main__":
    main()
