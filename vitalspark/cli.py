"""Command-line entry points for ``spark-submit`` (or ``python -m``).

    vitalspark train    --tables DIR --work DIR
    vitalspark score    --model DIR --requests PATH --log DIR [--output DIR] [--csv]
    vitalspark monitor  --tables DIR --model DIR --work DIR
    vitalspark profile  --tables DIR --output DIR
    vitalspark ingest   --tables DIR --output DIR
    vitalspark land     --files DIR --tables DIR --output DIR
    vitalspark history  --log DIR --tables DIR

``--tables`` is a folder of Parquet tables named as the jobs expect
(``exam_records.parquet``, ``scoring_batches.parquet``, ...).  Outputs go to
new folders; existing ones are never replaced.  ``land`` and ``score`` add to
their output and log, which later runs go on with.
"""

from __future__ import annotations

import argparse
import logging

from vitalspark.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="vitalspark")
    sub = parser.add_subparsers(dest="command", required=True)
    t = sub.add_parser("train", help="prepare, cross-validate, tune, compare and save the best model")
    t.add_argument("--tables", required=True)
    t.add_argument("--work", required=True)
    s = sub.add_parser("score", help="score requests with a saved model and log every batch once")
    s.add_argument("--model", required=True)
    s.add_argument("--requests", required=True)
    s.add_argument("--log", required=True)
    s.add_argument("--output")
    s.add_argument("--csv", action="store_true", help="requests are header CSV files")
    m = sub.add_parser("monitor", help="drift tests and accuracy before and after a shift")
    m.add_argument("--tables", required=True)
    m.add_argument("--model", required=True)
    m.add_argument("--work", required=True)
    p = sub.add_parser("profile", help="exploratory profile of the exam tables")
    p.add_argument("--tables", required=True)
    p.add_argument("--output", required=True)
    i = sub.add_parser("ingest", help="parse raw exam lines into typed rows and a quarantine")
    i.add_argument("--tables", required=True)
    i.add_argument("--output", required=True)
    n = sub.add_parser("land", help="add raw exam files that landed since the last run to the typed exams")
    n.add_argument("--files", required=True)
    n.add_argument("--tables", required=True)
    n.add_argument("--output", required=True)
    h = sub.add_parser("history", help="accuracy of every scored batch by the diagnoses confirmed so far")
    h.add_argument("--log", required=True)
    h.add_argument("--tables", required=True)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(app_name=f"vitalspark-{args.command}")
    if args.command == "train":
        from vitalspark.plans.training import train_and_select
        train_and_select(spark, args.tables, work_dir=args.work).show(truncate=False)
    elif args.command == "score":
        from vitalspark.plans.scoring import score_batches
        from vitalspark.sources.files import as_requests, read_scoring_csv
        if args.csv:
            requests = as_requests(read_scoring_csv(spark, args.requests), args.requests)
        else:
            requests = spark.read.parquet(args.requests)
        scored = score_batches(spark, args.model, requests, args.log, args.output)
        scored.groupBy("label").count().show()
    elif args.command == "monitor":
        from vitalspark.plans.monitoring import run_monitoring
        from vitalspark.plans.scoring import load_model
        out = run_monitoring(spark, args.tables, load_model(args.model), args.work)
        out["drift_report"].show(truncate=False)
        out["comparison"].show()
        out["history"].show(truncate=False)
    elif args.command == "profile":
        from vitalspark.plans.exam_reports import profile_training_data
        profile_training_data(spark, args.tables).write.parquet(args.output)
    elif args.command == "ingest":
        from vitalspark.plans.ingest import run_exam_file_ingest
        run_exam_file_ingest(spark, args.tables, args.output).groupBy("site_code").count().show()
    elif args.command == "land":
        from vitalspark.sources.tables import read_table
        from vitalspark.streaming.landed_files import add_landed_files
        sites = read_table(spark, args.tables, "sites")
        add_landed_files(spark, args.files, sites, args.output).groupBy("site_code").count().show()
    elif args.command == "history":
        from vitalspark.plans.outcomes import accuracy_history
        from vitalspark.sources.tables import read_table
        outcomes = read_table(spark, args.tables, "outcomes")
        accuracy_history(spark.read.parquet(args.log), outcomes).orderBy("seq").show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
