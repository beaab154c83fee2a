"""Command line: run the audit, then show the report view or save the result.

Examples::

    python -m pairaudit --data /data/audit --show 20
    python -m pairaudit --predictions er_pairs --truth reviewed_pairs \\
        --exceptions exception_pairs --output /out/audit --format parquet
    python -m pairaudit --data /data/audit --rule-set tight --report --output /out/report
"""

from __future__ import annotations

import argparse

from pairaudit.plans.audit import new_batch_id, report_view, validate
from pairaudit.session import build_session
from pairaudit.sources.rules import load_rule_set
from pairaudit.sources.sinks import write_result
from pairaudit.sources.tables import EXCEPTIONS, PREDICTIONS, RULES, TRUTH, read_source
from pairaudit.spec import CORRECTED, PARITY


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="pairaudit", description=__doc__.splitlines()[0])
    p.add_argument("--data", help="folder holding er_pairs, reviewed_pairs, exception_pairs, match_rules (.parquet)")
    p.add_argument("--predictions", help="table name or path of the scored pairs")
    p.add_argument("--truth", help="table name or path of the reviewed pairs")
    p.add_argument("--exceptions", help="table name or path of the exception pairs")
    p.add_argument("--rules", help="table name or path of the rule table")
    p.add_argument("--rule-set", help="use this rule set of the rule table instead of the default rule")
    p.add_argument("--input-format", default="parquet")
    p.add_argument("--preset", choices=("corrected", "parity"), default="corrected")
    p.add_argument("--batch-id", help="batch id to stamp; default: the run's UTC start, yyyyMMddHHmmss")
    p.add_argument("--report", action="store_true", help="keep only the 13 report columns")
    p.add_argument("--output", help="folder to write to (replaced); without it the result is shown")
    p.add_argument("--format", default="parquet", help="output format: parquet, csv, ...")
    p.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    p.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = build_session(args.master)

    def source(explicit: str | None, name: str) -> str | None:
        if explicit:
            return explicit
        return f"{args.data.rstrip('/')}/{name}.parquet" if args.data else None

    paths = {n: source(getattr(args, a), n) for a, n in
             (("predictions", PREDICTIONS), ("truth", TRUTH), ("exceptions", EXCEPTIONS), ("rules", RULES))}
    if not paths[PREDICTIONS] or not paths[TRUTH]:
        raise SystemExit("give --data, or --predictions and --truth")
    fmt = args.input_format
    predictions = read_source(spark, paths[PREDICTIONS], fmt)
    truth = read_source(spark, paths[TRUTH], fmt)
    exceptions = read_source(spark, paths[EXCEPTIONS], fmt) if paths[EXCEPTIONS] else None
    batch_id = args.batch_id or new_batch_id()

    spec = PARITY if args.preset == "parity" else CORRECTED
    if args.rule_set:
        if not paths[RULES]:
            raise SystemExit("--rule-set needs --rules or --data")
        spec = spec.with_rule(load_rule_set(read_source(spark, paths[RULES], fmt), args.rule_set))

    result = validate(predictions, truth, exceptions, spec, batch_id)
    if args.report:
        result = report_view(result, spec)
    if args.output:
        write_result(result, args.output, args.format)
        print(f"wrote batch {batch_id} to {args.output} ({args.format})")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
