"""Command line for the jobs, for use with ``spark-submit``.

    spark-submit --py-files pomona.zip pomona/cli.py extract ROOT OUT [--quarantine Q] [--onnx MODEL]
    spark-submit --py-files pomona.zip pomona/cli.py reduce FEATURES PARQUET_OUT CSV_OUT [--k 42]
    spark-submit --py-files pomona.zip pomona/cli.py extract-and-reduce ROOT OUT_DIR [--k 42] [--onnx MODEL]
    spark-submit --py-files pomona.zip pomona/cli.py quarantine-balance ROOT OUT
    spark-submit --py-files pomona.zip pomona/cli.py report NAME TABLES_DIR OUT

(``python -m pomona.cli ...`` starts a local session the same way.)  ``report`` runs one named
report over a folder of stored tables and writes its result as Parquet;
``quarantine-balance`` writes per-class balance before and after undecodable
files are quarantined, for an image tree.
Every path may be a local folder or any Hadoop URI.  The session comes from
``spark-submit``; nothing here sets cluster sizes.
"""

from __future__ import annotations

import argparse
import inspect
import json
import os
import sys

from pyspark.sql import SparkSession

if __package__ in (None, ""):
    # run as a file (spark-submit pomona/cli.py): make the package importable
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _backbone(onnx: str | None):
    from pomona.operators.embedding import OnnxBackbone, PooledProjectionBackbone

    return OnnxBackbone(onnx) if onnx else PooledProjectionBackbone()


def _reports() -> dict:
    from pomona.plans import collection, decoded, feature_store, reduction, similarity

    out = {}
    for module in (collection, feature_store, reduction, decoded, similarity):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pomona", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    ex = sub.add_parser("extract", help="image tree -> labelled feature table")
    ex.add_argument("root")
    ex.add_argument("out")
    ex.add_argument("--quarantine")
    ex.add_argument("--onnx")
    ex.add_argument("--partitions", type=int)
    ex.add_argument("--batch-size", type=int, default=32)

    red = sub.add_parser("reduce", help="stored features -> PCA-reduced Parquet and CSV")
    red.add_argument("features")
    red.add_argument("parquet_out")
    red.add_argument("csv_out")
    red.add_argument("--k", type=int, default=42)

    both = sub.add_parser("extract-and-reduce", help="the whole pipeline")
    both.add_argument("root")
    both.add_argument("out_dir")
    both.add_argument("--k", type=int, default=42)
    both.add_argument("--onnx")

    bal = sub.add_parser("quarantine-balance", help="image tree -> per-class balance before and after quarantine")
    bal.add_argument("root")
    bal.add_argument("out")

    rep = sub.add_parser("report", help="run a named report over stored tables")
    rep.add_argument("name")
    rep.add_argument("tables_dir")
    rep.add_argument("out")
    rep.add_argument("--root", help="root of the listed collection, as written in its paths")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pomona-{args.command}").getOrCreate()

    from pomona.plans import extraction, reduction

    if args.command == "extract":
        result = extraction.extract_features(
            spark, args.root, args.out, _backbone(args.onnx), args.quarantine, args.partitions, args.batch_size
        )
        summary = {"scanned": result.n_scanned, "quarantined": result.n_quarantined, "features": args.out}
    elif args.command == "reduce":
        result = reduction.reduce_features(spark, args.features, args.parquet_out, args.csv_out, args.k)
        summary = {"rows": result.n_rows, "total_explained_variance_ratio": result.total_ratio}
    elif args.command == "extract-and-reduce":
        base = args.out_dir.rstrip("/")
        ext, red_result = extraction.extract_and_reduce(
            spark, args.root, f"{base}/features", f"{base}/reduced", f"{base}/reduced_csv",
            _backbone(args.onnx), args.k, f"{base}/quarantine",
        )
        summary = {"scanned": ext.n_scanned, "rows": red_result.n_rows,
                   "total_explained_variance_ratio": red_result.total_ratio}
    elif args.command == "quarantine-balance":
        extraction.label_balance_after_quarantine(spark, args.root).write.mode("overwrite").parquet(args.out)
        summary = {"report": "label_balance_after_quarantine", "out": args.out}
    else:
        reports = _reports()
        if args.name not in reports:
            parser.error(f"unknown report {args.name!r}; choose from {', '.join(sorted(reports))}")
        report = reports[args.name]
        takes_root = "root" in inspect.signature(report).parameters
        if args.root and not takes_root:
            parser.error(f"report {args.name!r} does not depend on a collection root")
        report(spark, args.tables_dir, **({"root": args.root} if args.root else {})).write.mode("overwrite").parquet(args.out)
        summary = {"report": args.name, "out": args.out}
    print(json.dumps(summary))
    return 0


if __name__ == "__main__":
    sys.exit(main())
