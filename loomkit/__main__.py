"""Run one job from the command line.

    python -m loomkit plans.text:top_bigrams /data/tables --show 10
    python -m loomkit plans.graph:triangle_list /data/tables --out /data/out/triangles

The job is named as ``<module under loomkit>:<function>``; the function takes
``(spark, base_dir)``.  The result is shown, or written as Parquet to a folder
that must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from loomkit.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the named job and show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m loomkit", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module:function, for example plans.text:word_count")
    parser.add_argument("base_dir", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default="local[*]", help="Spark master (default local[*])")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"loomkit.{module_name}"), func_name)
    spark = build_session(master=args.master)
    result = job(spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
