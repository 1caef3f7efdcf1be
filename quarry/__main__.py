"""Command line.

    python -m quarry similar-movies DATA_DIR [MOVIE_ID] [--metric cosine|pearson]
        With a movie id: print its ten most similar movies with titles. Without one: compute
        every pair score, store it under the output folder and stop.

    python -m quarry run JOB DATA_DIR [--show N] [--save PATH]
        Run one job (a ``*_job`` function of a module in ``quarry.plans``) over a data folder and
        print its first N rows, or store all rows as Parquet at PATH.

Session settings (master, memory, ``spark.checkpoint.dir``, ``quarry.output.dir``) come from
spark-submit or the environment, as for any Spark application.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys

from quarry import plans
from quarry.session import build_session, output_dir


def find_job(name: str):
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"quarry.plans.{info.name}")
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    sim = sub.add_parser("similar-movies")
    sim.add_argument("data_dir")
    sim.add_argument("movie_id", nargs="?", type=int)
    sim.add_argument("--metric", choices=["cosine", "pearson"], default="cosine")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--save")
    args = parser.parse_args(argv)

    spark = build_session(app_name="quarry")
    from quarry import tables
    from quarry.plans import movies
    from quarry.sources.sinks import store_and_reload

    if args.command == "similar-movies":
        ratings = tables.load(spark, args.data_dir, tables.RATINGS)
        catalog = tables.load(spark, args.data_dir, tables.MOVIES)
        if args.movie_id is None:
            pairs = (movies.movie_cosine_pairs(ratings) if args.metric == "cosine"
                     else movies.movie_pearson_pairs(ratings))
            path = f"{output_dir(spark)}/movie_{args.metric}_pairs"
            stored = store_and_reload(spark, pairs, path)
            print(f"stored {stored.count()} pair scores at {path}")
            return 0
        fn = (movies.similar_movies_cosine if args.metric == "cosine"
              else movies.similar_movies_pearson)
        fn(ratings, catalog, args.movie_id).show(truncate=False)
        return 0

    df = find_job(args.job)(spark, args.data_dir)
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
