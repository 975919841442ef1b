"""Command-line interface. Run `python -m threadmill --help` to list the commands."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from threadmill import dump
from threadmill.jobs.catalog import AREAS, Job, all_jobs, jobs_in
from threadmill.models import logistic
from threadmill.models.evaluation import FITTERS
from threadmill.models.labels import TOP_K
from threadmill.models.saving import load_classifier, save_classifier
from threadmill.models.tag_vectors import SkipGram, load_tag_vectors, related_tags
from threadmill.plans.cohorts import VETERAN_WINDOW, ActivityWindow
from threadmill.schema import TABLE_BY_FOLDER
from threadmill.session import build_session
from threadmill.sources.lines import require_inputs, stream_lines
from threadmill.sources.loading import DumpLoad
from threadmill.sources.publishing import publish_tables
from threadmill.sources.upserts import UPSERT_SPEC_BY_TABLE
from threadmill.sources.workspace import scratch_space
from threadmill.streaming import ingest

_OPTION_PARSERS = {
    "int": int,
    "int | None": int,
    "float": float,
    "Sequence[str]": lambda text: text.split(","),
    "Sequence[int]": lambda text: list(map(int, text.split(","))),
    "Sequence[float]": lambda text: list(map(float, text.split(","))),
}
_PATH_ERROR_MESSAGES = {
    "PATH_NOT_FOUND": "Input not found",
    "PATH_ALREADY_EXISTS": "Output already exists",
}


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return dump.write_report(spark, args.posts, args.users, args.output)


def _veterans(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return dump.compare_veterans(
        spark, args.posts, args.users, ActivityWindow(*args.days)
    )


def _skip_gram_settings(args: argparse.Namespace) -> SkipGram:
    return SkipGram(
        **{
            field.name: getattr(args, field.name)
            for field in dataclasses.fields(SkipGram)
        }
    )


def _learn_tags(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return dump.train_tag_vectors(
        spark, args.posts, args.output, _skip_gram_settings(args)
    ).drop("vector")


def _related_tags(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.vectors:
        return related_tags(load_tag_vectors(spark, args.vectors), args.tag, args.k)
    return dump.related_tags(
        spark, args.posts, args.tag, args.k, _skip_gram_settings(args)
    )


def _model_settings(args: argparse.Namespace) -> dict[str, object]:
    grid = logistic.build_param_grid(args.num_features, args.reg_params)
    return {"model": args.model, "top_k": args.top_k, "grid": grid, "folds": args.folds}


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return dump.predict_top_tag(spark, args.train, args.test, **_model_settings(args))


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    classifier = dump.train_classifier(spark, args.train, **_model_settings(args))
    save_classifier(spark, classifier, args.output)
    return spark.createDataFrame(
        list(enumerate(classifier.top_tags, 1)), "rank int, top_tag string"
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return dump.score_questions(
        spark, load_classifier(spark, args.classifier), args.posts
    )


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return dump.evaluate_classifiers(
        spark,
        {path: load_classifier(spark, path) for path in args.classifier},
        args.posts,
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    require_inputs(spark, args.input)
    lines = stream_lines(spark, args.input)
    table = TABLE_BY_FOLDER[args.table]
    if not args.newest:
        sink = ingest.load_records(lines, table, args.output)
    elif table in UPSERT_SPEC_BY_TABLE:
        sink = ingest.upsert_records(lines, UPSERT_SPEC_BY_TABLE[table], args.output)
    else:
        raise ValueError(
            f"--newest needs records that have versions, which {args.table} do not"
        )
    sink.start(args.every).awaitTermination()
    return sink.read()


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    load = DumpLoad(spark, args.output, dict(args.alias))
    load.run(args.dump)
    return publish_tables(load, args.publish) if args.publish else load.file_summary()


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    require_inputs(spark, args.data_dir)
    job = all_jobs()[args.job]
    return job(spark, args.data_dir, **parse_job_options(job, args.options))


def parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` strings into keyword arguments for a job."""
    parameters = {
        parameter.name: parameter
        for parameter in list(inspect.signature(job).parameters.values())[2:]
    }
    options = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it takes: {', '.join(parameters) or 'none'}"
            )
        options[name] = _OPTION_PARSERS.get(parameters[name].annotation, str)(raw_value)
    return options


def _add_skip_gram_options(subparser: argparse.ArgumentParser) -> None:
    for field in dataclasses.fields(SkipGram):
        subparser.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=type(field.default),
            default=field.default,
        )


def _add_model_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument("--model", choices=FITTERS, default="logistic")
    subparser.add_argument(
        "--top-k", type=int, default=TOP_K, help="how many tags count as top tags"
    )
    tuning_group = subparser.add_argument_group("what the tuned model tries")
    tuning_group.add_argument(
        "--num-features", nargs="+", type=int, default=logistic.GRID_BUCKETS
    )
    tuning_group.add_argument(
        "--reg-params", nargs="+", type=float, default=logistic.GRID_PENALTIES
    )
    tuning_group.add_argument("--folds", type=int, default=logistic.FOLDS)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="threadmill", description="Spark jobs for question-and-answer site dumps."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs that `run` accepts")

    def add_command(name: str, action, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--save",
            metavar="DIR",
            help="write the result as Parquet instead of printing it",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=100,
            metavar="ROWS",
            help="how many rows to print",
        )
        subparser.add_argument(
            "--verbose",
            action="store_true",
            help="report the progress of loads and iterations",
        )
        subparser.set_defaults(action=action)
        return subparser

    dir_kwargs = {"required": True, "metavar": "DIR"}
    subparser = add_command(
        "report", _report, "write the five descriptive analyses of a dump"
    )
    for name in ("--posts", "--users", "--output"):
        subparser.add_argument(name, **dir_kwargs)

    subparser = add_command(
        "veterans", _veterans, "compare the first questions of veterans and brief users"
    )
    subparser.add_argument("--posts", nargs="+", **dir_kwargs)
    subparser.add_argument("--users", **dir_kwargs)
    window = (VETERAN_WINDOW.start_day, VETERAN_WINDOW.end_day)
    subparser.add_argument(
        "--days",
        nargs=2,
        type=int,
        default=window,
        metavar=("FIRST", "LAST"),
        help="the veteran window",
    )

    subparser = add_command(
        "learn-tags", _learn_tags, "learn tag vectors and save them; prints the tags"
    )
    subparser.add_argument("--posts", nargs="+", **dir_kwargs)
    subparser.add_argument("--output", **dir_kwargs)
    _add_skip_gram_options(subparser)

    subparser = add_command(
        "related-tags", _related_tags, "list the tags closest to a given one"
    )
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--posts", nargs="+", metavar="DIR", help="learn vectors from these folders"
    )
    source_group.add_argument(
        "--vectors", metavar="DIR", help="use the vectors that learn-tags saved here"
    )
    _add_skip_gram_options(subparser)
    subparser.add_argument("--tag", required=True)
    subparser.add_argument("-k", type=int, default=25, help="how many tags to list")

    subparser = add_command(
        "predict", _predict, "predict which test questions have a top-ten tag"
    )
    for name in ("--train", "--test"):
        subparser.add_argument(name, **dir_kwargs)
    _add_model_options(subparser)

    subparser = add_command(
        "train", _train, "train a top-tag classifier and save it; prints the top tags"
    )
    for name in ("--train", "--output"):
        subparser.add_argument(name, **dir_kwargs)
    _add_model_options(subparser)

    subparser = add_command(
        "score", _score, "apply a saved classifier to the questions in a folder"
    )
    for name in ("--classifier", "--posts"):
        subparser.add_argument(name, **dir_kwargs)

    subparser = add_command(
        "evaluate",
        _evaluate,
        "compare saved classifiers on the tagged questions in a folder",
    )
    subparser.add_argument("--classifier", nargs="+", **dir_kwargs)
    subparser.add_argument("--posts", **dir_kwargs)

    subparser = add_command(
        "follow", _follow, "keep one table current as files land in a folder"
    )
    subparser.add_argument("table", choices=TABLE_BY_FOLDER)
    for name in ("--input", "--output"):
        subparser.add_argument(name, **dir_kwargs)
    subparser.add_argument(
        "--newest",
        action="store_true",
        help="keep only the newest version of each post or user",
    )
    subparser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; by default, catch up and stop",
    )

    subparser = add_command(
        "load",
        _load,
        "load a dump's folders into typed tables; run it again to resume or to add files",
    )
    for name in ("--dump", "--output"):
        subparser.add_argument(name, **dir_kwargs)
    subparser.add_argument(
        "--alias",
        nargs=2,
        action="append",
        default=[],
        metavar=("FOLDER", "TABLE"),
        help="load FOLDER into TABLE",
    )
    subparser.add_argument(
        "--publish", metavar="DIR", help="also write a new data folder for `run`"
    )

    subparser = add_command("run", _run, "run one job on a data folder")
    subparser.add_argument("job", choices=all_jobs(), metavar="JOB")
    subparser.add_argument("data_dir", metavar="DATA_DIR")
    subparser.add_argument(
        "options", nargs="*", metavar="NAME=VALUE", help="keyword arguments of the job"
    )
    return parser


def describe_jobs() -> str:
    lines = []
    for area in AREAS:
        lines.append(area)
        lines += [
            f"  {name:<32}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in jobs_in(area).items()
        ]
    return "\n".join(lines)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(describe_jobs())
        return
    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"threadmill {args.command}")
    try:
        with scratch_space(spark):
            result = args.action(spark, args)
            if args.save:
                result.write.parquet(args.save)
            else:
                result.show(args.show, truncate=60)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        sys.exit(f"threadmill: {error}")
    except AnalysisException as error:
        if error.getCondition() not in _PATH_ERROR_MESSAGES:
            raise
        (path,) = error.getMessageParameters().values()
        sys.exit(f"threadmill: {_PATH_ERROR_MESSAGES[error.getCondition()]}: {path}")
