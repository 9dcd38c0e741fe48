"""The command line: load the corpus, build side inputs, run reports and follow arriving shards."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from presslens import defaults, plans
from presslens.jobs import ingest, side_inputs, study, word_index
from presslens.session import build_session
from presslens.sources import csv_files
from presslens.sources.corpus import read_with_schema_drift
from presslens.sources.schemas import SchemaError
from presslens.sources.workspace import temporary_tables
from presslens.streaming import crawl, reports

# Maps each streaming job name to its class and the side inputs it takes after inbox and store.
_STREAMING_JOBS = {
    "ingest": (crawl.IngestShards, ()),
    "late-articles": (crawl.LateArticles, ()),
    "new-urls": (crawl.NewUrls, ()),
    "publisher-sessions": (crawl.PublisherSessions, ()),
    "monthly-counts": (reports.MonthlyLanguageCounts, ()),
    "top-countries": (reports.TopCountries, ("countries",)),
    "topic-weekly": (reports.WeeklyTopicShare, ("lexicon",)),
    "gender-ratio": (reports.GenderRatio, ("names", "countries")),
}


class UsageError(ValueError):
    """Raised for an invalid combination of command-line options."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first result rows, or write the full result to CSV."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is None:
        for name, analysis in get_analyses().items():
            print(f"{name:32}{inspect.getdoc(analysis).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("presslens").setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        with temporary_tables(spark):
            _output_result(options.command(spark, options), options)
    except (FileExistsError, FileNotFoundError, SchemaError, UsageError) as error:
        parser.exit(2, f"presslens: {error}\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(2, f"presslens: {error}\n")


def get_analyses() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``presslens.plans`` that take ``data_dir``, keyed by name."""
    analyses = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name)
        ):
            is_module_function = (
                inspect.isfunction(function) and function.__module__ == module_info.name
            )
            if (
                is_module_function
                and name[0] != "_"
                and "data_dir" in inspect.signature(function).parameters
            ):
                analyses[name] = function
    return dict(sorted(analyses.items()))


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.csv:
        csv_files.write_csv(result, options.csv)
    elif options.show:
        result.show(options.show, truncate=False)


def _build_study_inputs(corpus: str, options: argparse.Namespace) -> study.Inputs:
    return study.Inputs(
        corpus,
        options.years,
        options.lexicon,
        options.names_by_language,
        options.names_by_country,
        options.countries,
    )


def _reports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    inputs = _build_study_inputs(options.corpus, options)
    return study.run_reports(
        spark, inputs, options.output, options.reports, options.redo
    )


def _study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    inputs = _build_study_inputs(options.destination, options)
    return study.run_study_from_shards(
        spark, options.listing, options.source, inputs, options.output, options.start
    )


def _get_ingest_kwargs(options: argparse.Namespace) -> dict:
    paths = {
        name: getattr(options, name) for name in ("listing", "source", "destination")
    }
    return paths | {
        "pace": ingest.Pace(options.shards_per_commit, options.concurrent_commits)
    }


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return ingest.ingest_full_corpus(
        spark, start=options.start, **_get_ingest_kwargs(options)
    ).landed()


def _reload(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    requested_shards = (
        csv_files.read_requests(spark, options.only) if options.only else None
    )
    result = ingest.reload_shards(
        spark, start=options.start, only=requested_shards, **_get_ingest_kwargs(options)
    )
    return result.inventory()


def _ingest_sample(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result = ingest.ingest_sample_corpus(
        spark, years=options.years, **_get_ingest_kwargs(options)
    )
    return result.landed()


def _index(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return word_index.build_index(
        read_with_schema_drift(spark, options.corpus, options.years), options.index
    )


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return word_index.search_index(
        options.index, csv_files.read_lexicon(spark, options.searches)
    )


def _glossary(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return side_inputs.extract_glossary(
        spark, options.pages, options.output, options.codes, options.skip_last_pages
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_class, input_names = _STREAMING_JOBS[options.job]
    readers = {
        "countries": csv_files.read_countries,
        "lexicon": csv_files.read_lexicon,
        "names": csv_files.read_names,
    }
    for name in input_names:
        if name != "countries" and getattr(options, name) is None:
            raise UsageError(f"{options.job} needs --{name}")
    tables = [readers[name](spark, getattr(options, name)) for name in input_names]
    job = job_class(spark, options.inbox, options.store, *tables)
    job.start(options.interval, options.files_per_batch).awaitTermination()
    return job.result()


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    analysis = get_analyses()[options.analysis]
    if options.output is None:
        return analysis(spark, options.data)
    if "output" not in inspect.signature(analysis).parameters:
        raise UsageError(
            f"{options.analysis} keeps no tables of its own; save it with --csv"
        )
    return analysis(spark, options.data, output=options.output)


def _years(text: str) -> range:
    first, _, last = text.partition("-")
    years = range(int(first), int(last or first) + 1)
    if not years:
        raise argparse.ArgumentTypeError(f"{text} ends before it starts")
    return years


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="presslens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, **required_paths: str
    ) -> Callable:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        for option, help_text in required_paths.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--show", type=int, default=100, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--csv", metavar="PATH", help="write all result rows there instead"
        )
        return subparser.add_argument

    years_kwargs = {
        "type": _years,
        "default": defaults.STUDY_YEARS,
        "help": "such as 2016-2024 or 2020",
    }
    lexicon_kwargs = {
        "metavar": "CSV",
        "help": "language code and term, with | as quote character",
    }
    names_kwargs = {
        "metavar": "CSV",
        "help": "first-name dictionary with the columns name and gender",
    }
    countries_kwargs = {
        "metavar": "CSV",
        "help": "columns domain and country; there is a default map",
    }
    ingest_path_help = {
        "listing": "the file host's answers: a Parquet table, or raw .json files",
        "source": "folder with the shard files",
        "destination": "corpus root",
    }
    start_kwargs = {"metavar": "SHARD", "help": "begin at this entry of the listing"}

    def add_study_inputs(add_arg: Callable) -> None:
        add_arg("--years", **years_kwargs)
        add_arg("--lexicon", **lexicon_kwargs)
        add_arg("--names-by-language", **names_kwargs)
        add_arg("--names-by-country", **names_kwargs)
        add_arg("--countries", **countries_kwargs)

    def add_ingest_command(name: str, handler: Callable, summary: str) -> Callable:
        add_arg = add_command(name, handler, summary, **ingest_path_help)
        add_arg(
            "--shards-per-commit",
            type=int,
            default=ingest.SHARDS_PER_COMMIT,
            metavar="N",
        )
        add_arg(
            "--concurrent-commits",
            type=int,
            default=ingest.CONCURRENT_COMMITS,
            metavar="N",
        )
        return add_arg

    add_arg = add_command(
        "reports",
        _reports,
        "run the study reports, skipping those that an earlier run finished",
        corpus="corpus root with year folders",
        output="folder for the reports",
    )
    add_arg("--reports", nargs="+", choices=study.REPORTS, default=study.REPORTS)
    add_arg(
        "--redo",
        action="store_true",
        help="make finished reports again, as after a new load",
    )
    add_study_inputs(add_arg)

    add_arg = add_command(
        "study",
        _study,
        "load the shards, then run all reports",
        **ingest_path_help,
        output="folder",
    )
    add_arg("--start", **start_kwargs)
    add_study_inputs(add_arg)

    add_arg = add_ingest_command(
        "ingest", _ingest, "load the shards of the full listing"
    )
    add_arg("--start", **start_kwargs)

    add_arg = add_ingest_command(
        "reload", _reload, "replace stored shards, as after an interrupted load"
    )
    add_arg("--start", **start_kwargs)
    add_arg(
        "--only",
        metavar="CSV",
        help="load just the shards in this list, whatever --start says",
    )

    add_arg = add_ingest_command(
        "ingest-sample", _ingest_sample, "load the shards of the sample listings"
    )
    add_arg("--years", **years_kwargs)

    add_arg = add_command(
        "index",
        _index,
        "index every word",
        corpus="corpus root",
        index="index to write",
    )
    add_arg("--years", **years_kwargs)

    add_command(
        "search",
        _search,
        "find phrases in an index",
        index="index",
        searches=lexicon_kwargs["help"],
    )

    add_arg = add_command(
        "glossary",
        _glossary,
        "turn glossary pages into a lexicon",
        pages="Parquet table of page texts",
        output="lexicon to write",
    )
    add_arg(
        "--codes",
        nargs="+",
        default=defaults.GLOSSARY_CODES,
        help="codes that open an entry",
    )
    add_arg(
        "--skip-last-pages",
        type=int,
        default=defaults.GLOSSARY_SKIP_LAST_PAGES,
        metavar="N",
    )

    add_arg = add_command(
        "stream",
        _stream,
        "follow arriving shards",
        inbox="folder in which shards arrive",
        store="folder for the job's tables and progress",
    )
    add_arg("job", choices=_STREAMING_JOBS)
    add_arg(
        "--interval",
        help="such as '5 minutes'; without it, stop when the inbox is done",
    )
    add_arg("--files-per-batch", type=int, metavar="N")
    add_arg("--lexicon", **lexicon_kwargs)
    add_arg("--names", **names_kwargs)
    add_arg("--countries", **countries_kwargs)

    add_arg = add_command(
        "run", _run, "run one analysis", data="folder with the Parquet tables"
    )
    add_arg(
        "analysis",
        choices=get_analyses(),
        metavar="ANALYSIS",
        help="see the list command",
    )
    add_arg(
        "--output",
        metavar="PATH",
        help="folder for the tables or model that the analysis keeps",
    )

    subparsers.add_parser("list", help="name the analyses").set_defaults(command=None)
    return parser
