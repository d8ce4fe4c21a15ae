"""The command line: `python -m tiecast <command> --help` explains each command."""

import argparse
import dataclasses
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tiecast import defaults, schemas
from tiecast.operators import cleaning, directory, groups, suggestions
from tiecast.plans import ingest, landing, maintenance, publishing
from tiecast.plans.link_prediction import Folders, LinkPrediction, Settings
from tiecast.plans.sharded_graph import ShardedGraph
from tiecast.queries import catalog, inputs
from tiecast.session import build_session
from tiecast.sources import folders
from tiecast.sources.parquet_files import read_parquet_table, write_parquet_table
from tiecast.sources.scratch import materialize
from tiecast.sources.store import Store
from tiecast.sources.tables import load_table
from tiecast.sources.text_files import read_lines
from tiecast.streaming import links, traffic
from tiecast.streaming.runner import Sink, read_stream

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]

JOBS = (
    "clean_interactions",
    "build_graph",
    "generate_candidates",
    "train_and_evaluate",
    "predict_links",
    "recommend_contacts",
)
LOADERS = {
    "interactions": ingest.ingest_interaction_files,
    "edges": ingest.load_edge_files,
}
STREAMS = {
    job.__name__: job
    for job in (
        traffic.clean_edges,
        traffic.node_profiles,
        traffic.hourly_group_links,
        traffic.resolve_groups,
        traffic.contact_sessions,
        links.candidate_counts,
        links.new_links,
        links.suggestion_hits,
        links.score_requests,
    )
}


def suggest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the six link prediction jobs, or one of them. A stopped run resumes."""
    jobs = LinkPrediction(
        spark,
        Folders.under(options.work_dir, **_get_provided_options(options, Folders)),
        Settings(**_get_provided_options(options, Settings)),
    )
    if options.only == "generate_candidates":
        jobs.generate_candidates(options.shards)
    else:
        getattr(jobs, options.only or "run")()


def analyze(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one analysis of a data folder, and show or store its result."""
    result = catalog.get_queries()[options.name](spark, options.data_dir)
    if options.output:
        with folders.publishing(spark, options.output) as output:
            write_parquet_table(result, output)
    else:
        result.show(truncate=60)


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load CSV exports or supplier edge files that the store does not have yet."""
    LOADERS[options.kind](Store(spark, options.store), read_lines(spark, options.files))


def land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a batch of feed records to the table that is stored by event day."""
    landing.land_batch(_read_feed(spark, options), options.store)


def merge_feed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a batch of feed records to the traffic per pair."""
    store = Store(spark, options.store)
    if not store.layers(maintenance.TRAFFIC):
        edges = inputs.load_edges(spark, options.data_dir)
        maintenance.start_traffic(store, cleaning.simplify_edges(edges))
    maintenance.merge_feed_batch(store, _read_feed(spark, options))


def apply_changes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a batch of directory changes into the node groups."""
    store = Store(spark, options.store)
    if not store.layers(maintenance.MEMBERS):
        maintenance.start_members(
            store, inputs.load_node_groups(spark, options.data_dir)
        )
    maintenance.apply_change_batch(store, _read_group_changes(spark, options))


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the pair scores for the new links in a batch of feed records."""
    store = Store(spark, options.store)
    if not store.layers(maintenance.PAIR_SCORES):
        maintenance.start_pair_scores(store, inputs.links(spark, options.data_dir))
    maintenance.refresh_pair_scores(
        store, cleaning.reciprocal_links(_read_feed(spark, options))
    )


def purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take the nodes that have left, by the data folder's change log, out of the stored graph."""
    store = Store(spark, options.store)
    if not store.layers(maintenance.EDGES):
        nodes = inputs.load_node_groups(spark, options.data_dir)
        edges = groups.repair_edge_groups(
            inputs.load_edges(spark, options.data_dir), nodes
        )
        maintenance.start_graph(store, edges, nodes)
    changes = load_table(spark, options.data_dir, "group_changes")
    for path in maintenance.purge_nodes(store, directory.get_deleted_nodes(changes)):
        log.warning(
            "remove %s: an earlier run wrote it, and it may name purged nodes", path
        )


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the published top ten suggestions by those that are still fresh."""
    names = ("raw_scores", "interactions", "interaction_feed", "group_changes")
    tables = (load_table(spark, options.data_dir, name) for name in names)
    publishing.publish_fresh_suggestions(Store(spark, options.store), *tables)


def update_lists(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the stored Adamic-Adar lists up to date after new contacts and departures."""
    store = Store(spark, options.store)
    if not store.layers(publishing.CONTACTS):
        publishing.initialize_lists(store, inputs.links(spark, options.data_dir))
    departed = directory.get_deleted_nodes(
        load_table(spark, options.data_dir, "group_changes")
    )
    publishing.update_lists(
        store, inputs.load_later_links(spark, options.data_dir), departed
    )


def partition(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the graph in shards of even size that keep contacts together."""
    sharded = ShardedGraph(spark, options.output)
    sharded.write(inputs.links(spark, options.data_dir), options.num_shards)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume a streaming job on the Parquet files that arrive in a folder."""
    job, static = STREAMS[options.job], []
    if job in (links.new_links, links.score_requests, links.suggestion_hits):
        if not options.data_dir:
            raise SystemExit(f"{options.job} needs --data-dir")
        if job is links.suggestion_hits:
            ranked = suggestions.rank_suggestions(
                inputs.load_suggestions(spark, options.data_dir)
            )
            static = [materialize(ranked)]
        else:
            static = [inputs.load_graph(spark, options.data_dir)]
    schema = schemas.PAIR_REQUESTS if job is links.score_requests else schemas.FEED
    arriving = read_stream(spark, options.inbox, schema, options.files_per_batch)
    job(
        arriving, Sink(Store(spark, options.store), options.interval), *static
    ).awaitTermination()


def _read_feed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_parquet_table(spark, options.batch, schemas.FEED)


def _read_group_changes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_parquet_table(spark, options.batch, schemas.GROUP_CHANGES)


def _get_provided_options(options: argparse.Namespace, target: type) -> dict:
    values = {
        field.name: getattr(options, field.name) for field in dataclasses.fields(target)
    }
    return {name: value for name, value in values.items() if value is not None}


_ARGUMENTS = {
    "work_dir": {"help": "folder under which the jobs keep their input and output"},
    "data_dir": {"help": "folder of the input tables"},
    "store": {"help": "folder of the stored tables; made on first use"},
    "output": {"help": "new folder"},
    "batch": {"help": "Parquet file or folder of the rows to apply"},
    "files": {"help": "text file, folder or glob"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "kind": {"choices": list(LOADERS)},
    "job": {"choices": list(STREAMS)},
    "name": {
        "choices": sorted(catalog.get_queries()),
        "metavar": "name",
        "help": "%(choices)s",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tiecast")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *arguments: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        subparser = commands.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        return subparser

    _add_job_options(add(suggest, "work_dir"))
    add(analyze, "name", "data_dir").add_argument("--output", help="new Parquet folder")
    add(load, "kind", "files", "store")
    add(land, "batch", "store")
    for command in (merge_feed, apply_changes, refresh):
        add(command, "data_dir", "batch", "store")
    for command in (purge, publish, update_lists):
        add(command, "data_dir", "store")
    sharding = add(partition, "data_dir", "output")
    sharding.add_argument("--num-shards", type=int, default=defaults.NUM_SHARDS)
    streaming = add(stream, "job", "inbox", "store")
    streaming.add_argument("--data-dir", **_ARGUMENTS["data_dir"])
    streaming.add_argument("--files-per-batch", type=int)
    streaming.add_argument(
        "--interval", help="such as '1 minute'; default: stop when caught up"
    )
    return parser


def _add_job_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--only", choices=JOBS, help="run this job alone")
    parser.add_argument(
        "--shards", type=int, nargs="+", help="with --only generate_candidates"
    )
    for name in (field.name for field in dataclasses.fields(Folders)):
        parser.add_argument(
            f"--{name}", metavar="DIR", help=f"default: work_dir/{name}"
        )
    parser.add_argument("--num-groups", type=int)
    parser.add_argument("--vote", choices=("extremes", "majority"))
    parser.add_argument("--num-shards", type=int)
    parser.add_argument("--training-shards", type=int, nargs="+")
    parser.add_argument("--train-share", type=float)
    parser.add_argument("--seed", type=int)
    parser.add_argument("--served-ids", type=int, nargs=2, metavar=("FIRST", "LAST"))
    parser.add_argument("--num-files", type=int)
    parser.add_argument("--min-lane-rows", type=int)
    for switch in (
        "simplify",
        "integer-division",
        "refit-scaler",
        "single-file",
        "keep-ranking",
    ):
        parser.add_argument(f"--{switch}", action=argparse.BooleanOptionalAction)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tiecast").setLevel(logging.INFO)
    options.command(build_session(options.master), options)
