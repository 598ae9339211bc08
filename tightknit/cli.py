"""Triangle and clustering jobs for large graphs."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from inspect import getdoc

from pyspark.sql import SparkSession

from tightknit.jobs.crawl import CrawledEdges
from tightknit.jobs.exports import (
    export_message_edge_list,
    export_renumbered_graph,
    export_synthetic_graph,
)
from tightknit.jobs.follow_history import FollowHistory
from tightknit.jobs.follows import (
    FollowClustering,
    FollowDegrees,
    FollowTable,
    refresh_clustering,
)
from tightknit.jobs.report import write_clustering_report, write_quarantine_report
from tightknit.jobs.resumable import STAGES, StoppedEarly, resumable_clustering
from tightknit.jobs.training import MODELS, train_model
from tightknit.operators.graph import Graph
from tightknit.queries import catalog
from tightknit.session import get_session
from tightknit.sources.edge_list import read_numbered_lines
from tightknit.sources.files import require_path_absent
from tightknit.sources.tables import read_parquet, read_parquet_stream
from tightknit.streaming.contacts import DailyContacts
from tightknit.streaming.crawl import EdgeIngest
from tightknit.streaming.follows import follow_feed
from tightknit.streaming.messages import (
    NewTriangles,
    TriangleEstimate,
    WeeklyClustering,
)

log = logging.getLogger(__name__)

_PATH_ARG_HELP = {
    "input": "text edge lists: a file, folder, glob or comma list, plain or compressed",
    "edges": "Parquet rows of src, dst",
    "snapshot": "Parquet rows of src, dst, followed_at; read on the first run only",
    "events": "Parquet rows of event_id, src, dst, kind, event_time",
    "messages": "Parquet rows of sender, recipient",
    "inbox": "folder in which Parquet files arrive",
    "data_dir": "folder that holds the tables as <name>.parquet",
    "state": "folder of the job's stored tables, kept between runs",
    "output": "folder to create",
}
_FOLLOW_TABLES = {"degrees": FollowDegrees, "clustering": FollowClustering}
_MESSAGE_JOBS = {
    "triangles": NewTriangles,
    "weekly": WeeklyClustering,
    "estimate": TriangleEstimate,
    "contacts": DailyContacts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tightknit").setLevel(logging.INFO)
    if args.run is _describe_queries:
        _describe_queries(args.name)
    else:
        args.run(get_session(f"tightknit {args.command}"), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tightknit", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, handler: Callable, *path_args: str) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
        return command

    undirected_kwargs = {
        "action": "store_true",
        "help": "treat every pair as an undirected edge",
    }
    interval_kwargs = {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch this often: '1 minute'",
    }

    report = add_command("report", _report, "input", "output")
    report.add_argument("--add-reverse", **undirected_kwargs)
    report.add_argument(
        "--lf-only", action="store_true", help="a carriage return ends no line"
    )
    add_command("quarantine-report", _run_quarantine_report, "input", "output")
    staged = add_command("staged", _run_staged_clustering, "edges", "state", "output")
    staged.add_argument("--add-reverse", **undirected_kwargs)
    staged.add_argument("--stop-after", choices=STAGES)
    add_command("load", _load_crawl_batch, "input", "state")
    add_command("merge", _merge_follow_events, "snapshot", "events", "state")
    add_command(
        "refresh", _run_clustering_refresh, "snapshot", "events", "state", "output"
    )
    add_command("history", _history, "snapshot", "events", "state")
    as_of = add_command("as-of", _export_follows_as_of, "state", "output")
    as_of.add_argument(
        "instant", type=datetime.fromisoformat, help="ISO 8601; UTC without a zone"
    )
    add_command("export-messages", _export_messages, "messages", "output").add_argument(
        "--compression"
    )
    add_command("renumber", _renumber, "edges", "output")
    add_command("synthesize", _synthesize, "edges", "output").add_argument(
        "--seed", type=int, default=0
    )
    train = add_command("train", _train, "data_dir", "output")
    train.add_argument("--model", choices=MODELS, required=True)

    add_command("stream-crawl", _stream_crawl, "inbox", "state").add_argument(
        "--every", **interval_kwargs
    )
    follows = add_command(
        "stream-follows", _stream_follows, "snapshot", "inbox", "state"
    )
    follows.add_argument("--keep", choices=_FOLLOW_TABLES, default="clustering")
    follows.add_argument("--every", **interval_kwargs)
    messages = add_command("stream-messages", _stream_messages, "inbox", "state")
    messages.add_argument("--keep", choices=_MESSAGE_JOBS, default="triangles")
    messages.add_argument("--every", **interval_kwargs)
    messages.add_argument(
        "--disorder", default="1 day", help="how late contacts may still arrive"
    )

    query_name_kwargs = {
        "choices": sorted(catalog()),
        "metavar": "name",
        "help": "an analysis",
    }
    add_command("describe", _describe_queries).add_argument(
        "name", nargs="?", **query_name_kwargs
    )
    query = add_command("query", _run_query)
    query.add_argument("name", **query_name_kwargs)
    query.add_argument("data_dir", help=_PATH_ARG_HELP["data_dir"])
    query.add_argument("output", help=_PATH_ARG_HELP["output"])
    return parser


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write every vertex's local clustering coefficient and the global report line."""
    line_ending = "\n" if args.lf_only else None
    write_clustering_report(
        spark, args.input, args.output, args.add_reverse, line_ending=line_ending
    )


def _run_quarantine_report(spark: SparkSession, args: Namespace) -> None:
    """Report on unvalidated files as an undirected graph, quarantining malformed lines."""
    require_path_absent(spark, args.output)
    write_quarantine_report(read_numbered_lines(spark, args.input), args.output)


def _run_staged_clustering(spark: SparkSession, args: Namespace) -> None:
    """Compute the clustering table in stages; run the same command again to resume."""
    require_path_absent(spark, args.output)
    pairs_df = read_parquet(spark, args.edges, "follow_edges")
    try:
        clustering_df = resumable_clustering(
            pairs_df, args.state, args.add_reverse, args.stop_after
        )
    except StoppedEarly as stage:
        log.info("stopped after the stage %s", stage)
    else:
        clustering_df.write.parquet(args.output)


def _load_crawl_batch(spark: SparkSession, args: Namespace) -> None:
    """Load a batch of crawler files into the stored edge table."""
    CrawledEdges(spark, args.state).load(read_numbered_lines(spark, args.input))


def _merge_follow_events(spark: SparkSession, args: Namespace) -> None:
    """Merge follow and unfollow events into the stored follow table."""
    _init_follow_table(spark, args).merge(
        read_parquet(spark, args.events, "follow_events")
    )


def _run_clustering_refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge follow and unfollow events, update the clustering table and write the changes."""
    require_path_absent(spark, args.output)
    events_df = read_parquet(spark, args.events, "follow_events")
    refresh_clustering(_init_follow_table(spark, args), events_df).write.parquet(
        args.output
    )


def _history(spark: SparkSession, args: Namespace) -> None:
    """Load follow and unfollow events into the follow history table."""
    snapshot_df = read_parquet(spark, args.snapshot, "follow_edges")
    history = FollowHistory(spark, args.state).start_from(snapshot_df)
    history.load(read_parquet(spark, args.events, "follow_events"))


def _export_follows_as_of(spark: SparkSession, args: Namespace) -> None:
    """Write a point-in-time snapshot of active follows from the history table."""
    timestamp = args.instant.replace(tzinfo=args.instant.tzinfo or UTC)
    FollowHistory(spark, args.state).as_of(timestamp).write.parquet(args.output)


def _export_messages(spark: SparkSession, args: Namespace) -> None:
    """Write a message log as a text edge list with every contact in both directions."""
    messages_df = read_parquet(spark, args.messages, "messages")
    export_message_edge_list(messages_df, args.output, args.compression)


def _renumber(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the graph with consecutive ids in degree order, and the id mapping."""
    graph = Graph.from_pairs(read_parquet(spark, args.edges, "follow_edges"))
    export_renumbered_graph(graph, args.output)


def _synthesize(spark: SparkSession, args: Namespace) -> None:
    """Write a random graph with the same degrees and clustering, without using the real edges."""
    graph = Graph.from_pairs(
        read_parquet(spark, args.edges, "follow_edges"), self_loops=False
    )
    export_synthetic_graph(graph, args.output, args.seed)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a classifier, save it with its scores, and print its held-out ROC AUC."""
    fitted_model = train_model(spark, args.model, args.data_dir, args.output)
    print(f"held-out area under the ROC curve: {fitted_model.auc}")


def _stream_crawl(spark: SparkSession, args: Namespace) -> None:
    """Maintain an undirected edge table from a stream of crawler lines."""
    lines_df = read_parquet_stream(spark, args.inbox, "crawl_lines")
    EdgeIngest(spark, args.state).start(lines_df, args.every).awaitTermination()


def _stream_follows(spark: SparkSession, args: Namespace) -> None:
    """Maintain the degree or clustering table from a stream of follow events."""
    derived_table = _FOLLOW_TABLES[args.keep](_init_follow_table(spark, args))
    events_df = read_parquet_stream(spark, args.inbox, "follow_events")
    follow_feed(derived_table, events_df, args.every).awaitTermination()


def _stream_messages(spark: SparkSession, args: Namespace) -> None:
    """Maintain triangles, weekly clustering, a triangle estimate or daily degrees from messages."""
    options = {"disorder": args.disorder} if args.keep == "contacts" else {}
    job = _MESSAGE_JOBS[args.keep](spark, f"{args.state}/{args.keep}", **options)
    job.start(
        read_parquet_stream(spark, args.inbox, "messages"), args.every
    ).awaitTermination()


def _describe_queries(name: str | None) -> None:
    """List the built-in queries, or describe one by name."""
    if name:
        print(getdoc(catalog()[name]))
        return
    for query_name, query in sorted(catalog().items()):
        print(f"{query_name}: {getdoc(query).splitlines()[0]}")


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of tables and write its result as Parquet."""
    require_path_absent(spark, args.output)
    catalog()[args.name](spark, args.data_dir).write.parquet(args.output)


def _init_follow_table(spark: SparkSession, args: Namespace) -> FollowTable:
    snapshot_df = read_parquet(spark, args.snapshot, "follow_edges")
    return FollowTable(spark, args.state).start_from(snapshot_df)
