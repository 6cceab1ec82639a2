"""The command line: refresh and audit a warehouse, feed and drain the queue, or run any job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from cartilha.jobs import discover_jobs
from cartilha.operators.sampling import sample_rows
from cartilha.plans.ingest.manifest import LoadError
from cartilha.plans.layers.rebuild import rebuild_stale
from cartilha.plans.layers.refresh import refresh
from cartilha.plans.quality.audit import (
    HISTORY_TABLE,
    NotCurrent,
    Report,
    store_report,
    read_stored_tables,
)
from cartilha.plans.quality.history import compute_check_trends
from cartilha.session import build_session
from cartilha.sources.landing import Folder
from cartilha.sources.queue import Queue
from cartilha.sources.warehouse import LAYERS, Warehouse
from cartilha.streaming import consumer, publisher, upkeep
from cartilha.streaming.landing_history import append_landed_files

Arguments = argparse.Namespace


def _warehouse(args: Arguments) -> Warehouse:
    namespaces = {layer: getattr(args, layer) for layer in LAYERS}
    return Warehouse(build_session(), args.warehouse, namespaces)


def _report_audit_result(report: Report) -> int:
    print(report.markdown())
    return report.exit_code


def _refresh(args: Arguments) -> int:
    """Rebuild all layers from a landing folder and audit them; exit with 1 if a check fails."""
    warehouse = _warehouse(args)
    done = refresh(
        Folder(warehouse.spark, args.landing), warehouse, args.extracts, args.by_header
    )
    for load in done.loads:
        print(f"bronze.{load.table_name}: {load.error or f'{load.n_rows} rows'}")
    for name, stored in done.tables.items():
        print(f"{name}: {stored.n_rows} rows")
    return _report_audit_result(done.audit)


def _rebuild(args: Arguments) -> int:
    """Rebuild just the Silver and Gold tables that are absent or older than their inputs."""
    for name, stored in rebuild_stale(
        _warehouse(args), args.extracts or args.warehouse
    ).items():
        print(f"{name}: {stored.n_rows} rows")
    return 0


def _audit(args: Arguments) -> int:
    """Audit the stored Silver and Gold tables; exit with 1 if one is absent or stale, or fails."""
    warehouse = _warehouse(args)
    return _report_audit_result(store_report(read_stored_tables(warehouse), warehouse))


def _trend(args: Arguments) -> int:
    """Show the checks that got better or worse from one audit to the next, latest first."""
    moved = compute_check_trends(_warehouse(args).read(*HISTORY_TABLE)).filter(
        "trend IN ('better', 'worse')"
    )
    moved.orderBy(["run_no", "ordem"], ascending=[False, True]).show(
        args.rows, truncate=False
    )
    return 0


def _publish(args: Arguments) -> int:
    """Publish the stored Gold municipal rows, or a sample of them, as update events."""
    warehouse = _warehouse(args)
    rows = publisher.select_assessed_municipalities(
        warehouse.read("gold", "indicador_municipio")
    )
    if args.sample is not None:
        rows = sample_rows(rows, args.sample, args.seed)
    n_published = publisher.publish(
        publisher.to_events(rows), Queue(warehouse.spark, args.queue)
    )
    print(f"published: {n_published}")
    return 0


def _consume(args: Arguments) -> int:
    """Work off the queue's waiting messages into the Bronze event table and stop."""
    warehouse = _warehouse(args)
    messages = Queue(warehouse.spark, args.queue).stream(args.max_files, args.max_bytes)
    for name, count in (
        consumer.consume(messages, warehouse, args.wait_seconds)._asdict().items()
    ):
        print(f"{name}: {count}")
    return 0


def _replay(args: Arguments) -> int:
    """Land the quarantined messages that can be repaired in the event table, each once."""
    print(f"n_repaired: {upkeep.replay(_warehouse(args))}")
    return 0


def _compact(args: Arguments) -> int:
    """Regroup the event table's newly appended files into few per day."""
    upkeep.compact_events(_warehouse(args))
    return 0


def _superseded(args: Arguments) -> int:
    """List the folders that no current table reads, to be expired once their readers are done."""
    warehouse = _warehouse(args)
    for layer in LAYERS:
        for table in (warehouse.root / layer).names():
            for path in warehouse.superseded(layer, table):
                print(path)
    return 0


def _history(args: Arguments) -> int:
    """Append newly landed pupil files to their Bronze history table."""
    history = append_landed_files(
        args.landing, _warehouse(args), max_files=args.max_files
    )
    print(f"n_table_rows: {history.count()}")
    return 0


def _run(args: Arguments) -> int:
    """Run one job and show or save its result."""
    job = discover_jobs()[args.job]
    warehouse = _warehouse(args)
    target = (
        {"warehouse": warehouse}
        if "warehouse" in inspect.signature(job).parameters
        else {}
    )
    result = job(warehouse.spark, args.data or args.warehouse, **target)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


def _jobs(_: Arguments) -> int:
    """List the jobs and what each is for."""
    for name, job in discover_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartilha", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[Arguments], int], stores: bool = True
    ) -> Callable[..., object]:
        about = action.__doc__
        options = commands.add_parser(
            action.__name__.lstrip("_"), help=about, description=about
        )
        options.set_defaults(action=action)
        if stores:
            options.add_argument(
                "--warehouse", required=True, help="root folder of the tables"
            )
            for layer in LAYERS:
                options.add_argument(
                    f"--{layer}", default=layer, help="the layer's namespace"
                )
        return options.add_argument

    option = command(_refresh)
    option(
        "--landing",
        required=True,
        help="folder with a subfolder of CSV files per source",
    )
    option(
        "--extracts", help="folder of NAME.parquet tables for sources that never loaded"
    )
    option(
        "--by-header",
        action="store_true",
        help="find columns by name and not by position",
    )

    option = command(_rebuild)
    option(
        "--extracts", help="folder of NAME.parquet tables for sources that never loaded"
    )

    command(_audit)

    option = command(_trend)
    option("--rows", type=int, default=50, help="changes to show")

    option = command(_publish)
    option("--queue", required=True, help="folder of the queue")
    option("--sample", type=int, help="publish only this many random municipalities")
    option("--seed", type=int, default=publisher.SEED, help="seed of the sample")

    option = command(_consume)
    option("--queue", required=True, help="folder of the queue")
    option("--max-files", type=int, help="message files per batch")
    option(
        "--max-bytes",
        type=int,
        help="or stored bytes per batch; by default 256 MiB per core",
    )
    option(
        "--wait-seconds",
        type=float,
        default=consumer.WAIT_SECONDS,
        help="on an empty queue",
    )

    command(_replay)
    command(_compact)
    command(_superseded)

    option = command(_history)
    option(
        "--landing",
        required=True,
        help="folder with a subfolder of CSV files per source",
    )
    option("--max-files", type=int, help="files per batch")

    option = command(_run)
    option(
        "job",
        choices=list(discover_jobs()),
        metavar="JOB",
        help="a name that 'jobs' lists",
    )
    option("--data", help="data folder to read; the warehouse by default")
    option("--output", help="new folder to save the result to, as Parquet")
    option(
        "--rows", type=int, default=20, help="rows to show if the result is not saved"
    )

    command(_jobs, stores=False)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and give its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartilha").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        return args.action(args)
    except (LoadError, NotCurrent) as fault:
        print(f"FAIL: {fault}")
        return 1
