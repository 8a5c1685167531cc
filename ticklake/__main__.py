"""Command line: run one layer job on its own.

    python -m ticklake bronze        --source LANDING_DIR --target bronze.stock_ticks
    python -m ticklake silver        --source bronze.stock_ticks --target silver.stock_ticks_clean [--append]
    python -m ticklake gold          --source LANDING_DIR --target gold.stock_ohlcv_1m
    python -m ticklake medallion     --source LANDING_DIR
    python -m ticklake bronze-stream --source LANDING_DIR --target bronze.stock_ticks --checkpoint DIR
    python -m ticklake silver-stream --source bronze.stock_ticks --target silver.stock_ticks_merged --checkpoint DIR
    python -m ticklake gold-stream   --source LANDING_DIR --target gold.stock_ohlcv_1m --checkpoint DIR --candles DIR --late DIR

``LANDING_DIR`` holds the landed topic as ``tick_messages*.parquet`` files (or
``--kafka-servers`` / ``--topic`` read the broker directly for the streams).
Streams run with a 60 s processing-time trigger until stopped, or drain what
is there with ``--available-now``.  Tables live under ``--root`` (default: the
session's shared checkpoint folder).
"""

from __future__ import annotations

import argparse
from pathlib import Path

from ticklake import build_session, schemas
from ticklake.plans import layers
from ticklake.sources import landing
from ticklake.streaming import common
from ticklake.streaming import gold as gold_stream
from ticklake.streaming import layers as stream_layers


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ticklake")
    p.add_argument("job", choices=["bronze", "silver", "gold", "medallion", "bronze-stream", "silver-stream",
                                   "gold-stream"])
    p.add_argument("--source")
    p.add_argument("--target")
    p.add_argument("--checkpoint")
    p.add_argument("--candles")
    p.add_argument("--late")
    p.add_argument("--root")
    p.add_argument("--append", action="store_true")
    p.add_argument("--available-now", action="store_true")
    p.add_argument("--trigger", default=common.DEFAULT_TRIGGER)
    p.add_argument("--kafka-servers")
    p.add_argument("--topic", default="stock-stream")
    p.add_argument("--kafka-protocol", default="PLAINTEXT")
    p.add_argument("--kafka-mechanism")
    p.add_argument("--kafka-jaas-file", help="file that holds the JAAS line, so that no secret is on the command line")
    return p


def _record_stream(spark, args):
    if args.kafka_servers:
        jaas = Path(args.kafka_jaas_file).read_text().strip() if args.kafka_jaas_file else None
        return landing.read_kafka_stream(spark, topic=args.topic, servers=args.kafka_servers,
                                         protocol=args.kafka_protocol, mechanism=args.kafka_mechanism, jaas_config=jaas)
    return landing.read_message_stream(spark, args.source)


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments and run the chosen job."""
    args = _parser().parse_args(argv)
    if not args.source and not (args.kafka_servers and args.job in ("bronze-stream", "gold-stream")):
        raise SystemExit("--source is needed unless a stream reads from --kafka-servers")
    spark = build_session()
    trigger = "available-now" if args.available_now else args.trigger
    if args.job == "bronze":
        layers.run_bronze(spark, landing.read_messages(spark, args.source), args.target or schemas.BRONZE_TABLE,
                          args.root)
    elif args.job == "silver":
        layers.run_silver(spark, spark.table(args.source), args.target or schemas.SILVER_TABLE,
                          "append" if args.append else "overwrite", args.root)
    elif args.job == "gold":
        layers.run_gold(spark, landing.read_messages(spark, args.source), args.target or schemas.GOLD_TABLE,
                        args.root)
    elif args.job == "medallion":
        layers.run_medallion(spark, landing.read_messages(spark, args.source), root=args.root)
    elif args.job == "bronze-stream":
        q = stream_layers.start_bronze_stream(spark, _record_stream(spark, args),
                                              args.target or schemas.BRONZE_TABLE, args.checkpoint,
                                              trigger=trigger, root=args.root, copies=not args.kafka_servers)
        common.run_to_end(q)
    elif args.job == "silver-stream":
        q = stream_layers.start_silver_stream(spark, spark.readStream.table(args.source),
                                              args.target or "silver.stock_ticks_merged", args.checkpoint,
                                              trigger=trigger, root=args.root)
        common.run_to_end(q)
    elif args.job == "gold-stream":
        paths = gold_stream.GoldStreamPaths(args.checkpoint, args.candles, args.late)
        common.run_to_end(gold_stream.start_gold_stream(spark, _record_stream(spark, args), paths,
                                                        trigger=trigger, copies=not args.kafka_servers,
                                                        target=args.target or schemas.GOLD_TABLE))


if __name__ == "__main__":
    main()
