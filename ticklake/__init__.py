"""ticklake: a Spark-native market-tick lakehouse.

Raw broker records become a Bronze tick table, the latest tick per ticker and
second becomes a Silver table, and one-minute open/high/low/close/volume
candles become a Gold table, in batch or as restartable streams.  Every job is
a DataFrame -> DataFrame function so that Catalyst plans it and the same code
serves batch and streaming where Spark allows.

Layout:

* ``functions``  column expressions: JSON decoding, time handling, candle aggregates
* ``sources``    reading the landed topic and the layer tables, table layout and writes
* ``operators``  reusable DataFrame operators (dedup, candles, lateness, indicators, ...)
* ``plans``      end-to-end batch jobs and reports built from the operators
* ``streaming``  Structured Streaming jobs with checkpoints
"""

from ticklake.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
