"""tickerpulse: Spark jobs for social-media mentions of market tickers.

The jobs ingest hourly mention counts once per id, clean raw ticker spellings
against a dictionary, compute rolling volume, momentum, sentiment and volatility
metrics per ticker, flatten market listing and quote feeds into price tables,
and publish price-enriched top-10 boards and daily trends.

Layout:

* ``sources``   readers with explicit schemas and the keyed table store
* ``functions`` column expressions (ticker rules, time conversions)
* ``operators`` DataFrame-to-DataFrame building blocks
* ``plans``     the named jobs, each a function of ``(spark, data_dir)``
* ``streaming`` Structured Streaming versions of the hourly jobs
"""

from tickerpulse.functions.symbols import SENTINEL

__all__ = ["SENTINEL"]
