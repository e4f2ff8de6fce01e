"""saleslake: a sales data lake (raw -> bronze -> silver -> gold) as composable PySpark jobs.

Transforms are plain ``DataFrame -> DataFrame`` functions in :mod:`saleslake.operators`;
readers and writers live in :mod:`saleslake.sources`; runnable jobs that wire sources,
operators and sinks together live in :mod:`saleslake.plans`; continuous versions of the
jobs live in :mod:`saleslake.streaming`.
"""

__version__ = "0.1.0"
