"""streamtally: counting, parsing and model-fitting jobs for text and event streams on Spark.

The package is organised by role:

* ``functions``  - column expressions (tokenising, decoding, number parsing, JSON clicks,
  time intervals, text formatting);
* ``sources``    - table and stream readers with declared schemas, and sinks;
* ``operators``  - DataFrame-to-DataFrame building blocks (counts, blocklists, running sums,
  top-k, sketches, logistic regression, k-means);
* ``plans``      - complete jobs over the input tables, one function per job;
* ``streaming``  - Structured Streaming jobs that run the same operators per micro-batch
  with checkpoints and idempotent sinks.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Functions run inside tasks (Arrow partial sums, frequent-item summaries, streaming state
    functions) are pickled with the job. Pickling them by value means executors do not need the
    package installed or on their path.
    """
    import sys

    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except ValueError:
        pass


_ship_by_value()
