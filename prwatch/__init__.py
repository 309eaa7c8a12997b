"""prwatch: find unusual pull requests at scale with Spark.

The package syncs pull-request (PR) records incrementally into a keyed
collection, turns PR text and size counts into TF-IDF feature vectors,
trains a small autoencoder across the cluster, flags PRs whose
reconstruction error is unusually high, evaluates the flags, and answers
scoring requests in batch or as a stream.

Every public function takes and returns DataFrames; I/O stays in
``prwatch.sources`` and the job runners in ``prwatch.plans``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]


def _ship_by_value() -> None:
    """Serialise this package's functions by value into Spark tasks.

    Executors then need no installed copy of the package: the code of every
    function a task calls travels with the task. A cluster that installs the
    package (or ships it with ``--py-files``) works the same way.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
