"""Job entry points. Each takes ``(spark, source, target=None)`` and returns its result.

``source`` is the directory, or list of directories, containing the input tables. If ``target`` is
given, the job also publishes its output tables there atomically; otherwise it is a dry run. Input
tables are never modified.
"""
