"""Lists, reads, writes and moves files on the executors, using the session's storage settings.

Spark's built-in sources list files through the driver and skip empty files and names starting with
``_`` or ``.``, all of which are valid for networks. Its sinks generate their own file names, and it
cannot move files. This package instead represents files as DataFrame rows, which Spark distributes
across tasks like any other data.
"""
