"""End-to-end batch jobs over a folder of topic archives.

Each job is a function ``(spark, root) -> DataFrame`` returning its main
result; jobs with more outputs (topics to write, quarantine) also have a
``*_outputs`` function returning all of them by name, which
``sources.sinks.write_outputs`` persists.
"""
