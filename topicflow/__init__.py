"""topicflow: keyed message-log processing on Spark SQL and Structured Streaming.

The package reads archives (or live feeds) of keyed topics -- byte keys and
values with partition/offset positions -- decodes framed Avro and Protobuf
records, and runs stream/table style jobs on them: filters and re-keying,
running sums and counts, latest-value tables, changelogs with retractions,
and format conversion between JSON, Avro and Protobuf.

Subpackages:
    sources    -- reading topic archives, the schema registry and console files;
                  writing topics, text exports and quarantine tables
    functions  -- Column expressions (byte codecs, text rules, int wrapping, JSON)
    operators  -- DataFrame -> DataFrame operators (decode, transforms,
                  aggregates, tables, ordered changelogs)
    plans      -- end-to-end batch jobs over a folder of topic archives
    streaming  -- the same jobs as restartable Structured Streaming queries
"""

__version__ = "0.1.0"
