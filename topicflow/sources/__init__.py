"""Sources and sinks: topic archives or Kafka topics, the schema registry,
console input files, and the topic / text / table outputs of the jobs."""
