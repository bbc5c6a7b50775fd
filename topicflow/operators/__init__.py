"""DataFrame operators: each takes and returns DataFrames (batch or
streaming unless noted) and is expressed with built-in Spark operators."""
