"""Column-level functions. Everything here builds Spark Column expressions
that run inside the JVM (whole-stage codegen); the only Python on executors is
the Arrow-vectorised body decoder in ``wire``."""
