"""Row-level expression builders. Nearly all return Spark SQL strings, so they run in generated JVM code."""
