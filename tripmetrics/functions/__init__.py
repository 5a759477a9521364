"""Column expressions: casts and time parsing, payment codes, surrogate keys,
base-number codes and the JSON message codecs.  All run inside the JVM."""
