"""snapline: Spark jobs that turn landed crypto-market API snapshots into typed lake and warehouse tables.

Every job is a lazy DataFrame plan built from built-in Spark SQL functions: nested payloads are
unnested with generators, timestamps are normalised in the JVM, duplicate landings are resolved with
keyed "latest landing wins" rules, and results are written with keyed appends, partition overwrites
or streaming merges.
"""

__version__ = "0.1.0"
