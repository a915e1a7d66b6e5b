"""Options for the JVMs started by the tests."""

# Test tables are too small for the optimising JIT compiler (C2) to be worth its compilation time.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
