"""yieldlab: factory radio-test analytics on Spark.

Turns archives of WiFi/Bluetooth test logs into a deduplicated run table and
answers yield, retest, throughput and serial-continuity questions over it.
Everything is a function from DataFrames to DataFrames built from standard
Spark SQL functions, so Catalyst plans and distributes the work.

Subpackages:
  sources    -- readers for the run table, the log archive and side tables
  functions  -- column expressions (rounding, classifiers, name grammars, text)
  operators  -- DataFrame -> DataFrame building blocks
  plans      -- end-to-end jobs over a folder of tables, one per report
  streaming  -- Structured Streaming versions of ingest and live monitors
"""

__version__ = "0.1.0"
