"""Reading and writing logs: tables, raw topic records, encoded exports, sinks."""
