"""Table sources and sinks: declared schemas, typed readers, ingest and stores."""
