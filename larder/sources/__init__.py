"""Sources and sinks: raw tables, feed responses and landed NDJSON objects."""
