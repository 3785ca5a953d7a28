"""Sources and sinks: declared-schema scans, lookup sheets and writers."""
