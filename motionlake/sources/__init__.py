"""Sources and sinks for readings: the landing folder, topics and recorded datasets."""
