"""Multi-step jobs with sinks: batch refresh, publish, extract, load."""
