"""DataFrame-to-DataFrame operators: typing the log, segments, sessions, screens, reports and metrics."""
