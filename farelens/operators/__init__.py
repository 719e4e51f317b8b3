"""DataFrame-to-DataFrame operators: capture extraction, offers, errors, incremental selection, merging, profiling and history analytics."""
