"""Jobs composed from the operators, each reading a folder of named tables: capture parsing views, inbox cycles, remote pulls, merges and exploration, and history analytics."""
