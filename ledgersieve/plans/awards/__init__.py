"""Jobs and reports on public contract awards."""
