"""Jobs that publish models: full builds, gated builds, incremental updates and reports."""
