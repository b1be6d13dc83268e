"""Sources and sinks: lake roots, catalog listings, the dictionary CSV,
append-only audit tables and text reports."""
