"""The reports: pure DataFrame functions plus ``run_*`` bindings to a source folder."""
